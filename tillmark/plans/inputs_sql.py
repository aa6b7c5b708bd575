"""Shared DuckDB SQL fragments for the plans, mostly common table expressions (CTEs)."""

from tillmark.sources.schemas import MEASURES

MEASURE_LIST = ", ".join(MEASURES)

MERCHANDISE = """
merchandise as (
    select i.customer_id, i.invoice_no, i.invoice_ts::date as day, l.stock_code, l.quantity,
           l.quantity * l.unit_price::decimal(26, 2) as revenue
    from invoices i join invoice_lines l using (invoice_no) join products p using (stock_code)
    where i.invoice_type = 'SALE' and i.customer_id is not null
      and p.item_type = 'PRODUCT' and l.quantity > 0 and l.unit_price > 0
)"""

LABELLED = """
labelled as (
    select f.*, l.is_churned
    from partner_features f join partner_labels l using (customer_id, cutoff_date)
    where cutoff_date = date '2011-06-09' and l.horizon_days = 183
)"""

SCORES = "scores as (select distinct * from churn_scores where score is not null)"


def cells(
    table: str,
    columns: tuple[str, ...] = MEASURES,
    keep: str = "null as nothing",
    dtype: str = "double",
) -> str:
    """Return a query that unpivots the given columns into ``feature`` and ``value`` rows."""
    selects = [
        f"select {keep}, '{name}' as feature, {name}::{dtype} as value from {table}"
        for name in columns
    ]
    return "\nunion all ".join(selects)


def quantiles(
    table: str, value: str, n_bins: int, group_by: str = "true as everyone"
) -> str:
    """Return a query for per-group ``quantiles`` at 0, 1/n_bins, ..., 1 and their distinct interior values, ``edges``.

    Positions use integer arithmetic because floating-point error can make ``quantile_cont`` miss an exact value.
    """
    lower = f"ordered[(len(ordered) - 1) * level // {n_bins} + 1]"
    upper = f"ordered[((len(ordered) - 1) * level + {n_bins - 1}) // {n_bins} + 1]"
    remainder = f"((len(ordered) - 1) * level % {n_bins})"
    return f"""
    select * exclude (ordered),
           [if({lower} = {upper}, {lower}, round({lower} + ({upper} - {lower}) * {remainder} / {n_bins}, 9))
            for level in range({n_bins + 1})] as quantiles,
           list_sort(list_distinct(quantiles))[2:-2] as edges
    from (select {group_by}, list_sort(list({value}::double)) as ordered
          from {table} where {value} is not null group by all)"""


def bin_index(value: str, edges: str = "edges") -> str:
    """Return an expression for a value's bin index: the number of edges strictly below it."""
    return f"len([edge for edge in {edges} if edge < {value}])::int"


def rounded_ratio(
    numerator: str, denominator: str, scale: int, half_even: bool = False
) -> str:
    """Return SQL for a rounded ratio of non-negative amounts, using integers as DuckDB divides decimals as doubles."""
    dividend = f"(({numerator})::decimal(28, 4) * 10000)::hugeint * {10**scale}"
    divisor = f"nullif((({denominator})::decimal(28, 4) * 10000)::hugeint, 0)"
    quotient = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    if half_even:
        quotient = f"{quotient} - (2 * {dividend} % (4 * {divisor}) = {divisor})::int"
    return (
        f"(({quotient})::decimal(30, 0) * {10**-scale:.{scale}f})::decimal(18, {scale})"
    )


def correlation(x: str, y: str) -> str:
    """Return a Pearson correlation aggregate that is null if either input is constant."""
    pair_filter = f"filter ({x} is not null and {y} is not null)"
    return f"if(min({x}) {pair_filter} < max({x}) {pair_filter} and min({y}) {pair_filter} < max({y}) {pair_filter}, corr({x}, {y}), null)"


def risk_band(probability: str) -> str:
    return f"""case when {probability} >= 0.6 then 'High'
                    when {probability} >= 0.3 then 'Medium'
                    when {probability} >= 0 then 'Low' end"""


def names(values: tuple[str, ...], column: str = "feature") -> str:
    """Return a subquery with one row per name, so reports can include names that have no data."""
    return f"(select unnest({list(values)}) as {column})"
