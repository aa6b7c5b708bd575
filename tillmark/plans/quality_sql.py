"""DuckDB SQL equivalents of the data quality plans."""

from itertools import combinations

from tillmark.plans.inputs_sql import LABELLED, cells, correlation, quantiles
from tillmark.sources.schemas import MEASURES, RAW_COLUMNS

_FEATURE_COLUMNS = (
    "customer_id",
    "cutoff_date",
    *MEASURES,
    "country_name",
    "is_uk",
    "account_value",
    "is_holdout",
)
_CELLS = f"cells as ({cells('partner_features', keep='cutoff_date')})"

MISSING_VALUE_REPORT = f"""
with cells as (
    {cells("raw_lines", RAW_COLUMNS, "'raw_lines' as table_name", "varchar")}
    union all {cells("partner_features", _FEATURE_COLUMNS, "'partner_features'", "varchar")}
)
select table_name, feature as column_name, count(*) - count(value) as n_missing,
       100 * n_missing / count(*) as pct_missing,
       row_number() over (partition by table_name order by n_missing desc, feature)::int as missing_rank
from cells group by table_name, feature having n_missing > 0"""

_KEYS = {
    "raw_full_row": ("raw_lines", "*"),
    "raw_line_key": (
        "raw_lines",
        "invoice, stock_code, quantity, price, invoice_date, customer_id",
    ),
    "feature_key": ("partner_features", "customer_id, cutoff_date"),
    "feature_customer": ("partner_features", "customer_id"),
}

DUPLICATE_REPORT = " union all ".join(f"""
    select '{name}' as check_name, count(*) as n_rows,
           count(*) - (select count(*) from (select distinct {key} from {table})) as n_duplicates
    from {table}""" for name, (table, key) in _KEYS.items())

_COLUMN_TYPES = {
    "quantity": "integer",
    "invoice_date": "datetime",
    "price": "floating",
    "customer_id": "floating",
}
_INTEGER_CHECKS = {
    "text": "regexp_full_match({0}, '-?[0-9]+')",
    "integer": "true",
    "floating": "{0} = floor({0})",
}
_COLUMN_STATS = " union all ".join(f"""
    select '{name}' as column_name, '{_COLUMN_TYPES.get(name, "text")}' as declared_kind, count({name}) as n_values,
           count({name}) filter ({_INTEGER_CHECKS.get(_COLUMN_TYPES.get(name, "text"), "false").format(name)}) as n_whole
    from raw_lines""" for name in RAW_COLUMNS)

COLUMN_TYPE_REPORT = f"""
select *, case when n_values = 0 then 'empty' when n_whole = n_values then 'integer'
               when n_whole > 0 and declared_kind = 'text' then 'mixed' else declared_kind end as inferred_content
from ({_COLUMN_STATS})"""

CATEGORY_COUNTS = """
select country, count(*) as n_rows, count(*) / sum(count(*)) over () as row_share,
       row_number() over (order by count(*) desc, country nulls last) as count_rank
from raw_lines group by country"""

DATE_RANGE_REPORT = """
select count(*) as n_rows, count(distinct customer_id) as n_customers,
       min(invoice_date) as min_observed, max(invoice_date) as max_observed,
       count(*) filter (invoice_date < timestamp '2009-12-01') as n_before,
       count(*) filter (invoice_date > timestamp '2011-12-09') as n_after,
       count(*) - count(invoice_date) as n_null
from raw_lines"""


def numeric_profile(group_by: str) -> str:
    """Return a query that computes summary statistics for each group in the ``cells`` CTE."""
    return f"""
select {group_by}, count(value) as n_values, avg(value) as mean_value, stddev_samp(value) as std_value,
       min(value) as min_value, quantile_cont(value, 0.25) as q25, quantile_cont(value, 0.5) as q50,
       quantile_cont(value, 0.75) as q75, max(value) as max_value,
       case when n_values < 3 then null when min_value = max_value then 0 else skewness(value) end as skew,
       count(*) filter (value < 0) as n_negative, count(*) filter (value = 0) as n_zero
from cells group by {group_by}"""


NUMERIC_SUMMARY = f"with {_CELLS} {numeric_profile('cutoff_date, feature')}"

IQR_OUTLIER_REPORT = f"""
with {_CELLS},
fences as (
    select cutoff_date, feature, round(2.5 * quantiles[2] - 1.5 * quantiles[4], 8) as lower_fence,
           round(2.5 * quantiles[4] - 1.5 * quantiles[2], 8) as upper_fence
    from ({quantiles("cells", "value", 4, "cutoff_date, feature")})
)
select cutoff_date, feature, lower_fence, upper_fence,
       count(*) filter (value not between lower_fence and upper_fence) as n_outliers,
       100 * n_outliers / count(*) as pct_outliers
from cells left join fences using (cutoff_date, feature) group by cutoff_date, feature, lower_fence, upper_fence"""

NEAR_CONSTANT_COLUMNS = f"""
with cells as ({cells("partner_features", _FEATURE_COLUMNS, "cutoff_date", "varchar")})
select cutoff_date, feature as column_name, max(n) as top_count, max(n) / sum(n) as top_share,
       100 * max(n) >= 99 * sum(n) as is_near_constant
from (select cutoff_date, feature, value, count(*) as n from cells group by all) group by all"""

FEATURE_CORRELATION_PAIRS = f"""
with cells as ({cells("partner_features", keep="customer_id, cutoff_date")}),
pairs (feature_a, feature_b) as (values {", ".join(map(str, combinations(MEASURES, 2)))})
select a.cutoff_date, feature_a, feature_b, count(a.value + b.value) as n_pairs,
       {correlation("a.value", "b.value")} as correlation, coalesce(abs(correlation) >= 0.9, false) as is_redundant
from pairs join cells a on a.feature = feature_a
join cells b on (b.feature, b.customer_id, b.cutoff_date) = (feature_b, a.customer_id, a.cutoff_date)
group by a.cutoff_date, feature_a, feature_b"""

TARGET_CORRELATION_SCREEN = f"""
with {LABELLED}, cells as ({cells("labelled", keep="is_churned::int as outcome")})
select feature, count(value) as n_pairs, {correlation("value", "outcome")} as corr_with_target,
       coalesce(abs(corr_with_target) >= 0.5, false) as flagged_for_review
from cells group by feature"""

TARGET_DISTRIBUTION = f"""
with {LABELLED}
select is_churned, count(*) as n_customers, 100 * count(*) / sum(count(*)) over () as pct_customers,
       if(count(*) over () = 2, max(count(*)) over () / min(count(*)) over (), null) as imbalance_ratio
from labelled group by is_churned"""

DATA_QUALITY_JOB = f"""
with {LABELLED}
select customer_id, avg_interpurchase_days, std_interpurchase_days,
       avg_interpurchase_days is null as avg_interpurchase_days_is_missing,
       std_interpurchase_days is null as std_interpurchase_days_is_missing,
       least(l.return_rate, 1)::decimal(8, 4) as return_rate, l.return_rate as return_rate_raw, is_churned
from labelled l"""
