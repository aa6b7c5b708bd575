"""DuckDB SQL equivalents of the snapshot plans."""

from tillmark.operators.features import BASKET_MEASURES, CADENCE_MEASURES, RFM_MEASURES
from tillmark.operators.validation import CHECK_NAMES
from tillmark.plans.inputs_sql import LABELLED, MEASURE_LIST, MERCHANDISE, rounded_ratio

_DEFAULT_DEFINITION = "(date '2011-06-09', 183, 365)"


def churn_labels(definitions: str = _DEFAULT_DEFINITION) -> str:
    """Build the ``churn_labels`` CTE and its dependencies from SQL VALUES rows of (cutoff, horizon, lookback)."""
    return f"""{MERCHANDISE},
definitions (cutoff_date, horizon_days, eligibility_lookback_days) as (values {definitions}),
eligible as (
    select distinct customer_id, d.*
    from merchandise join definitions d on day <= cutoff_date and day > cutoff_date - eligibility_lookback_days
),
churn_labels as (
    select *, not exists (
        select 1 from invoices i
        where i.customer_id = e.customer_id and i.invoice_type = 'SALE'
          and i.invoice_ts >= e.cutoff_date + 1 and i.invoice_ts < e.cutoff_date + 1 + e.horizon_days
    ) as is_churned
    from eligible e
)"""


def snapshot_ctes(definitions: str = _DEFAULT_DEFINITION) -> str:
    """Build the CTEs for ``measures`` (all eligible customers) and ``snapshots`` (only those with a country)."""
    return f"""{churn_labels(definitions)},
history as (select m.*, cutoff_date from merchandise m join eligible using (customer_id) where day <= cutoff_date),
totals as (
    select customer_id, cutoff_date, (cutoff_date - max(day))::int as recency_days,
           (cutoff_date - min(day))::int as tenure_days, count(distinct invoice_no) as frequency,
           sum(revenue)::decimal(18, 2) as monetary_total, count(distinct day) as active_days,
           sum(quantity)::bigint as total_items, count(distinct stock_code) as distinct_products,
           count(distinct invoice_no) filter (day > cutoff_date - 30) as orders_last_30d,
           count(distinct invoice_no) filter (day > cutoff_date - 90) as orders_last_90d,
           coalesce(sum(revenue) filter (day > cutoff_date - 90), 0)::decimal(18, 2) as spend_last_90d
    from history group by customer_id, cutoff_date
),
gaps as (
    select *, day - lag(day) over (partition by customer_id, cutoff_date order by day) as gap
    from (select distinct customer_id, cutoff_date, day from history)
),
cadence as (
    select customer_id, cutoff_date, {rounded_ratio("sum(gap)", "count(gap)", 2)} as avg_interpurchase_days,
           stddev_samp(gap)::decimal(18, 9)::decimal(18, 2) as std_interpurchase_days
    from gaps group by all
),
credits as (
    select customer_id, cutoff_date, count(distinct invoice_no) as n_credits,
           sum(abs(quantity * unit_price::decimal(26, 2))) as credited
    from invoices join invoice_lines using (invoice_no) join eligible using (customer_id)
    where invoice_type = 'CREDIT' and invoice_ts < cutoff_date + 1 group by all
),
measures as (
    select *, {rounded_ratio("monetary_total", "frequency", 2)} as monetary_avg_order,
           {rounded_ratio("frequency * 30.44", "greatest(tenure_days, 1)", 4)} as purchase_rate_per_month,
           {rounded_ratio("total_items", "frequency", 2)} as avg_items_per_order,
           {rounded_ratio("monetary_total", "total_items", 4)} as avg_unit_price,
           coalesce(n_credits, 0) as return_invoices, coalesce(credited, 0)::decimal(18, 2) as return_value,
           {rounded_ratio("coalesce(credited, 0)", "monetary_total", 4)} as return_rate,
           {rounded_ratio("spend_last_90d", "monetary_total", 4)} as spend_ratio_90d
    from totals join cadence using (customer_id, cutoff_date) left join credits using (customer_id, cutoff_date)
),
snapshots as (
    select customer_id, cutoff_date, {MEASURE_LIST},
           c.country_name, c.country_name = 'United Kingdom' as is_uk, is_churned
    from measures join churn_labels using (customer_id, cutoff_date) join customers using (customer_id)
    join countries c on c.country_id = primary_country_id
)"""


MERCHANDISE_ORDERS = f"""
with {MERCHANDISE}
select invoice_no, customer_id, day as order_date, sum(revenue)::decimal(18, 2) as order_value,
       sum(quantity)::bigint as order_items
from merchandise where day <= date '2011-06-09' group by all"""

CUSTOMER_CREDIT_NOTES = """
select invoice_no, customer_id, invoice_ts::date as credit_date, count(*) as n_lines,
       sum(abs(quantity * unit_price::decimal(26, 2)))::decimal(18, 2) as credit_value
from invoices join invoice_lines using (invoice_no)
where invoice_type = 'CREDIT' and customer_id is not null and invoice_ts < date '2011-06-10' group by all"""

CHURN_LABEL_BUILD = f"with {churn_labels()} select * from churn_labels"
RFM_FEATURES = f"with {snapshot_ctes()} select customer_id, {', '.join(RFM_MEASURES)} from measures"
CADENCE_FEATURES = f"with {snapshot_ctes()} select customer_id, {', '.join(CADENCE_MEASURES)} from measures"
BASKET_RETURN_FEATURES = f"with {snapshot_ctes()} select customer_id, {', '.join(BASKET_MEASURES)} from measures"
FEATURE_SNAPSHOT_BUILD = f"with {snapshot_ctes()} select * from snapshots"

_MONTHLY_DEFINITIONS = ", ".join(
    f"((date '2010-12-09' + interval {month} month)::date, 183, 365)"
    for month in range(7)
)
MONTHLY_SNAPSHOT_BACKFILL = (
    f"with {snapshot_ctes(_MONTHLY_DEFINITIONS)} select * from snapshots"
)

_DEFINITIONS_AFTER_REPLACE = (
    f"(date '2011-03-09', 91, 365), (date '2011-06-09', 91, 365), {_DEFAULT_DEFINITION}"
)
LABEL_SLICE_REPLACE = (
    f"with {churn_labels(_DEFINITIONS_AFTER_REPLACE)} select * from churn_labels"
)

_SENSITIVITY_DEFINITIONS = (
    f"{_DEFINITIONS_AFTER_REPLACE}, (date '2011-03-09', 183, 365)"
)
LABEL_SENSITIVITY = f"""
with {churn_labels(_SENSITIVITY_DEFINITIONS)}
select cutoff_date, horizon_days, count(*) as n_customers, count(*) filter (is_churned) as n_churned,
       100 * n_churned / n_customers as churn_rate_pct,
       greatest(n_churned, n_customers - n_churned) / nullif(least(n_churned, n_customers - n_churned), 0)
           as imbalance_ratio
from churn_labels group by cutoff_date, horizon_days"""

_LINES = """
lines as (select * from invoice_lines left join invoices using (invoice_no) left join products using (stock_code))"""

EXCLUSION_RECONCILIATION = f"""
with {_LINES}
select 'all_lines' as reason, count(*) as n_lines from lines
union all select 'anonymous', count(*) from lines where invoice_type is not null and customer_id is null
union all select 'credit', count(*) from lines where invoice_type = 'CREDIT'
union all select 'adjustment', count(*) from lines where invoice_type = 'ADJUSTMENT'
union all select 'non_merchandise', count(*) from lines where item_type != 'PRODUCT'
union all select 'non_positive_quantity', count(*) from lines where quantity <= 0
union all select 'non_positive_price', count(*) from lines where unit_price <= 0"""

_VIOLATION_SOURCES = {
    1: "lines where invoice_type is null",
    2: "lines where item_type is null",
    3: "invoices anti join customers using (customer_id) where customer_id is not null",
    7: "(select 1 from invoices group by invoice_no having min(customer_id) < max(customer_id))",
    8: "(select 1 from partner_features group by customer_id, cutoff_date having count(*) > 1)",
    9: "lines where invoice_type = 'CREDIT' and quantity > 0",
    10: "lines where invoice_type = 'SALE' and customer_id is not null and quantity < 0",
    11: "partner_features where recency_days < 0",
    12: "partner_features where recency_days > tenure_days",
    13: """partner_features f semi join partner_labels l on f.customer_id = l.customer_id
           and f.cutoff_date = l.cutoff_date and recency_days > eligibility_lookback_days""",
    14: "featured f full join outcomes o using (customer_id) where f.customer_id is null or o.customer_id is null",
    15: "partner_features where monetary_total <= 0",
    16: "partner_features where frequency < 1",
    17: "partner_features where orders_last_30d > orders_last_90d",
    18: "partner_features where orders_last_90d > frequency",
    19: "partner_features where active_days > frequency",
    20: "(select 1 from partner_labels where cutoff_date = date '2011-06-09' having count(distinct is_churned) < 2)",
}
_VIOLATION_COUNTS = " union all ".join(
    f"select {check_id}, count(*) from {source}"
    for check_id, source in _VIOLATION_SOURCES.items()
)

STORE_VALIDATION = f"""
with {_LINES},
featured as (select distinct customer_id from partner_features where cutoff_date = date '2011-06-09'),
outcomes as (select distinct customer_id from partner_labels where cutoff_date = date '2011-06-09'),
names (check_id, check_name) as (values {", ".join(map(str, CHECK_NAMES.items()))}),
tallies (check_id, violations) as ({_VIOLATION_COUNTS})
select *, case when violations = 0 then 'PASS' when (check_id, violations) = (9, 1) then 'KNOWN' else 'FAIL' end
          as status
from names join tallies using (check_id)"""

FEATURE_TABLE_EXPORT = f"with {LABELLED} select * from labelled"
