"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from tillmark.plans.drift_sql import psi_term
from tillmark.plans.ingest_sql import accepted_lines_ctes
from tillmark.plans.inputs_sql import MERCHANDISE, SCORES, bin_index, quantiles

STREAM_INVOICE_UPSERT = f"""
with {accepted_lines_ctes()}
select invoice_no, invoice_type, min(invoice_ts) as invoice_ts, min(customer_id) as customer_id,
       min(country_name) as country_name, count(*) as n_lines, sum(line_revenue)::decimal(18, 2) as revenue
from accepted group by all"""

STREAM_CUSTOMER_RFM = f"""
with {MERCHANDISE}
select customer_id, min(day) as first_order_date, max(day) as last_order_date, count(distinct invoice_no) as frequency,
       sum(revenue)::decimal(18, 2) as monetary_total, sum(quantity)::bigint as total_items
from merchandise group by all"""

STREAM_CHURN_LAPSES = """
with days as (
    select customer_id, invoice_ts::date as day, count(*) as n
    from invoices where invoice_type = 'SALE' and customer_id is not null group by all
),
gaps as (select *, day - lag(day) over (partition by customer_id order by day) as gap from days),
numbered as (select *, count(*) filter (gap > 183) over (partition by customer_id order by day) as spell from gaps)
select customer_id, min(day) as first_date, max(day) as last_date, sum(n)::bigint as n_invoices,
       spell < max(spell) over (partition by customer_id) or date '2011-12-09' - max(day) >= 183 as has_lapsed
from numbered group by customer_id, spell"""

STREAM_QUALITY_MONITOR = """
select coalesce(strftime(invoice_date, '%Y-%m-%d'), 'unknown') as trade_day, count(*) as n_rows,
       count(*) - count(customer_id) as n_anonymous, count(*) - count(description) as n_missing_description,
       count(*) filter (quantity = 0) as n_zero_quantity, count(*) filter (quantity < 0) as n_negative_quantity,
       count(*) filter (price <= 0) as n_non_positive_price
from raw_lines group by all"""

STREAM_PREDICTION_DRIFT = f"""
with {SCORES},
deciles as ({quantiles("(from scores where cutoff_date = date '2011-06-09')", "score", 10, "model_name")}),
counts as (
    select model_name, cutoff_date, bin_no, count(*) filter (bin_no = own_bin) as n
    from (
        select *, {bin_index("score")} as own_bin, unnest(range(len(edges) + 1))::int as bin_no
        from scores join deciles using (model_name)
    ) group by all
)
select model_name, run.cutoff_date, bin_no, known.n as n_reference, run.n as n_current,
       sum({psi_term("known.share", "run.share")}) over (partition by model_name, run.cutoff_date) as psi
from (select *, n / sum(n) over (partition by model_name, cutoff_date) as share from counts) run
join (select *, n / sum(n) over (partition by model_name) as share from counts where cutoff_date = date '2011-06-09')
     known using (model_name, bin_no)"""
