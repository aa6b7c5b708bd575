"""Customer lifetime value (CLV) queries in DuckDB SQL.

Expected purchases use the standard BG/NBD formula, summing the hypergeometric series term by term.
"""

from tillmark.plans.inputs_sql import SCORES, bin_index, correlation, names, quantiles
from tillmark.plans.snapshots_sql import churn_labels

# These CTEs require a preceding ``merchandise`` CTE.
ESTIMATES_CTES = """
purchase_days as (select customer_id, day, sum(revenue) as spend from merchandise group by all),
histories as (
    select customer_id, count(*) - 1 as frequency, (max(day) - min(day))::int as recency,
           (date '2011-06-09' - min(day))::int as age_days,
           coalesce(sum(spend) filter (is_repeat)::double / frequency, 0) as monetary_value,
           sum(spend)::decimal(18, 2) as total_revenue
    from (
        select *, day > min(day) over (partition by customer_id) as is_repeat
        from purchase_days where day <= date '2011-06-09'
    ) group by customer_id
),
kinds as (
    select distinct frequency, recency, age_days, 0.6858::double + frequency as rx, 1.2642::double + frequency as bx,
           0.0835::double as a, a + bx - 1 as c, 66.3066::double + age_days as exposure,
           182.64 / (exposure + 182.64) as z
    from histories
),
terms as (
    select *, sum(ln(z * (rx + k) * (bx + k) / ((c + k) * (k + 1))))
              over (partition by frequency, recency, age_days order by k) as log_term
    from (select *, unnest(range(600)) as k from kinds)
),
forecasts as (
    select frequency, recency, age_days,
           c / (a - 1) * (1 - (1 - z) ** rx * (1 + sum(exp(log_term) order by k)))
           / if(frequency = 0, 1, 1 + a / (bx - 1) * (exposure / (66.3066 + recency)) ** rx) as expected_purchases
    from terms group by frequency, recency, age_days, rx, bx, a, c, exposure, z
),
estimates as (
    select customer_id, expected_purchases,
           if(frequency > 0, 11.8126 * (11.7485 + frequency * monetary_value) / (11.8126 * frequency + 0.8764 - 1),
              total_revenue) as expected_value_per_purchase,
           if(frequency > 0, 'gamma_gamma_conditional_expectation', 'own_observed_transaction') as value_source,
           expected_purchases * expected_value_per_purchase as clv
    from histories join forecasts using (frequency, recency, age_days)
)"""

PRIORITIES_CTES = f"""{ESTIMATES_CTES}, {SCORES},
priorities as (
    select customer_id, score as churn_probability, clv, score * clv as retention_priority_score,
           if(score >= median(score) over (), 'High', 'Low') || ' risk / '
           || if(clv >= median(clv) over (), 'High', 'Low') || ' value' as quadrant,
           row_number() over (order by score * clv desc, customer_id) as priority_rank
    from estimates join scores using (customer_id) where model_name = 'final' and cutoff_date = date '2011-06-09'
)"""

_WITH_PRIORITIES = f"with {churn_labels()}, {PRIORITIES_CTES}"

CLV_SUMMARY = f"{_WITH_PRIORITIES} select * from histories"
CLV_ESTIMATE = f"{_WITH_PRIORITIES} select * from estimates"
RETENTION_PRIORITY_LIST = f"{_WITH_PRIORITIES} select * from priorities"

CLV_HISTOGRAM = f"""{_WITH_PRIORITIES}
select floor(4 * log10(greatest(clv, 1)))::int as bin_no, count(*) as n_customers, sum(clv) as total_clv,
       10 ** ((bin_no + 1) / 4) as upper_edge
from estimates group by bin_no"""

QUADRANT_SUMMARY = f"""{_WITH_PRIORITIES}
select quadrant, count(*) as n_customers, avg(churn_probability) as avg_churn_probability, avg(clv) as avg_clv,
       sum(retention_priority_score) as total_clv_at_risk
from priorities group by all"""

TARGETING_COMPARISON = f"""{_WITH_PRIORITIES},
lists as (
    (select 'churn_only' as strategy, * from priorities order by churn_probability desc, customer_id limit 200)
    union all select 'priority', * from priorities where priority_rank <= 200
)
select strategy, count(clv) as n_selected, avg(clv) as avg_clv, sum(retention_priority_score) as total_clv_at_risk,
       (select (count(*) - count(distinct customer_id)) / 2 from lists) as overlap_pct,
       (select count(*) from priorities where churn_probability = (select max(churn_probability) from priorities))
           as n_at_max_probability
from {names(("churn_only", "priority"), "strategy")} left join lists using (strategy) group by strategy"""

_WITH_AUDITED = f"""{_WITH_PRIORITIES},
audited as (
    select e.*, is_churned, count(day) as actual_purchases, sum(spend) / count(day) as actual_value
    from estimates e join churn_labels using (customer_id)
    left join (from purchase_days where day between date '2011-06-10' and date '2011-12-09') using (customer_id)
    group by all
)"""

FORECAST_AUDIT_JOB = f"""{_WITH_AUDITED},
overall as (
    select {correlation("expected_purchases", "actual_purchases")} as overall_corr,
           avg(abs(expected_purchases - actual_purchases)) as overall_mae
    from audited
)
select {bin_index("expected_purchases")} as decile, count(*) as n_customers, avg(expected_purchases) as mean_predicted,
       avg(actual_purchases) as mean_actual, count(*) filter (is_churned) as n_no_sale, overall_corr, overall_mae
from audited, overall, ({quantiles("audited", "expected_purchases", 10)}) group by all"""

SPEND_FORECAST_AUDIT = f"""{_WITH_AUDITED}
select value_source, count(*) as n_customers, avg(expected_value_per_purchase) as mean_predicted,
       avg(actual_value) as mean_actual, {correlation("expected_value_per_purchase", "actual_value")} as pearson_r
from audited where actual_purchases > 0 group by all"""
