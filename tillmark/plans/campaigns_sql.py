"""DuckDB SQL reference queries for the campaign plans."""

from tillmark.plans.inputs_sql import SCORES, bin_index, quantiles

_TRIAL = f"""{SCORES},
trial as (
    select distinct model_name, customer_id, score, treatment, not observed_churn as kept
    from scores join campaign_outcomes using (customer_id)
    where cutoff_date = date '2011-06-09' and observed_churn is not null
)"""

QINI_CURVE = f"""
with {_TRIAL},
walked as (
    select model_name, row_number() over so_far as n_targeted, customer_id,
           n_targeted / count(*) over (partition by model_name) as targeted_share,
           count(*) filter (treatment and kept) over so_far
           - coalesce(count(*) filter (not treatment and kept) over so_far * count(*) filter (treatment) over so_far
                      / nullif(count(*) filter (not treatment) over so_far, 0), 0) as qini
    from trial window so_far as (partition by model_name order by score desc, customer_id)
)
select *, targeted_share * max_by(qini, n_targeted) over (partition by model_name) as random_reference from walked"""

AUUC_RANKING = f"""
with gains as (
    select *, qini - random_reference as gain,
           lead(gain) over (partition by model_name order by n_targeted) as next_gain
    from ({QINI_CURVE})
)
select model_name, count(*) as n_customers, max_by(qini, n_targeted) as final_qini,
       coalesce(sum((gain + next_gain) / 2), 0) / count(*) as auuc,
       row_number() over (order by auuc desc, model_name)::int as auuc_rank
from gains group by model_name"""

UPLIFT_BY_DECILE = f"""
with {_TRIAL}, binned as (
    select *, {bin_index("score")} as decile
    from trial join ({quantiles("trial", "score", 10, "model_name")}) using (model_name)
)
select model_name, decile, count(*) filter (treatment) as n_treatment, count(*) filter (not treatment) as n_control,
       avg(kept::int) filter (treatment) as retention_rate_treatment,
       avg(kept::int) filter (not treatment) as retention_rate_control,
       retention_rate_treatment - retention_rate_control as observed_uplift, avg(score) as mean_score
from binned group by model_name, decile"""
