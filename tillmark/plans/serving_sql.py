"""DuckDB SQL equivalents of the serving plans."""

from tillmark.plans.inputs_sql import cells, risk_band
from tillmark.plans.snapshots_sql import snapshot_ctes
from tillmark.plans.value_sql import PRIORITIES_CTES

_SERVED_CTES = f"""
with {snapshot_ctes()}, {PRIORITIES_CTES},
served as (
    select *, {risk_band("churn_probability")} as risk_band
    from snapshots left join priorities using (customer_id) left join crm_segments using (customer_id)
)"""

SERVED_CUSTOMER_TABLE = f"""{_SERVED_CTES}
select customer_id, country_name, recency_days, frequency, monetary_total, tenure_days, is_churned,
       churn_probability, risk_band, clv, retention_priority_score, quadrant, segment_name
from served"""

POPULATION_OVERVIEW = f"""{_SERVED_CTES}
select dimension, group_name, count(*) as n_customers, avg(is_churned::int) as churn_rate,
       avg(churn_probability) as mean_churn_probability, avg(clv) as mean_clv, sum(clv) as total_clv,
       sum(retention_priority_score) as value_at_risk
from (
    select *, unnest(['all', 'risk_band', 'quadrant', 'segment_name']) as dimension,
           unnest(['all', risk_band, quadrant, segment_name]) as group_name
    from served
) where group_name is not null group by all"""

TOP_CUSTOMERS = f"""{_SERVED_CTES}
select rank_by, row_number() over (partition by rank_by order by value desc, customer_id)::int as list_rank,
       customer_id, churn_probability, clv, retention_priority_score, segment_name
from (
    select *, unnest(['retention_priority_score', 'churn_probability', 'clv']) as rank_by,
           unnest([retention_priority_score, churn_probability, clv]) as value
    from served
) where value is not null qualify list_rank <= 10"""

SEGMENT_MEMBER_LISTS = f"""{_SERVED_CTES}
select customer_id, segment_name,
       row_number() over (partition by segment_name order by priority_rank nulls last, customer_id) as member_rank,
       churn_probability, clv, retention_priority_score, recency_days, frequency, monetary_total, tenure_days,
       country_name
from served where segment_name is not null"""

_PROFILE_FEATURES = (
    "recency_days",
    "frequency",
    "monetary_total",
    "tenure_days",
    "clv",
    "distinct_products",
    "spend_ratio_90d",
)

SEGMENT_PROFILES = f"""{_SERVED_CTES},
cells as ({cells("served", _PROFILE_FEATURES, "segment_name, is_churned, churn_probability")})
select segment_name, feature, count(*) as n_customers, avg(is_churned::int) as churn_rate,
       avg(churn_probability) as mean_churn_probability, median(value) as median_value, avg(value) as mean_value,
       (mean_value - avg(mean_value) over across) / nullif(stddev_samp(mean_value) over across, 0) as z_score
from cells where segment_name is not null group by segment_name, feature window across as (partition by feature)"""

SEGMENT_QUADRANT_AGREEMENT = f"""{_SERVED_CTES},
tagged as (
    select segment_name, quadrant from priorities join crm_segments using (customer_id) where segment_name is not null
),
partners as (
    select count(*) over (partition by segment_name, quadrant) - 1 as in_both, count(*) over () - 1 as in_all,
           count(*) over (partition by segment_name) - 1 as in_segment,
           count(*) over (partition by quadrant) - 1 as in_quadrant
    from tagged
),
agreement as (
    select sum(in_segment) * sum(in_quadrant) / nullif(sum(in_all), 0) as by_chance,
           coalesce((sum(in_both) - by_chance) / nullif(sum(in_segment + in_quadrant) / 2 - by_chance, 0), 1) as index
    from partners
)
select segment_name, q.quadrant, count(*) filter (t.quadrant = q.quadrant) as n_customers, index as adjusted_rand
from tagged t, (select distinct quadrant from tagged) q, agreement group by all"""
