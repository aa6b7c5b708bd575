"""The feature engineering plans as DuckDB SQL."""

from tillmark.models.engineering import DERIVED_FEATURES
from tillmark.models.inputs import NUMERIC_INPUTS
from tillmark.plans.inputs_sql import (
    LABELLED,
    bin_index,
    cells,
    quantiles,
    rounded_ratio,
)
from tillmark.plans.quality_sql import numeric_profile

THRESHOLDS = f"""{LABELLED},
train as (select * from labelled where not is_holdout),
thresholds as (
    select (select edges from ({quantiles("train", "recency_days", 5)})) as recency_edges,
           (select edges from ({quantiles("train", "frequency", 5)})) as frequency_edges,
           (select edges from ({quantiles("train", "monetary_total", 5)})) as monetary_edges,
           (select quantiles[4] from ({quantiles("train", "monetary_total", 4)})) as high_value_from
)"""


def engineered(relation: str) -> str:
    """Build a query that cleans feature rows and adds the derived features. Requires the ``thresholds`` CTE."""
    return f"""
    select f.* replace (least(f.return_rate, 1) as return_rate), f.return_rate as return_rate_raw,
           avg_interpurchase_days is null as avg_interpurchase_days_is_missing,
           std_interpurchase_days is null as std_interpurchase_days_is_missing,
           {rounded_ratio("monetary_total * 30.44", "greatest(tenure_days, 1)", 2, True)} as spend_per_tenure_month,
           {rounded_ratio("orders_last_90d", "frequency", 4, True)} as orders_ratio_90d,
           {rounded_ratio("distinct_products", "frequency", 3, True)} as products_per_order,
           {rounded_ratio("std_interpurchase_days", "avg_interpurchase_days", 3, True)} as purchase_regularity_cv,
           1 + len([edge for edge in recency_edges if edge >= recency_days])::int as recency_score,
           1 + {bin_index("frequency", "frequency_edges")} as frequency_score,
           1 + {bin_index("monetary_total", "monetary_edges")} as monetary_score,
           recency_score + frequency_score + monetary_score as rfm_score,
           monetary_total >= high_value_from as is_high_value
    from {relation} f, thresholds"""


_ENGINEERED = f"{THRESHOLDS}, engineered as ({engineered('labelled')})"

FEATURE_ENGINEERING_JOB = f"""
with {_ENGINEERED} select customer_id, is_holdout, is_churned, {", ".join(DERIVED_FEATURES)} from engineered"""

DERIVED_FEATURE_SUMMARY = f"""
with {THRESHOLDS}, engineered as ({engineered("train")}), cells as ({cells("engineered", DERIVED_FEATURES)})
{numeric_profile("feature")}"""

RFM_CHURN_GRADIENT = f"""
with {_ENGINEERED}
select rfm_score, count(*) as n_customers, avg(is_churned::int) as churn_rate
from engineered where not is_holdout group by all"""

THRESHOLD_LEAKAGE_CHECK = f"""
with {LABELLED}, sides (fitted_on, is_holdout) as (values ('train', false), ('holdout', true)),
fitted as (
    select fitted_on, (select count(*) from labelled l where l.is_holdout = s.is_holdout) as n_fitted,
           quantiles[4] as threshold
    from sides s left join ({quantiles("labelled", "monetary_total", 4, "is_holdout")}) using (is_holdout)
)
select fitted.*, if(n_fitted > 0, count(*) filter (monetary_total >= threshold), null) as n_holdout_flagged,
       n_holdout_flagged / nullif(count(customer_id), 0) as holdout_share
from fitted left join labelled on is_holdout group by fitted_on, n_fitted, threshold"""

_FILLED = ", ".join(
    f"coalesce({name}::double, median({name}::double) filter (not is_holdout) over (), 0) as {name}"
    for name in NUMERIC_INPUTS
)

MODEL_INPUT_MATRIX = f"""
with {_ENGINEERED},
slots as (select country_name, row_number() over (order by country_name)::int - 1 as country_slot from train group by 1)
select customer_id, is_holdout, {_FILLED}, country_slot, (select count(*)::int from slots) as n_country_slots
from engineered left join slots using (country_name)"""
