"""The exploration plans as DuckDB SQL."""

from tillmark.plans.inputs_sql import LABELLED, bin_index, cells, names, quantiles
from tillmark.sources.schemas import MEASURES


def _chi_square_p_value(statistic: str, dof: str) -> str:
    """Build the p-value expression: one minus the power series of the regularised lower incomplete gamma function."""
    half = f"(({statistic}) / 2)"
    term = f"exp(({dof} / 2 + k) * ln({half}) - {half} - lgamma({dof} / 2 + k + 1))"
    return f"if({half} = 0, 1, greatest(0, 1 - list_sum([{term} for k in range(200 + 2 * {half}::int)])))"


CHURN_EXPLORATION_JOB = f"""
with {LABELLED},
cells as ({cells("labelled", ("tenure_days", "monetary_total", "distinct_products"), "is_churned")}),
large_countries as (
    select country_name from labelled group by all having count(*) >= 15 order by count(*) desc, country_name limit 8
),
buckets as (
    select feature, (1 + {bin_index("value")})::varchar as bucket, is_churned
    from cells join ({quantiles("cells", "value", 5, "feature")}) using (feature)
    union all select 'country_name', country_name, is_churned from labelled join large_countries using (country_name)
    union all select 'has_recent_spend', coalesce(spend_ratio_90d > 0, false)::varchar, is_churned from labelled
    union all select 'has_return', (return_invoices > 0)::varchar, is_churned from labelled
    union all select 'all', 'all', is_churned from labelled
)
select feature, bucket, count(*) as n_customers, avg(is_churned::int) as churn_rate from buckets group by all"""

MANN_WHITNEY_BY_CHURN = f"""
with {LABELLED}, cells as ({cells("labelled", keep="is_churned")}),
ranked as (
    select *, count(*) over (partition by feature, value) as tied,
           rank() over (partition by feature order by value) + (tied - 1) / 2 as mean_rank
    from cells where value is not null
),
sums as (
    select feature, count(*) filter (not is_churned) as n_retained, count(*) filter (is_churned) as n_churned,
           median(value) filter (not is_churned) as median_retained,
           median(value) filter (is_churned) as median_churned,
           coalesce(sum(mean_rank) filter (not is_churned), 0) - n_retained * (n_retained + 1) / 2 as u_stat,
           n_retained * n_churned / 12 * (count(*) + 1 - sum(tied * tied - 1) / nullif(count(*) * (count(*) - 1), 0))
               as variance
    from {names(MEASURES)} left join ranked using (feature) group by feature
)
select * exclude (variance), if(z_score is null, null, {_chi_square_p_value("greatest(z_score, 0) ** 2", "1")}) as p_value,
       p_value < 0.01 as is_significant
from (select *, (abs(u_stat - n_retained * n_churned / 2) - 0.5) / sqrt(nullif(variance, 0)) as z_score from sums)"""

CHI_SQUARE_BY_CHURN = f"""
with {LABELLED}, cells as ({cells("labelled", ("country_name", "is_uk"), "is_churned", "varchar")}),
pooled as (select *, if(count(*) over (partition by feature, value) < 15, 'Other', value) as category from cells),
categories as (select feature, category, count(*) as n from pooled group by all),
classes as (
    select feature, is_churned, count(*) / sum(count(*)) over (partition by feature) as share
    from pooled group by feature, is_churned
),
crossed as (
    select feature, n * share as expected, coalesce(found, 0) as observed,
           count(distinct category) over (partition by feature)::int as categories_tested,
           ((categories_tested - 1) * (count(distinct is_churned) over (partition by feature) - 1))::int as dof
    from categories join classes using (feature)
    left join (select feature, category, is_churned, count(*) as found from pooled group by all)
    using (feature, category, is_churned)
),
tests as (
    select feature, categories_tested, dof,
           if(dof = 0, 0, sum(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0) ** 2 / expected)) as chi2
    from crossed group by feature, categories_tested, dof
)
select *, {_chi_square_p_value("chi2", "dof")} as p_value, p_value < 0.01 as is_significant from tests"""
