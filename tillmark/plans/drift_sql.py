"""The drift plans as DuckDB SQL."""

from tillmark.plans.drift import CATEGORICAL_INPUTS, CONTINUOUS_INPUTS
from tillmark.plans.engineering_sql import THRESHOLDS, engineered
from tillmark.plans.inputs_sql import (
    SCORES,
    bin_index,
    cells,
    names,
    quantiles,
    risk_band,
)
from tillmark.sources.schemas import MEASURES

_SEVERITY = "case when psi >= 0.25 then 'major' when psi >= 0.1 then 'moderate' when psi >= 0 then 'none' end"


def psi_term(reference_share: str, current_share: str) -> str:
    reference = f"greatest({reference_share}, 0.0001)"
    current = f"greatest({current_share}, 0.0001)"
    return f"({current} - {reference}) * ln({current} / {reference})"


def _psi_query(binned_query: str) -> str:
    """Build a population stability index (PSI) query per ``feature`` from rows with ``bin`` and ``is_reference``."""
    return f"""
    select feature, if(sum(earlier) * sum(later) > 0, sum(term), null) as psi, {_SEVERITY} as severity,
           count(*) filter (earlier > 0) as n_categories_reference, count(*) filter (later > 0) as n_categories_current
    from (
        select feature, count(*) filter (is_reference) as earlier, count(*) filter (not is_reference) as later,
               {psi_term("earlier / sum(earlier) over own", "later / sum(later) over own")} as term
        from ({binned_query}) where bin is not null group by feature, bin window own as (partition by feature)
    ) group by feature"""


def _categorical_drift_query(relation: str, columns: tuple[str, ...]) -> str:
    return _psi_query(
        f"select *, value as bin from ({cells(relation, columns, 'is_reference', 'varchar')})"
    )


def _numeric_drift_query(unpivoted_query: str) -> str:
    return f"""
    with present as (select * from ({unpivoted_query}) where value is not null),
    deciles as ({quantiles("(from present where is_reference)", "value", 10, "feature")}),
    counted as (
        select feature, value, sum(is_reference::int) as earlier, count(*) - earlier as later
        from present group by feature, value
    ),
    gaps as (
        select *, abs(sum(earlier) over so_far / sum(earlier) over own
                      - sum(later) over so_far / sum(later) over own) as gap
        from counted window own as (partition by feature), so_far as (partition by feature order by value)
    ),
    tests as (
        select feature, sum(earlier)::bigint as n_reference, sum(later)::bigint as n_current, max(gap) as ks_statistic,
               ks_statistic * sqrt(n_reference * n_current / (n_reference + n_current)) as scaled,
               sum(value * earlier) / n_reference as reference_mean, sum(value * later) / n_current as current_mean
        from gaps group by feature having n_reference > 0 and n_current > 0
    )
    select feature, n_reference, n_current, psi, severity, ks_statistic,
           if(scaled < 0.05, 1, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * (k * scaled) ** 2) for k in range(1, 200)]))
               as ks_p_value,
           ks_p_value < 0.05 as ks_drifted, reference_mean, current_mean
    from tests join ({_psi_query(f"select *, {bin_index('value')} as bin from present join deciles using (feature)")})
    using (feature)"""


_SNAPSHOTS = """
sides as (
    select *, cutoff_date = date '2011-06-09' as is_reference,
           avg_interpurchase_days is null as avg_interpurchase_days_is_missing,
           std_interpurchase_days is null as std_interpurchase_days_is_missing
    from partner_features where cutoff_date = date '2011-03-09' or cutoff_date = date '2011-06-09' and not is_holdout
)"""

_RUNS = f"""{SCORES},
runs as (
    select *, model_name as feature, score as value, cutoff_date = date '2011-06-09' as is_reference
    from scores where cutoff_date in (date '2011-03-09', date '2011-06-09')
)"""

NUMERIC_DRIFT_REPORT = f"""
with {_SNAPSHOTS}
select * exclude (n_reference, n_current)
from {names(MEASURES)} left join ({_numeric_drift_query(cells("sides", keep="is_reference"))}) using (feature)"""

CATEGORICAL_DRIFT_REPORT = (
    f"with {_SNAPSHOTS} {_categorical_drift_query('sides', CATEGORICAL_INPUTS[:-1])}"
)

PREDICTION_DRIFT = f"with {_RUNS} select * rename (feature as model_name) from ({_numeric_drift_query('from runs')})"

RISK_BAND_SHIFT = f"""
with {_RUNS}, bands as (select *, unnest(['Low', 'Medium', 'High']) as risk_band from runs)
select model_name, risk_band,
       count(*) filter (is_reference and risk_band = {risk_band("score")}) as n_reference,
       count(*) filter (not is_reference and risk_band = {risk_band("score")}) as n_current,
       100 * n_reference / nullif(count(*) filter (is_reference), 0) as reference_pct,
       100 * n_current / nullif(count(*) filter (not is_reference), 0) as current_pct
from bands group by model_name, risk_band"""

SCORE_HISTOGRAM = f"""
with {SCORES}, bins as (select *, unnest(range(25))::int as bin_no from scores)
select model_name, cutoff_date, bin_no, bin_no / 25 as lower_edge,
       count(*) filter (score >= bin_no / 25 and (score < (bin_no + 1) / 25 or bin_no = 24)) as n_customers,
       25 * n_customers / count(*) as density
from bins group by model_name, cutoff_date, bin_no"""

DRIFT_MONITORING_JOB = f"""
with {THRESHOLDS}, {_RUNS},
both_sides as (
    select * exclude (is_churned), true as is_reference from train
    union all select *, false from partner_features where cutoff_date = date '2011-03-09'
),
sides as ({engineered("both_sides")})
select feature, 'numeric' as kind, psi, severity, ks_statistic, ks_drifted
from {names(CONTINUOUS_INPUTS)}
left join ({_numeric_drift_query(cells("sides", CONTINUOUS_INPUTS, "is_reference"))}) using (feature)
union all
select feature, 'categorical', psi, severity, null, null from ({_categorical_drift_query("sides", CATEGORICAL_INPUTS)})
union all
select 'churn_probability', 'prediction', psi, severity, ks_statistic, ks_drifted
from {names(("final",))} left join ({_numeric_drift_query("from runs")}) using (feature)"""

DRIFT_STATUS = f"""
select count(*) filter (kind != 'prediction' and severity = 'major') as n_major,
       count(*) filter (kind != 'prediction' and severity = 'moderate') as n_moderate,
       coalesce(list(feature order by feature) filter (kind != 'prediction' and severity = 'major'), [])
           as major_features,
       max(psi) filter (kind = 'prediction') as prediction_psi,
       max(ks_drifted) filter (kind = 'prediction') as prediction_drifted
from ({DRIFT_MONITORING_JOB})"""
