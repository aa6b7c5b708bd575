"""The evaluation plans as DuckDB SQL."""

from tillmark.plans.inputs_sql import SCORES, bin_index, quantiles

SCORED = f"""{SCORES},
scored as (
    select model_name, score, not exists (
        select 1 from invoices i
        where i.customer_id = s.customer_id and invoice_type = 'SALE'
          and invoice_ts >= date '2011-06-10' and invoice_ts < date '2011-12-10'
    ) as is_churned
    from scores s where cutoff_date = date '2011-06-09'
)"""

_CONFUSION = f"""{SCORED},
confusion as (
    select model_name, threshold_pct,
           count(*) filter (score >= threshold_pct / 100 and is_churned) as tp,
           count(*) filter (score >= threshold_pct / 100 and not is_churned) as fp,
           count(*) filter (score < threshold_pct / 100 and is_churned) as fn,
           count(*) filter (score < threshold_pct / 100 and not is_churned) as tn
    from (select *, unnest(range(5, 96))::int as threshold_pct from scored) group by all
)"""

_RATIOS = """coalesce(tp / nullif(tp + fp, 0), 0) as precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) as recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) as f1_score"""

CLASSIFICATION_METRICS = f"""
with {_CONFUSION},
ranked as (
    select *, rank() over (partition by model_name order by score)
              + (count(*) over (partition by model_name, score) - 1) / 2 as mean_rank,
           avg(is_churned::int) over (partition by model_name order by score desc) as precision_here
    from scored
),
areas as (
    select model_name, count(*) filter (is_churned) as n_churned,
           (avg(mean_rank) filter (is_churned) - (n_churned + 1) / 2) / nullif(count(*) - n_churned, 0) as roc_auc,
           coalesce(avg(precision_here) filter (is_churned), 0) as average_precision,
           avg((score - is_churned::int) ** 2) as brier_score
    from ranked group by model_name
)
select model_name, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) as accuracy, {_RATIOS},
       roc_auc, average_precision, brier_score
from confusion join areas using (model_name) where threshold_pct = 50"""

CONFUSION_MATRIX = f"""
with {_CONFUSION}
select *, 100 * n_customers / nullif(sum(n_customers) over (partition by model_name, is_churned), 0) as pct_of_class
from (
    select model_name, unnest([true, false, true, false]) as is_churned,
           unnest([true, true, false, false]) as predicted_churn, unnest([tp, fp, fn, tn]) as n_customers
    from confusion where threshold_pct = 50
)"""

ROC_PR_CURVES = f"""
with {SCORED}
select distinct model_name, score as threshold,
       count(*) filter (is_churned) over so_far as tp, count(*) filter (not is_churned) over so_far as fp,
       tp / nullif(count(*) filter (is_churned) over own, 0) as true_positive_rate,
       fp / nullif(count(*) filter (not is_churned) over own, 0) as false_positive_rate,
       tp / (tp + fp) as precision_score
from scored window own as (partition by model_name), so_far as (partition by model_name order by score desc)"""

RELIABILITY_CURVE = f"""
with {SCORED}
select model_name, {bin_index("score", "quantiles[2:10]")} as bin_no, count(*) as n_customers,
       avg(score) as mean_score, avg(is_churned::int) as churn_rate
from scored join ({quantiles("scored", "score", 10, "model_name")}) using (model_name) group by all"""

THRESHOLD_TABLE = f"""
with {_CONFUSION}
select model_name, threshold_pct, tp + fp as n_flagged, (tp + fp) / (tp + fp + fn + tn) as flagged_share, {_RATIOS}
from confusion where threshold_pct % 5 = 0"""

_PRICED = f"""{_CONFUSION},
scenarios (scenario, contact, success) as (values ('primary', 15, 0.25), ('cheap', 2, 0.12), ('expensive', 120, 0.20)),
worth as (
    select median(monetary_total::double)::decimal(18, 3) as value
    from partner_features where cutoff_date = date '2011-06-09' and not is_holdout
),
final_confusion as (
    select threshold_pct, coalesce(tp, 0) as tp, coalesce(fp, 0) as fp, coalesce(fn, 0) as fn, coalesce(tn, 0) as tn
    from (select unnest(range(5, 96))::int as threshold_pct)
    left join (from confusion where model_name = 'final') using (threshold_pct)
),
priced as (
    select scenario, threshold_pct, tp, fp, fn, tn,
           tp * (contact - success * value) + fp * contact + fn * success * value as total_cost,
           (tp + fn) * success * value - total_cost as net_value
    from final_confusion, scenarios, worth
)"""

COST_SWEEP = f"""
with {_PRICED} select * replace (total_cost::double as total_cost, net_value::double as net_value) from priced"""

OPTIMAL_THRESHOLDS = f"""
with {_PRICED}
select scenario, threshold_pct, p.total_cost::double as total_cost, net_value::double as net_value,
       (max(p.total_cost) filter (threshold_pct = 50) over own - p.total_cost)::double as gain_over_default,
       (tp + fp) / (tp + fp + fn + tn) as flagged_share
from priced p where p.total_cost is not null window own as (partition by scenario)
qualify row_number() over (partition by scenario order by p.total_cost, threshold_pct) = 1"""

REPRESENTATIVE_CUSTOMERS = f"""
with {SCORES}
select model_name, cutoff_date, case_name, customer_id, score
from (
    select *, unnest(['highest', 'lowest', 'borderline']) as case_name,
           unnest([-score, score, abs(score - 0.5)]) as distance
    from scores
)
qualify row_number() over (partition by model_name, cutoff_date, case_name order by distance, customer_id) = 1"""
