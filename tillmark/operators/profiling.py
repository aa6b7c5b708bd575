"""Data quality profiling for any table. Profiles report issues but never remove rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    count_if,
    date_format,
    desc,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    skewness,
    sqrt,
    stddev_samp,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillmark.functions.aggregates import total
from tillmark.functions.calendar import timestamp_ntz_literal
from tillmark.functions.exact import interpolate
from tillmark.operators.ordering import with_rank
from tillmark.operators.quantiles import exact_quantiles
from tillmark.operators.reshape import (
    aggregate_to_rows,
    with_group_summary,
    null_safe_left_join,
    melt,
)
from tillmark.runtime import create_local_df

# Target number of rows per partition for duplicate checks.
DUPLICATE_PARTITION_ROWS = 400_000

_FAILURES = (PySparkException, Py4JJavaError)


def missing_values(frame: DataFrame, table_name: str) -> DataFrame:
    """Return the null count and percentage of each column that has nulls, ranked by descending count."""
    counts = aggregate_to_rows(
        frame,
        [
            {
                "column_name": lit(name),
                "n_missing": count_if(isnull(name)),
                "n_rows": F.count("*"),
            }
            for name in frame.columns
        ],
    )
    rank_window = Window.partitionBy("table_name").orderBy(
        desc("n_missing"), "column_name"
    )
    return (
        counts.where("n_missing > 0")
        .withColumn("table_name", lit(table_name))
        .selectExpr(
            "table_name",
            "column_name",
            "n_missing",
            "100d * n_missing / n_rows as pct_missing",
        )
        .withColumn("missing_rank", F.row_number().over(rank_window))
    )


def _duplicate_check_partition_count(frame: DataFrame, n_checks: int) -> int:
    """Choose a shuffle partition count that limits memory use in both map and reduce tasks.

    Up to the bypass merge threshold, Spark streams rows to their partitions. Above it, each map task first buffers
    its whole input split in memory, which only pays off once splits are smaller than partitions at the threshold.
    """
    target_partitions = max(
        1, math.ceil(n_checks * frame.count() / DUPLICATE_PARTITION_ROWS)
    )
    bypass_threshold = int(
        frame.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        bypass_threshold
        if target_partitions > bypass_threshold
        and 0 < frame.rdd.getNumPartitions() <= bypass_threshold
        else target_partitions
    )


def _shuffle_key(
    frame: DataFrame, key: Sequence[str], subkeys: Mapping[str, Sequence[str]]
) -> Sequence[str]:
    """Return the columns common to all keys, avoiding floats because a window cannot reuse a shuffle on them."""
    if not subkeys:
        return key
    common_columns = [
        name for name in key if all(name in subkey for subkey in subkeys.values())
    ]
    return [
        name
        for name, dtype in frame.select(common_columns).dtypes
        if dtype not in ("float", "double")
    ] or key


def count_duplicates(
    frame: DataFrame,
    key: Sequence[str],
    check_name: str,
    subkeys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row counting duplicates on ``key``, excluding first occurrences. Nulls compare equal.

    ``subkeys`` maps additional check names to subsets of ``key``. Each adds a row and reuses the same shuffle.

    Nearly all keys are unique, so map-side aggregation would save little and hold a whole input split in memory.
    Rows are repartitioned first instead, with a partition count that scales with the number of rows and checks.
    """
    subkeys = subkeys or {}
    repartitioned = frame.repartition(
        _duplicate_check_partition_count(frame, 1 + len(subkeys)),
        *_shuffle_key(frame, key, subkeys),
    )
    key_counts = repartitioned.groupBy(*key).agg(F.count("*").alias("copies"))
    n_distinct = {check_name: F.count("*")}
    for i, (name, subkey) in enumerate(subkeys.items()):
        row_number = F.row_number().over(Window.partitionBy(*subkey).orderBy("copies"))
        key_counts = key_counts.withColumn(f"_first_{i}", row_number == 1)
        n_distinct[name] = count_if(f"_first_{i}")
    rows = [
        {
            "check_name": lit(name),
            "n_rows": total("copies"),
            "n_duplicates": total("copies") - n_values,
        }
        for name, n_values in n_distinct.items()
    ]
    return aggregate_to_rows(key_counts, rows)


def _type_and_integer_check(field: StructField) -> tuple[str, Column]:
    value, dtype = col(field.name), field.dataType
    if isinstance(dtype, StringType):
        return "text", value.rlike(r"\A-?[0-9]+\z")
    if isinstance(dtype, IntegralType):
        return "integer", value.isNotNull()
    if isinstance(dtype, FractionalType):
        return "floating", value % 1 == 0
    is_datetime = isinstance(dtype, (DateType, TimestampType, TimestampNTZType))
    return "datetime" if is_datetime else dtype.simpleString(), lit(False)


def profile_column_types(frame: DataFrame) -> DataFrame:
    """Compare each column's declared and inferred types to detect ids stored as floats or strings."""
    rows = []
    for field in frame.schema:
        declared_type, is_integer = _type_and_integer_check(field)
        rows.append(
            {
                "column_name": lit(field.name),
                "declared_kind": lit(declared_type),
                "n_values": F.count(field.name),
                "n_whole": count_if(is_integer),
            }
        )
    inferred_type = expr("""case when n_values = 0 then 'empty'
                when n_whole = n_values then 'integer'
                when declared_kind = 'text' and n_whole > 0 then 'mixed'
                else declared_kind end""")
    return aggregate_to_rows(frame, rows).withColumn("inferred_content", inferred_type)


def _count_rule_matches(
    frame: DataFrame, rules: Mapping[str, str]
) -> dict[str, int | Exception]:
    """Count matches for all rules in one scan, falling back to one scan per rule if any raises at runtime."""

    def try_count(rule_batch: Mapping[str, str]) -> dict[str, int | Exception]:
        try:
            return (
                frame.agg(
                    *(
                        count_if(expr(rule)).alias(name)
                        for name, rule in rule_batch.items()
                    )
                )
                .first()
                .asDict()
            )
        except _FAILURES as error:
            return dict.fromkeys(rule_batch, error)

    counts = try_count(rules)
    if not any(isinstance(count, Exception) for count in counts.values()):
        return counts
    # Scan without the rules, so an unreadable table fails the job instead of being reported as a rule error.
    frame.write.format("noop").mode("append").save()
    return {name: try_count({name: rule})[name] for name, rule in rules.items()}


def count_rule_violations(frame: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows that match each SQL predicate. A rule that cannot be evaluated reports its error."""
    results: dict[str, int | Exception] = {}
    for name, rule in rules.items():
        try:
            frame.where(rule)
        except PySparkException as error:
            results[name] = error
    valid_rules = {name: rule for name, rule in rules.items() if name not in results}
    if valid_rules:
        results.update(_count_rule_matches(frame, valid_rules))

    def format_result(result: int | Exception) -> tuple:
        if isinstance(result, Exception):
            return None, True, str(result).strip().partition("\n")[0]
        return result, False, None

    return create_local_df(
        frame.sparkSession,
        [(name, *format_result(results[name])) for name in rules],
        "rule_name string, violations bigint, has_error boolean, error_text string",
    )


def value_frequencies(frame: DataFrame, column: str) -> DataFrame:
    """Return the count, share and rank of each distinct value in a column, including null."""
    counts = frame.groupBy(column).agg(F.count("*").alias("n_rows"))
    ranked = with_rank(
        counts, [], [desc("n_rows"), asc_nulls_last(column)], "count_rank"
    )
    return with_group_summary(
        ranked, ranked.agg(F.sum("n_rows").alias("all_rows"))
    ).selectExpr(column, "n_rows", "n_rows / all_rows as row_share", "count_rank")


def profile_date_range(
    frame: DataFrame, timestamp_column: str, earliest: date, latest: date
) -> DataFrame:
    """Return row and customer counts, the observed time range, and counts of rows strictly outside the bounds.

    Date bounds are treated as midnight, so pass a datetime as ``latest`` to include the rest of that day.
    """
    timestamp = col(timestamp_column)
    return frame.agg(
        F.count("*").alias("n_rows"),
        count_distinct("customer_id").alias("n_customers"),
        F.min(timestamp).alias("min_observed"),
        F.max(timestamp).alias("max_observed"),
        count_if(timestamp < timestamp_ntz_literal(earliest)).alias("n_before"),
        count_if(timestamp > timestamp_ntz_literal(latest)).alias("n_after"),
        count_if(timestamp.isNull()).alias("n_null"),
    )


def column_quartiles(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's minimum, exact quartiles and maximum as the array ``quantiles``."""
    return exact_quantiles(melt(frame, columns, by), "value", 4, [*by, "feature"]).drop(
        "n_values"
    )


def numeric_profile(
    frame: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Return each column's count, mean, sample stddev, exact quartiles, bias-corrected skew and negative/zero counts.

    Pass precomputed ``column_quartiles`` output as ``quartiles`` to reuse it.
    """
    melted = melt(frame, columns, by)
    keys = [*by, "feature"]
    n = F.count("value")
    has_variance = F.min("value") < F.max("value")
    corrected_skew = skewness("value") * sqrt(n * (n - 1.0)) / (n - 2)
    moments = melted.groupBy(keys).agg(
        n.alias("n_values"),
        avg("value").alias("mean_value"),
        when(n > 1, when(has_variance, stddev_samp("value")).otherwise(0.0)).alias(
            "std_value"
        ),
        when(n > 2, when(has_variance, corrected_skew).otherwise(0.0)).alias("skew"),
        expr("count_if(value < 0) as n_negative"),
        expr("count_if(value = 0) as n_zero"),
    )
    quartiles = column_quartiles(frame, columns, by) if quartiles is None else quartiles
    quantile_names = ("min_value", "q25", "q50", "q75", "max_value")
    quantile_columns = [
        get("quantiles", i).alias(name) for i, name in enumerate(quantile_names)
    ]
    return null_safe_left_join(moments, quartiles, keys).select(
        *keys,
        "n_values",
        "mean_value",
        "std_value",
        *quantile_columns,
        "skew",
        "n_negative",
        "n_zero",
    )


def tukey_outliers(
    frame: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    iqr_multiplier: float = 1.5,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Count each column's values that are more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.

    Pass precomputed ``column_quartiles`` output as ``quartiles`` to reuse it.
    """
    melted = melt(frame, columns, by)
    keys = [*by, "feature"]
    q1 = get("quantiles", 1)
    q3 = get("quantiles", 3)
    multiplier_pct = round(100 * iqr_multiplier)
    quartiles = column_quartiles(frame, columns, by) if quartiles is None else quartiles
    fences = quartiles.select(
        *keys,
        interpolate(q1, q3, lit(-multiplier_pct), 100).alias("lower_fence"),
        interpolate(q1, q3, lit(100 + multiplier_pct), 100).alias("upper_fence"),
    )
    n_outliers = expr("count_if(value < lower_fence or value > upper_fence)")
    return (
        with_group_summary(melted, fences, keys)
        .groupBy(*keys, "lower_fence", "upper_fence")
        .agg(
            n_outliers.alias("n_outliers"),
            (100.0 * n_outliers / F.count("*")).alias("pct_outliers"),
        )
    )


def dominant_values(
    frame: DataFrame, by: Sequence[str] = (), near_constant_threshold: float = 0.99
) -> DataFrame:
    """Return the count and share of each column's most frequent value. Null counts as a value."""
    return (
        melt(frame, frame.columns, by, as_type="string")
        .groupBy(*by, col("feature").alias("column_name"), "value")
        .count()
        .groupBy(*by, "column_name")
        .agg(
            F.max("count").alias("top_count"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
        .withColumn("is_near_constant", col("top_share") >= near_constant_threshold)
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return the size and share of each observed ``is_churned`` class, and the majority-to-minority ratio."""
    class_counts = {False: count_if(~col("is_churned")), True: count_if("is_churned")}
    imbalance_ratio = try_divide(
        greatest(*class_counts.values()), least(*class_counts.values())
    )
    rows = [
        {
            "is_churned": lit(label),
            "n_customers": count,
            "pct_customers": try_divide(100.0 * count, F.count("is_churned")),
            "imbalance_ratio": imbalance_ratio,
        }
        for label, count in class_counts.items()
    ]
    return aggregate_to_rows(labelled, rows).where("n_customers > 0")


def approximate_percentiles(
    frame: DataFrame,
    measures: Mapping[str, Column],
    percentiles: Sequence[int],
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles in one scan with mergeable sketches. Each is an observed value with rank error <= 1/accuracy."""
    probabilities = [percentile / 100 for percentile in percentiles]
    rows = [
        {
            "measure_name": lit(name),
            "n_values": F.count(value),
            "found": percentile_approx(value.cast("double"), probabilities, accuracy),
        }
        for name, value in measures.items()
    ]
    return (
        aggregate_to_rows(frame, rows)
        .select("*", posexplode(lit(list(percentiles))).alias("at", "pct"))
        .selectExpr(
            "measure_name", "pct", "n_values", "get(found, at) as quantile_value"
        )
    )


def approximate_monthly_distinct_counts(
    merchandise: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Return exact line counts and revenue, and approximate distinct customers, orders and products, per month.

    A final 'all' row merges the monthly HyperLogLog sketches, so no line is read twice.
    """
    distinct_columns = {
        "approx_customers": "customer_id",
        "approx_orders": "invoice_no",
        "approx_products": "stock_code",
    }
    monthly_sketches = merchandise.groupBy(trunc("day", "month").alias("month")).agg(
        F.count("*").alias("n_lines"),
        expr("sum(quantity * unit_price) as revenue"),
        *(
            hll_sketch_agg(column, log2_registers).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    rollup_exprs = [
        total("n_lines").alias("n_lines"),
        total("revenue").cast("decimal(18,2)").alias("revenue"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in distinct_columns
        ),
    ]
    by_month = monthly_sketches.groupBy(
        date_format("month", "yyyy-MM").alias("period_name")
    ).agg(*rollup_exprs)
    return by_month.union(monthly_sketches.agg(lit("all"), *rollup_exprs))
