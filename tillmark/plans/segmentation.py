"""Behavioural segmentation of partner shop customers, with cluster validation reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, expr, lit, struct, when

from tillmark.models.clustering import (
    fit_kmeans,
    nearest_centre,
    approx_silhouette_scores,
    with_divisive_cluster,
)
from tillmark.models.power import PowerScaler
from tillmark.operators import segments
from tillmark.operators.labels import select_labels
from tillmark.operators.reshape import with_group_summary
from tillmark.operators.splits import repeated_half_splits
from tillmark.plans.inputs import load_partner_snapshot
from tillmark.runtime import create_local_df, materialise
from tillmark.settings import DEFAULT_DEFINITION, TRAINING_CUTOFF, ChurnDefinition
from tillmark.sources.tables import read_table
from tillmark.sources.warehouse import Replace, Warehouse

SEGMENT_FEATURES = (
    "recency_days",
    "frequency",
    "monetary_total",
    "tenure_days",
    "distinct_products",
    "spend_ratio_90d",
    "account_value",
)
N_SEGMENTS = 4
SCANNED_COUNTS = range(2, 9)
STABILITY_REPEATS = 5


def _load_segment_features(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    return (
        load_partner_snapshot(spark, data_dir, cutoff)
        .select("customer_id", *SEGMENT_FEATURES)
        .dropna()
    )


def _scale_features(customers: DataFrame) -> DataFrame:
    """Power-scale the features so a few wholesalers do not form their own clusters. Keep the originals in ``raw``."""
    scaler = PowerScaler(SEGMENT_FEATURES).fit(customers)
    scaled_df = scaler.transform(customers.withColumn("raw", struct(*SEGMENT_FEATURES)))
    return materialise(
        scaled_df.select("customer_id", "raw", array(*SEGMENT_FEATURES).alias("point"))
    )


def _assign_clusters(points: DataFrame) -> DataFrame:
    centres = [
        centre
        for model in fit_kmeans(points, [(0, N_SEGMENTS)])
        for centre in model.centres.tolist()
    ]
    nearest = nearest_centre(lit(centres).cast("array<array<double>>"))
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")


def power_transform_fit(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit the Yeo-Johnson lambda and scaling parameters for each segmentation feature."""
    return (
        PowerScaler(SEGMENT_FEATURES)
        .fit(_load_segment_features(spark, data_dir, cutoff))
        .summary(spark)
    )


def cluster_count_scan(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Report k-means inertia, silhouette score and centres for k from 2 to 8, to help choose the number of clusters."""
    points = _scale_features(_load_segment_features(spark, data_dir, cutoff))
    n_distinct = (
        points.select("point").distinct().limit(max(SCANNED_COUNTS) + 1).count()
    )
    models = fit_kmeans(points, [(0, k) for k in SCANNED_COUNTS if k < n_distinct])
    n_customers = points.count()
    rows = [
        (model.k, n_customers, model.inertia, silhouette, model.centres.tolist())
        for model, silhouette in zip(models, approx_silhouette_scores(points, models))
    ]
    schema = "k int, n_customers bigint, inertia double, silhouette double, centres array<array<double>>"
    return create_local_df(spark, rows, schema)


def segmentation_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    definition: ChurnDefinition = DEFAULT_DEFINITION,
) -> DataFrame:
    """Cluster the customers into four named segments and publish them with their profiles.

    Churn labels are used only for profiling, so differences in churn rate independently validate the segments.
    """
    customers = _load_segment_features(spark, data_dir, definition.cutoff)
    labels = select_labels(read_table(spark, data_dir, "partner_labels"), definition)
    assignments = _assign_clusters(_scale_features(customers)).select(
        "customer_id", "squared_distance", "cluster_id", "raw.*"
    )
    labelled_df = materialise(assignments.join(labels, "customer_id", "left"))
    profile_metrics = {"churn_rate": col("is_churned")}
    profiles = materialise(
        segments.profile_segments(
            labelled_df, "cluster_id", SEGMENT_FEATURES, profile_metrics
        )
    )

    medians: dict[int, dict[str, float]] = {}
    for row in profiles.collect():
        medians.setdefault(row.cluster_id, {})[row.feature] = row.median_value
    segment_names = create_local_df(
        spark,
        segments.name_clusters(medians).items(),
        "cluster_id int, segment_name string",
    )
    customer_segments = labelled_df.join(broadcast(segment_names), "cluster_id")
    segment_profiles = profiles.join(segment_names, "cluster_id")
    Warehouse(spark, warehouse_dir).publish(
        Replace(
            "customer_segments",
            customer_segments.orderBy("cluster_id", "customer_id"),
            as_csv=True,
        ),
        cluster_profiles=segment_profiles.drop("mean_value", "z_score"),
        cluster_means=segment_profiles.select(
            "cluster_id", "segment_name", "feature", "mean_value", "z_score"
        ),
    )
    return customer_segments.select(
        "customer_id", "cluster_id", "segment_name", "squared_distance"
    )


def segment_stability(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Measure split-half stability: cluster each half, then score how well A's centres reproduce B's clusters."""
    halves = repeated_half_splits(
        _scale_features(_load_segment_features(spark, data_dir, cutoff)).drop("raw"),
        STABILITY_REPEATS,
    )
    population = expr("2 * (repeat_no - 1) + int(half = 'b')")
    fit_specs = [
        (population_id, N_SEGMENTS) for population_id in range(2 * STABILITY_REPEATS)
    ]
    centres_by_population = {
        model.population: model.centres.tolist()
        for model in fit_kmeans(halves, fit_specs, population)
    }
    centres = create_local_df(
        spark,
        [
            (
                repeat + 1,
                centres_by_population.get(2 * repeat),
                centres_by_population.get(2 * repeat + 1),
            )
            for repeat in range(STABILITY_REPEATS)
        ],
        "repeat_no int, of_a array<array<double>>, of_b array<array<double>>",
    )
    assignments = materialise(
        halves.join(broadcast(centres), "repeat_no").select(
            "repeat_no",
            "customer_id",
            "half",
            nearest_centre(expr("if(half = 'a', of_a, of_b)"))["cluster_id"].alias(
                "own_cluster"
            ),
            when(col("half") == "b", nearest_centre(col("of_a"))["cluster_id"]).alias(
                "other_cluster"
            ),
        )
    )
    cluster_columns = ("own_cluster", "other_cluster")
    contingency_df = segments.contingency_table(
        assignments.where("half = 'b'"), *cluster_columns, ["repeat_no"]
    )
    ari_scores = materialise(
        segments.adjusted_rand_index(contingency_df, *cluster_columns, ["repeat_no"])
    )
    mean_ari = ari_scores.agg(avg("adjusted_rand").alias("mean_adjusted_rand"))
    return with_group_summary(
        assignments, with_group_summary(ari_scores, mean_ari), ["repeat_no"]
    )


def cluster_method_agreement(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Cross-tabulate k-means segments with four hierarchical clusters to check they are not an algorithm artefact."""
    points = _scale_features(_load_segment_features(spark, data_dir, cutoff))
    kmeans_df = _assign_clusters(points).withColumnRenamed(
        "cluster_id", "kmeans_cluster"
    )
    assignments = with_divisive_cluster(kmeans_df, N_SEGMENTS, "hierarchical_cluster")
    return segments.agreement_table(
        assignments, "kmeans_cluster", "hierarchical_cluster"
    )
