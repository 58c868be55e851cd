"""Sender analytics: weekly cohort retention and behavioural segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.export import Export
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.grouping import summarize
from ledgerkit.session import cached, materialize_and_measure

NUM_SEGMENTS = 6
# Restart k-means until the fraction of unexplained variance is at most this threshold.
GOOD_FIT_THRESHOLD = 0.15
MAX_KMEANS_RUNS = 8

_COUNT_COLUMNS = ("tx_count", "active_days", "target_count", "method_count")


def compute_weekly_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly retention for sender cohorts defined by their first active week."""
    weekly_activity = summarize(
        select_distinct_by(
            transactions, ["hash"], "from_address", "trunc(block_date, 'week') AS week"
        ),
        ["from_address", "week"],
        "count(*) AS tx_count",
    )
    cohort_activity = summarize(
        weekly_activity.selectExpr(
            "*", "min(week) OVER (PARTITION BY from_address) AS cohort_week"
        ),
        ["cohort_week", "int(datediff(week, cohort_week) DIV 7) AS week_offset"],
        "count(*) AS active_senders",
        "sum(tx_count) AS tx_count",
    )
    # All members of a cohort are active in its first week, so the maximum is the cohort size.
    cohort_size_expr = "max(active_senders) OVER (PARTITION BY cohort_week)"
    return cohort_activity.selectExpr(
        "cohort_week",
        "week_offset",
        f"{cohort_size_expr} AS cohort_size",
        "active_senders",
        "tx_count",
        f"active_senders / {cohort_size_expr} AS retention",
    )


def build_sender_profiles(transactions: DataFrame) -> DataFrame:
    """Count transactions and distinct active days, targets and methods per sender."""
    return summarize(
        select_distinct_by(
            transactions,
            ["hash"],
            "from_address",
            "block_date",
            "to_address",
            "method_id",
        ),
        ["from_address"],
        "count(*) AS tx_count",
        "count(DISTINCT block_date) AS active_days",
        "count(DISTINCT to_address) AS target_count",
        "count(DISTINCT method_id) AS method_count",
    )


def assign_segments(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` column to sender profiles using k-means on log-transformed counts."""
    feature_exprs = [f"log1p({name})" for name in _COUNT_COLUMNS]
    variance_expr = " + ".join(f"var_pop({expr})" for expr in feature_exprs)
    profiles, total_sum_squares = materialize_and_measure(
        profiles, f"coalesce(count(*) * ({variance_expr}), 0)"
    )
    if not total_sum_squares:
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )
    candidates = []
    with cached(features.select("features")) as training_data:
        for seed in range(MAX_KMEANS_RUNS):
            # The block solver fails if there are fewer distinct points than clusters.
            kmeans = KMeans(
                k=num_segments,
                seed=seed,
                tol=0.01,
                solver="row",
                predictionCol="segment",
            )
            model = kmeans.fit(training_data)
            candidates.append((model.summary.trainingCost, seed, model))
            if candidates[-1][0] <= GOOD_FIT_THRESHOLD * total_sum_squares:
                break
    return min(candidates)[2].transform(features).drop("features")


def sender_weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for each weekly cohort of new senders."""
    return compute_weekly_retention(Export(spark, data_dir)["evm_transactions"])


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into six segments to separate bots and exchanges from occasional users."""
    return assign_segments(
        build_sender_profiles(Export(spark, data_dir)["evm_transactions"])
    )
