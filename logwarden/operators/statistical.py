"""Statistical detectors over bucket counts: z-score, interquartile fences, rolling z-score.

Each source has its own baseline. The per-source statistics table has one
row per source, so it is broadcast to the counts: no shuffle of the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .timeseries import count_statistics


def _with_stats(counts: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
    # One row per source: a broadcast side whose size does not grow with the data.
    return counts.join(F.broadcast(stats.select("source", *cols)), "source", "left")


def zscore_column(count, mean, std):
    """(count - mean) / std; 0 when std is 0, null when std is null."""
    return F.when(std == 0, F.lit(0.0)).otherwise((count - mean) / std)


def zscore_anomalies(counts: DataFrame, threshold: float = 3.0, stats: DataFrame | None = None) -> DataFrame:
    """Adds z_score and is_anomaly (|z| > threshold, strictly; false when z is null)."""
    stats = stats if stats is not None else count_statistics(counts)
    z = zscore_column(F.col("event_count"), F.col("mean"), F.col("std"))
    return (
        _with_stats(counts, stats, ["mean", "std"])
        .withColumn("z_score", z)
        .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z_score")) > F.lit(threshold), F.lit(False)))
        .drop("mean", "std")
    )


def iqr_anomalies(counts: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Adds lower_bound = q25 - 1.5 iqr, upper_bound = q75 + 1.5 iqr and is_anomaly (strictly outside)."""
    stats = stats if stats is not None else count_statistics(counts)
    c = F.col("event_count")
    return (
        _with_stats(counts, stats, ["q25", "q75", "iqr"])
        .withColumn("lower_bound", F.col("q25") - 1.5 * F.col("iqr"))
        .withColumn("upper_bound", F.col("q75") + 1.5 * F.col("iqr"))
        .withColumn(
            "is_anomaly",
            F.coalesce((c < F.col("lower_bound")) | (c > F.col("upper_bound")), F.lit(False)),
        )
        .drop("q25", "q75", "iqr")
    )


METHODS = ("zscore", "iqr")


def score_counts(counts: DataFrame, method: str = "zscore", threshold: float = 3.0) -> DataFrame:
    """Apply the named detector; columns z_score, lower_bound, upper_bound all present."""
    if method == "zscore":
        scored = zscore_anomalies(counts, threshold).select(
            "*", F.lit(None).cast("double").alias("lower_bound"), F.lit(None).cast("double").alias("upper_bound")
        )
    elif method == "iqr":
        scored = iqr_anomalies(counts).select("*", F.lit(None).cast("double").alias("z_score"))
    else:
        raise ValueError(f"unknown statistical method: {method!r}; expected one of {METHODS}")
    return scored.select(
        "source", "timestamp", "source_ip", "event_count", F.lit(method).alias("method"),
        "z_score", "lower_bound", "upper_bound", "is_anomaly",
    )


def zscore_threshold_sweep(counts: DataFrame, thresholds=(2.0, 2.5, 3.0)) -> DataFrame:
    """Per source and threshold: buckets, flagged (|z| > t) and flagged share, in one pass."""
    scored = zscore_anomalies(counts, threshold=max(thresholds))
    absz = F.abs(F.col("z_score"))
    per_source = scored.groupBy("source").agg(
        F.count(F.lit(1)).alias("buckets"),
        *[F.count_if(absz > F.lit(t)).alias(f"f{i}") for i, t in enumerate(thresholds)],
    )
    stack = F.explode(
        F.array(*[
            F.struct(F.lit(float(t)).alias("threshold"), F.col(f"f{i}").alias("flagged"))
            for i, t in enumerate(thresholds)
        ])
    )
    return per_source.select("source", "buckets", stack.alias("s")).select(
        "source",
        F.col("s.threshold").alias("threshold"),
        "buckets",
        F.col("s.flagged").alias("flagged"),
        (F.col("s.flagged") / F.col("buckets")).alias("flagged_share"),
    )


def rolling_zscore(
    counts: DataFrame, trailing_buckets: int = 12, threshold: float = 3.0, min_history: int = 3
) -> DataFrame:
    """Score each address's bucket count against its own trailing buckets.

    The baseline of a row is the mean and sample deviation of the same
    (source, address)'s previous ``trailing_buckets`` non-empty buckets, the
    current one excluded. Fewer than ``min_history`` earlier buckets give a
    null score. The window is partitioned by (source, address) and bounded,
    so each row reads a fixed number of neighbours.
    """
    w = (
        Window.partitionBy("source", "source_ip")
        .orderBy("timestamp")
        .rowsBetween(-trailing_buckets, -1)
    )
    x = F.col("event_count").cast("double")
    base = (
        counts.withColumn("history", F.count(x).over(w))
        .withColumn("rolling_mean", F.avg(x).over(w))
        .withColumn("rolling_std", F.stddev_samp(x).over(w))
    )
    enough = F.col("history") >= min_history
    z = F.when(enough, zscore_column(x, F.col("rolling_mean"), F.col("rolling_std")))
    return base.select(
        "source", "timestamp", "source_ip", "event_count",
        F.when(enough, F.col("rolling_mean")).alias("rolling_mean"),
        F.when(enough, F.col("rolling_std")).alias("rolling_std"),
        z.alias("z_score"),
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )
