"""Features of the learned detector: count, hour of day, weekday; per-source standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["event_count", "hour_of_day", "day_of_week"]
SCALED = {"event_count": "z_event_count", "hour_of_day": "z_hour", "day_of_week": "z_weekday"}


def time_features(counts: DataFrame) -> DataFrame:
    """Adds hour_of_day (0-23) and day_of_week (Monday 0 ... Sunday 6) of the bucket start."""
    return counts.select(
        "source", "timestamp", "source_ip", "event_count",
        F.hour("timestamp").alias("hour_of_day"),
        F.weekday("timestamp").alias("day_of_week"),
    )


def scaling_parameters(features: DataFrame) -> DataFrame:
    """Per source: mean and population deviation of each feature (one row per source)."""
    aggs = []
    for f in FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}_mean"), F.stddev_pop(x).alias(f"{f}_sd")]
    return features.groupBy("source").agg(*aggs)


def apply_scaling(features: DataFrame, params: DataFrame) -> DataFrame:
    """(x - mean) / sd per feature with the source's parameters; sd 0 gives 0."""
    # One row per source: broadcast.
    joined = features.join(F.broadcast(params), "source", "left")
    out = [F.col(c) for c in features.columns]
    for f, z in SCALED.items():
        mean, sd = F.col(f"{f}_mean"), F.col(f"{f}_sd")
        out.append(F.when(sd == 0, F.lit(0.0)).otherwise((F.col(f).cast("double") - mean) / sd).alias(z))
    return joined.select(*out)


def standardize_features(features: DataFrame) -> DataFrame:
    """Centre and scale the three features per source by mean and population deviation."""
    scaled = apply_scaling(features, scaling_parameters(features))
    return scaled.select("source", "timestamp", "source_ip", "event_count", *SCALED.values())
