"""Tumbling-bucket counts and their per-source statistics.

Counts are one grouped aggregate per (source, bucket, key): Spark combines
map-side before the shuffle, so a hot address costs one partial row per task,
not one shuffled row per event. Statistics reduce each source's counts to one
row, a table whose size is bounded by the number of sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import bucket_start


def distinct_lines(events: DataFrame, *cols) -> DataFrame:
    """The given columns of each distinct log line (replayed copies collapse).

    Copies of a line are exact, so a distinct over the line key plus the
    columns a job needs is one narrow, map-side-combined shuffle. Events
    without the line key hold each line once already and need no shuffle.
    """
    if "line_no" not in events.columns:
        return events.select(*cols)
    return events.select(*cols, "file_path", "line_no").distinct()


def counts_by_key(events: DataFrame, key: str, window_minutes: int = 5) -> DataFrame:
    """Events per (source, bucket start, key); null times and null keys are left out.

    Rows with a null time or key are dropped by counting only complete rows
    and keeping groups with a count, rather than by a filter on the parsed
    columns: such a filter is pushed down to the scan with the whole parse
    expression copied into it, which would parse every line twice.
    """
    complete = F.col("timestamp").isNotNull() & F.col(key).isNotNull()
    return (
        distinct_lines(events, "source", bucket_start(F.col("timestamp"), window_minutes).alias("timestamp"), key)
        .groupBy("source", "timestamp", key)
        .agg(F.count_if(complete).alias("event_count"))
        .where(F.col("event_count") > 0)
    )


def counts_by_ip(events: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Events per source, tumbling bucket and source address."""
    return counts_by_key(events, "source_ip", window_minutes)


def counts_by_action(events: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Events per source, tumbling bucket and action (web events have none)."""
    return counts_by_key(events, "action", window_minutes)


def count_statistics(counts: DataFrame, value: str = "event_count") -> DataFrame:
    """Per source: n, mean, sample std, median, min, max, q25, q75, iqr of the counts.

    Quartiles interpolate linearly between sorted values at (n-1)p. The exact
    percentile keeps one entry per distinct count value, which stays small for
    bucket counts however many buckets there are.
    """
    x = F.col(value).cast("double")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    return (
        counts.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            q.alias("_q"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        )
        .select(
            "source", "n", "mean",
            # stddev_samp of one value is NaN in Spark; the statistic is undefined there.
            F.when(F.col("n") > 1, F.col("std")).alias("std"),
            F.col("_q")[1].alias("median"),
            "min", "max",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[2].alias("q75"),
            (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
        )
    )


def approx_count_statistics(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """count_statistics with quartiles from a bounded-memory quantile sketch.

    Each quartile is an actual count value whose rank is within n/accuracy of
    the exact position; n, mean, std, min and max stay exact.
    """
    x = F.col("event_count").cast("double")
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return (
        counts.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
            q.alias("_q"),
        )
        .select(
            "source", "n", "mean",
            F.when(F.col("n") > 1, F.col("std")).alias("std"),
            "min", "max",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q75"),
            (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
        )
    )
