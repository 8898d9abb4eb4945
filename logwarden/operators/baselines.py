"""Daily summaries of bucket counts, from which the baseline of any period is told without the events.

A summary holds exact moments and a quantile sketch of bounded size. Both merge, so a period costs one row per
source and day, however many events it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARY = (
    "n bigint, total decimal(38,0), squares decimal(38,0), least bigint, most bigint, sketch binary, source string, day date"
)
SKETCH_SIZE = 800  # quartiles stray by less than half a percent of the ranks


def store_daily_summaries(counts: DataFrame, store: str) -> None:
    """Summarise bucket counts per source and day; a day that is stored again replaces its summary."""
    x = F.col("event_count").cast("decimal(19,0)")
    daily = counts.groupBy("source", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).cast("decimal(38,0)").alias("total"), F.sum(x * x).cast("decimal(38,0)").alias("squares"),
        F.min("event_count").alias("least"), F.max("event_count").alias("most"),
        F.expr(f"kll_sketch_agg_bigint(event_count, {SKETCH_SIZE})").alias("sketch"),
    )
    (daily.hint("rebalance", "source", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "day").parquet(store))


def _baseline(days: DataFrame, *period: str) -> DataFrame:
    merged = days.groupBy("source", *period).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.min("least").cast("double").alias("min"), F.max("most").cast("double").alias("max"),
        F.expr("kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch), array(0.25D, 0.5D, 0.75D))").alias("q"),
    )
    n, total = F.col("n"), F.col("total").cast("double")
    # The deviations add up to squares - total^2 / n; taken from whole numbers, so that close values do not cancel out.
    spread = (F.col("squares").cast("double") - total * total / n) / (n - 1)
    return merged.select(
        "source", *period, "n", (total / n).alias("mean"), F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)))).alias("std"),
        "min", "max", *[F.col("q")[i].cast("double").alias(c) for i, c in enumerate(("q25", "median", "q75"))],
    )


def read_baselines(spark: SparkSession, store: str, from_day: str | None = None, to_day: str | None = None) -> DataFrame:
    """The baseline of every source per week (named by its Monday) and over all stored days (week null).

    ``from_day`` and ``to_day`` (inclusive) narrow the days that are read."""
    days = spark.read.schema(SUMMARY).parquet(store)
    if from_day:
        days = days.where(F.col("day") >= F.lit(from_day).cast("date"))
    if to_day:
        days = days.where(F.col("day") <= F.lit(to_day).cast("date"))
    weekly = _baseline(days.withColumn("week", F.trunc("day", "week")), "week")
    whole = _baseline(days).withColumn("week", F.lit(None).cast("date"))
    return weekly.unionByName(whole)
