"""Store maintenance: retention, stored forest models, alert-store merges, bucket-count upserts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import alert_store as ast
from ..operators import features as fe
from ..operators import forest as fo
from ..operators.timeseries import counts_by_ip
from ..sources import catalog
from ..sources.lines import LINE_KEY
from ..sources.store import path_exists, retain
from ..sources.tables import LogTables

ALERT_DAYS, LINE_DAYS, REPORT_DAYS = 90, 30, 365


def apply_retention(tables: LogTables, as_of: str, out_dir: str) -> DataFrame:
    """Write the retained alert and line tables (newer than 90 and 30 days before as_of).

    Inputs are never modified; the retained copies are the new store. Returns
    the retained alert rows, copies included.
    """
    spark = tables.spark
    retain(tables.alert_history, "ts", as_of, ALERT_DAYS).write.mode("overwrite") \
        .parquet(os.path.join(out_dir, "alert_history"))
    for name, df in tables.line_tables().items():
        retain(df, "received_at", as_of, LINE_DAYS).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "alert_history"))


# ---------------------------------------------------------------- stored forest

def fit_forest_model(counts: DataFrame, split: str, path: str, contamination: float = 0.05,
                     seed: int = 42) -> DataFrame:
    """Fit scaling, forest and cut-off on buckets before ``split`` and store them under ``path``.

    Returns the stored node table.
    """
    spark = counts.sparkSession
    early = fe.time_features(counts.where(F.col("timestamp") < F.lit(split).cast("timestamp_ntz")))
    params = fe.scaling_parameters(early)
    params.write.mode("overwrite").parquet(os.path.join(path, "scaling"))
    params = spark.read.parquet(os.path.join(path, "scaling"))
    scaled = fe.apply_scaling(early, params)
    fo.fit_forest(scaled, seed=seed).write.mode("overwrite").parquet(os.path.join(path, "nodes"))
    nodes = spark.read.parquet(os.path.join(path, "nodes"))
    fo.score_cutoffs(fo.score_rows(scaled, nodes), contamination).write.mode("overwrite") \
        .parquet(os.path.join(path, "cutoffs"))
    return nodes


def score_with_forest(counts: DataFrame, split: str, path: str) -> DataFrame:
    """Score buckets from ``split`` on with the stored model of the same source."""
    spark = counts.sparkSession
    late = fe.time_features(counts.where(F.col("timestamp") >= F.lit(split).cast("timestamp_ntz")))
    scaled = fe.apply_scaling(late, spark.read.parquet(os.path.join(path, "scaling")))
    scored = fo.score_rows(scaled, spark.read.parquet(os.path.join(path, "nodes")))
    out = fo.label(scored, spark.read.parquet(os.path.join(path, "cutoffs")))
    return out.select(*fo.OUTPUT)


# ---------------------------------------------------------------- alert store

def merge_alert_store(history: DataFrame, run_alerts: DataFrame, store: str, run_id: int,
                      written_at: str) -> DataFrame:
    """Insert the run's alerts that the store lacks (same type, address and time); returns the store.

    The store starts as the distinct rows of ``history``. New rows are staged
    first, then appended, so a rerun finds them stored and appends nothing.
    """
    spark = history.sparkSession
    data = os.path.join(store, "alerts")
    if not path_exists(spark, data):
        history.distinct().write.mode("overwrite").parquet(data)
    stored = spark.read.parquet(data)
    new_rows = ast.alerts_as_store_rows(run_alerts, run_id, written_at)
    staged = os.path.join(store, "_staged")
    ast.unmatched_alerts(new_rows, stored).write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).select(*ast.STORE_COLUMNS).write.mode("append").parquet(data)
    return spark.read.parquet(data).select(*ast.STORE_COLUMNS)


# ---------------------------------------------------------------- bucket-count upsert

def upsert_bucket_counts(line_tables: dict[str, DataFrame], log_sources: DataFrame, cutoff: str,
                         store: str, window_minutes: int = 5) -> DataFrame:
    """Stored counts of lines received before ``cutoff``, then lines from ``cutoff`` on merged in.

    The store is partitioned by (source, day); only partitions holding a
    changed bucket are rewritten (dynamic partition overwrite). A line
    already counted before the cutoff is not counted again.
    """
    spark = log_sources.sparkSession
    plan = catalog.plan_sources(log_sources)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    before = {n: df.where(F.col("received_at") < cut) for n, df in line_tables.items()}
    after = {n: df.where(F.col("received_at") >= cut) for n, df in line_tables.items()}
    data = os.path.join(store, "counts")

    old_events = catalog.ingest_sources(before, log_sources, plan=plan)
    (counts_by_ip(old_events, window_minutes)
     .withColumn("changed", F.lit(False)).withColumn("day", F.to_date("timestamp"))
     .write.mode("overwrite").partitionBy("source", "day").parquet(data))

    new_events = catalog.ingest_sources(after, log_sources, plan=plan).join(
        old_events.select(*LINE_KEY), LINE_KEY, "left_anti"
    )
    delta = counts_by_ip(new_events, window_minutes).withColumnRenamed("event_count", "delta")
    key = ["source", "timestamp", "source_ip"]
    stored = spark.read.parquet(data)
    touched = delta.select("source", F.to_date("timestamp").alias("day")).distinct()
    affected = stored.join(touched, ["source", "day"], "left_semi")
    merged = (
        affected.drop("changed", "day").join(delta, key, "full_outer")
        .select(
            *key,
            (F.coalesce(F.col("event_count"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))).alias("event_count"),
            F.col("delta").isNotNull().alias("changed"),
            F.to_date("timestamp").alias("day"),
        )
    )
    staged = os.path.join(store, "_staged")
    merged.write.mode("overwrite").partitionBy("source", "day").parquet(staged)
    (spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "day").parquet(data))
    return spark.read.parquet(data).select(*key, F.col("event_count").cast("bigint"), "changed")
