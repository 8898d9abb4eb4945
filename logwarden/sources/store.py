"""Event stores: by-day partitioned events, day-range rebuilds, incremental ingest, retention."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import EVENT_COLUMNS, EVENT_SCHEMA
from ..session import materialize
from .catalog import ingest_sources, plan_sources
from .lines import LINE_KEY

STORE_COLUMNS = EVENT_COLUMNS + ["event_date"]
STORE_SCHEMA = T.StructType([*EVENT_SCHEMA, T.StructField("event_date", T.DateType())])
PART_SCHEMA = T.StructType([*STORE_SCHEMA, T.StructField("part", T.IntegerType())])


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made, with all files in it."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a path pattern matches, in order."""
    fs, p = _file_system(spark, pattern)
    return sorted(str(f.getPath()) for f in fs.globStatus(p) or [])


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("timestamp"))


def read_event_store(spark: SparkSession, path: str) -> DataFrame:
    """Stored events in the event column order, with event_date.

    The schema is declared, so a source named 007 stays text.
    """
    df = spark.read.schema(STORE_SCHEMA).parquet(path)
    return df.where(F.col("file_path").isNotNull()).select(*STORE_COLUMNS)


def _write_by_day(events: DataFrame, path: str, dynamic: bool) -> None:
    # The hint gathers a day's rows into few files, yet splits a large day over several tasks.
    w = events.hint("rebalance", "source", "event_date").write.mode("overwrite").partitionBy("source", "event_date")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def store_events_by_day(events: DataFrame, path: str) -> DataFrame:
    """Write events partitioned by source and event_date (overwrite) and read them back.

    Null times go to the null-date partition. Later jobs that filter on
    event_date read only the matching folders (partition pruning).
    """
    _write_by_day(with_event_date(events), path, dynamic=False)
    return read_event_store(events.sparkSession, path)


def reprocess_date_range(events: DataFrame, path: str, from_date: str, to_date: str) -> DataFrame:
    """Replace the stored events of days from_date..to_date (inclusive) with ``events`` of those days.

    Only the (source, day) partitions of the range are overwritten; other days and the null-date partition stay
    as they were. A stored partition that has no events any more is replaced by one row without a line, which
    readers skip. Returns the stored rows of the range.
    """
    spark = events.sparkSession
    in_range = F.col("event_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    fresh = materialize(with_event_date(events).where(in_range))
    partition = ["source", "event_date"]
    stored = read_event_store(spark, path).where(in_range).select(*partition).distinct()
    emptied = stored.join(fresh.select(*partition).distinct(), partition, "left_anti")
    emptied = materialize(emptied)
    _write_by_day(fresh.unionByName(emptied, allowMissingColumns=True), path, dynamic=True)
    return read_event_store(spark, path).where(in_range)


# ---------------------------------------------------------------- event tables that grow part by part

def read_parts(spark: SparkSession, store: str) -> DataFrame:
    """The event table under ``store``, with the number of the part that added each event."""
    path = os.path.join(store, "events")
    if not path_exists(spark, path):
        return empty_table(spark, PART_SCHEMA)
    return spark.read.schema(PART_SCHEMA).parquet(path)


def append_new_events(events: DataFrame, store: str, part: int) -> None:
    """Write the events whose line no earlier part holds as part number ``part``.

    Writing a part again replaces it. Copies of a line carry the same time, so only the stored days that occur
    in ``events`` are read to find them.
    """
    spark = events.sparkSession
    staged = os.path.join(store, "staged", f"part={part}")
    with_event_date(events).write.mode("overwrite").parquet(staged)
    fresh = spark.read.schema(STORE_SCHEMA).parquet(staged)
    days = [r.event_date for r in fresh.select("event_date").distinct().collect()]
    same_day = F.col("event_date").isin([d for d in days if d is not None])
    if None in days:
        same_day = same_day | F.col("event_date").isNull()
    earlier = read_parts(spark, store).where((F.col("part") < part) & same_day).select(*LINE_KEY)
    (fresh.join(earlier, LINE_KEY, "left_anti").hint("rebalance", "event_date")
     .write.mode("overwrite").partitionBy("event_date").parquet(os.path.join(store, "events", f"part={part}")))


# ---------------------------------------------------------------- incremental ingest

COMMIT_SCHEMA = "batch_id bigint, lines bigint, part int"


def committed_batches(spark: SparkSession, store: str) -> DataFrame:
    """Landing batches already ingested, with their line counts and the part that holds them."""
    path = os.path.join(store, "commits")
    if not path_exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def _pending_batches(line_tables: dict[str, DataFrame], done: DataFrame, slice_days: int) -> DataFrame:
    """Batches that are new or have grown since they were committed, with the slice of days they landed in."""
    lines = reduce(DataFrame.unionByName, [df.select("batch_id", "received_at") for df in line_tables.values()])
    batches = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("landed"),
                                            F.max("received_at").alias("landed_last"))
    day = F.datediff(F.col("landed").cast("date"), F.lit("1970-01-01").cast("date"))
    return (batches.join(done, ["batch_id", "lines"], "left_anti")
            .select("batch_id", "lines", "landed", "landed_last", F.floor(day / F.lit(slice_days)).alias("slice")))


def _landed_between(lines: DataFrame, first: dt.datetime | None, last: dt.datetime | None) -> DataFrame:
    """Lines received from ``first`` to ``last``, and those without a time."""
    if first is None:
        return lines
    received = F.col("received_at")
    span = [F.lit(str(t)).cast("timestamp_ntz") for t in (first, last)]
    return lines.where(received.between(*span) | received.isNull())


def ingest_incrementally(
    line_tables: dict[str, DataFrame],
    log_sources: DataFrame,
    store: str,
    slice_days: int = 7,
    year: int = 2026,
    stop_after: int | None = None,
) -> int:
    """Ingest the landing batches that ``store`` lacks, in landing order; returns the parts committed by this call.

    Batches that landed within the same ``slice_days`` days form one part. Its events are written first, then
    its batches are committed; a part without a commit is written anew by the next call. A batch that has
    grown since its commit is read again, and only its new lines are added. ``stop_after`` ends the call after
    that many parts.
    """
    spark = log_sources.sparkSession
    plan = plan_sources(log_sources)
    done = committed_batches(spark, store)
    part = (done.agg(F.max("part")).first()[0] or 0) + 1
    pending = materialize(_pending_batches(line_tables, done, slice_days))
    times = pending.groupBy("slice").agg(F.min("landed"), F.max("landed_last")).collect()
    slices = sorted(tuple(r) for r in times)[:stop_after]
    for number, (landed, first, last) in enumerate(slices, part):
        batches = pending.where(F.col("slice") == landed)
        # Lines of other times are passed over before any of their text is looked at.
        lines = {
            name: _landed_between(df, first, last).join(batches.select("batch_id"), "batch_id", "left_semi")
            for name, df in line_tables.items()
        }
        append_new_events(ingest_sources(lines, log_sources, year, plan), store, number)
        (batches.select("batch_id", "lines", F.lit(number).alias("part"))
         .write.mode("overwrite").parquet(os.path.join(store, "commits", f"run={number}")))
    return len(slices)


def read_incremental_store(spark: SparkSession, store: str) -> DataFrame:
    """Events of committed parts only."""
    last = committed_batches(spark, store).agg(F.max("part")).first()[0] or 0
    return read_parts(spark, store).where(F.col("part") <= last).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- retention

def retain(df: DataFrame, time_col: str, as_of: str, days: int) -> DataFrame:
    """Rows newer than ``days`` before ``as_of`` (strictly after the cut)."""
    cut = F.timestamp_add("DAY", F.lit(-days), F.lit(as_of).cast("timestamp_ntz"))
    return df.where(F.col(time_col) > cut)
