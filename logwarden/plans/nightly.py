"""Rule detection every morning over the lines received so far; each finding is stored once.

Lines arrive late, so a run can complete the bucket of an earlier day. A run therefore looks again at those
addresses and hours that its new lines touch, with all that is stored of them, and at nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefmt import bucket_start, epoch_micros, from_epoch_micros
from ..operators import rules
from ..schemas import EVENT_SCHEMA
from ..sources import catalog
from ..sources.store import glob_paths
from .detection import DETECTOR_COLUMNS

DAY = 86_400_000_000
FINDING_KEY = ["source", "alert_type", "timestamp", "source_ip"]
FINDINGS = (
    "source string, alert_type string, severity string, timestamp timestamp_ntz, source_ip string, "
    "event_count bigint, unique_ports bigint, total_connections bigint, description string, run int"
)
EVENTS = T.StructType([EVENT_SCHEMA[c] for c in DETECTOR_COLUMNS] + [T.StructField("run", T.IntegerType()), T.StructField("day", T.DateType())])


def _run_of(received: Column, hour: int) -> Column:
    """The first run, as days since 1970, that takes place after a line was received."""
    return (F.floor((epoch_micros(received) - hour * 3_600_000_000) / F.lit(DAY)) + 1).cast("int")


def _run_at(run: Column, hour: int) -> Column:
    return from_epoch_micros(run.cast("bigint") * DAY + hour * 3_600_000_000)


def _finished(spark: SparkSession, store: str) -> dict[int, str]:
    """The folders of findings written to the end, by the last run that each holds."""
    markers = glob_paths(spark, os.path.join(store, "findings", "to=*", "_SUCCESS"))
    return {int(p.split("to=")[-1].split("/")[0]): os.path.dirname(p) for p in markers}


def stored_findings(spark: SparkSession, store: str, hour: int = 6) -> DataFrame:
    """Every finding with the time of the run that stored it."""
    folders = _finished(spark, store).values()
    found = spark.read.schema(FINDINGS).parquet(*folders) if folders else spark.createDataFrame([], FINDINGS)
    return found.select(_run_at(F.col("run"), hour).alias("run_at"), *found.drop("run").columns)


def _found_by(runs: list[int], days: set, events: DataFrame) -> DataFrame:
    """What each of ``runs`` finds, once for the first of them.

    A run sees its own copy of the addresses and hours that its lines touch, up to its own time; the copies are kept
    apart as sources of their own. Few hours are touched by more than one run, so there are few copies."""
    known = events.where((F.col("run") <= runs[-1]) & F.col("day").isin(days)).withColumn("_hour", bucket_start(F.col("timestamp"), 60))
    place = ["source", "_hour", "source_ip"]
    touched = known.where(F.col("run") >= runs[0]).select(F.col("run").alias("_by"), *place).distinct()
    seen = known.join(touched, place).where(F.col("run") <= F.col("_by"))
    found = rules.rule_findings(seen.withColumn("source", F.concat_ws(":", "_by", "source")))
    found = found.withColumns({"run": F.substring_index("source", ":", 1).cast("int"), "source": F.expr("substr(source, instr(source, ':') + 1)")})
    values = [c for c in T.StructType.fromDDL(FINDINGS).names if c not in FINDING_KEY]
    first = F.min(F.struct("run", *[c for c in values if c != "run"])).alias("first")
    return found.groupBy(*FINDING_KEY).agg(first).select(*FINDING_KEY, "first.*")


def run_nightly(line_tables: dict[str, DataFrame], log_sources: DataFrame, store: str, hour: int = 6,
                year: int = 2026, stop_after: int | None = None, at_once: int = 7) -> int:
    """Do every run that is due and not yet done, in order; returns how many were done.

    A run takes place each day at ``hour`` and knows the lines received before. New events are stored by run and
    day first. Runs are done when their findings are written; after a stop they are done anew, and write their own
    findings only. Usually one run is due; after a pause, up to ``at_once`` of them are caught up on by one job.
    ``stop_after`` ends the call after that many runs.
    """
    spark = log_sources.sparkSession
    last = max(_finished(spark, store), default=None)
    if last is not None:
        since = _run_at(F.lit(last), hour)
        line_tables = {name: df.where(F.col("received_at") >= since) for name, df in line_tables.items()}
    path = os.path.join(store, "events")
    new = catalog.parse_sources(line_tables, log_sources, year, carry=("received_at",))
    (new.select(*DETECTOR_COLUMNS, _run_of(F.col("received_at"), hour).alias("run"), F.to_date("timestamp").alias("day"))
     .hint("rebalance", "run", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run", "day").parquet(path))
    events = spark.read.schema(EVENTS).parquet(path)
    # One row for each day of lines, so the lists stay small.
    days = events.where(F.col("run") > (last or 0)).groupBy("run").agg(F.collect_set("day").alias("days")).collect()
    due = sorted((r.run, r.days) for r in days)[:stop_after]
    for i in range(0, len(due), at_once):
        runs = [run for run, _ in due[i : i + at_once]]
        found = _found_by(runs, set().union(*[d for _, d in due[i : i + at_once]]), events)
        found = found.join(stored_findings(spark, store, hour).select(*FINDING_KEY), FINDING_KEY, "left_anti")
        (found.select(*T.StructType.fromDDL(FINDINGS).names)
         .write.mode("overwrite").parquet(os.path.join(store, "findings", f"to={runs[-1]}")))
    return len(due)
