"""Time buckets over line streams, handed on when they close and again when an on-time event still lands for them."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefmt import bucket_start
from ..schemas import EVENT_SCHEMA, LINE_TABLES
from ..sources import catalog
from ..sources.store import empty_table, path_exists
from .sources import finish, start_landed

_DETECTOR_COLUMNS = ["source", "file_path", "line_no", "timestamp", "source_ip", "action", "port", "status"]
ARRIVED_SCHEMA = T.StructType(
    [EVENT_SCHEMA[name] for name in _DETECTOR_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType()), T.StructField("closes_at", T.TimestampNTZType())]
)
CLOCK_SCHEMA = "batch bigint, clock timestamp_ntz"
REOPENED_SCHEMA = "batch bigint, timestamp timestamp_ntz"
LATE_SCHEMA = T.StructType([EVENT_SCHEMA[name] for name in ("source", "file_path", "line_no")])


class BucketStream:
    """Applies ``emit``, a function from events to a result table, to the events of closed buckets.

    An event is on time when its line arrives at most ``lateness_minutes`` after its bucket's end. A bucket
    closes when the arrival clock has passed that moment by ``disorder_minutes``, which covers files that land
    out of arrival order. All on-time events of a bucket reach ``emit`` together, so any batch operator over
    buckets can serve, as long as its ``timestamp`` is the bucket's start. Events of open buckets are kept between
    runs, about two hours of arrivals.

    A file may land later still. On-time events in it reopen their bucket: it is worked out anew from all that
    arrived for it, and its new rows replace the earlier ones. So the order in which files land changes no result.

    ``folder`` holds, per line table: ``arrived`` (narrow events of each micro-batch), ``late`` (the lines among
    them that came too late), ``open`` (events of buckets still open after it), ``emitted`` (its results), ``reopened`` (starts of the buckets that these
    results replace) and ``clock``.
    """

    def __init__(self, spark: SparkSession, folder: str, log_sources: DataFrame, window_minutes: int,
                 emit: Callable[[DataFrame], DataFrame], lateness_minutes: int = 60, disorder_minutes: int = 60,
                 year: int = 2026):
        self.spark, self.folder, self.log_sources = spark, folder, log_sources
        self.window_minutes, self.emit, self.year = window_minutes, emit, year
        self.lateness_minutes, self.disorder_minutes = lateness_minutes, disorder_minutes
        self.plan = catalog.plan_sources(log_sources)
        self.tables = [table for table, parser in LINE_TABLES.items() if self.plan.loaded.get(parser)]

    def _path(self, table: str, part: str, batch: int | None = None) -> str:
        path = os.path.join(self.folder, table, part)
        return path if batch is None else os.path.join(path, f"batch={batch}")

    def _last_clock(self, table: str, before: int | None = None) -> tuple[int, dt.datetime | None]:
        """The last finished micro-batch (below ``before``) and the newest arrival up to it; (-1, None) at first."""
        if not path_exists(self.spark, self._path(table, "clock")):
            return -1, None
        clocks = self.spark.read.schema(CLOCK_SCHEMA).parquet(self._path(table, "clock"))
        if before is not None:
            clocks = clocks.where(F.col("batch") < before)
        last = clocks.agg(F.max("batch"), F.max("clock")).first()
        return (-1, None) if last[0] is None else (last[0], last[1])

    def _events(self, table: str, part: str, batch: int) -> DataFrame:
        if batch < 0:
            return empty_table(self.spark, ARRIVED_SCHEMA)
        return self.spark.read.schema(ARRIVED_SCHEMA).parquet(self._path(table, part, batch))

    def _closed(self, clock: dt.datetime | None):
        if clock is None:
            return F.lit(False)
        return F.col("closes_at") < F.lit(clock - dt.timedelta(minutes=self.disorder_minutes))

    def _reopened(self, table: str, missed: DataFrame, batch: int) -> DataFrame:
        """All on-time events of the closed buckets that ``missed`` events belong to.

        Only stored events of the time between the first and the last of these buckets are read."""
        buckets = missed.select("closes_at").distinct()
        first, last = buckets.agg(F.min("closes_at"), F.max("closes_at")).first()
        if first is None:
            return empty_table(self.spark, ARRIVED_SCHEMA)
        start = F.timestamp_add("MINUTE", F.lit(-self.window_minutes - self.lateness_minutes), F.col("closes_at"))
        buckets.select(start.alias("timestamp")).write.mode("overwrite").parquet(self._path(table, "reopened", batch))
        arrived = self.spark.read.schema(ARRIVED_SCHEMA).parquet(self._path(table, "arrived"))
        in_time = F.col("closes_at").between(F.lit(first), F.lit(last)) & (F.col("received_at") <= F.col("closes_at"))
        return arrived.where(in_time).join(buckets, "closes_at", "left_semi").select(ARRIVED_SCHEMA.names).distinct()

    def _emitted(self, table: str, schema: T.StructType) -> DataFrame:
        """Stored results, without those of buckets that a later micro-batch worked out anew."""
        batch = T.StructField("batch", T.LongType())
        rows = self.spark.read.schema(T.StructType([*schema, batch])).parquet(self._path(table, "emitted"))
        if path_exists(self.spark, self._path(table, "reopened")):
            newest = (self.spark.read.schema(REOPENED_SCHEMA).parquet(self._path(table, "reopened"))
                      .groupBy("timestamp").agg(F.max("batch").alias("newest")))
            rows = rows.join(newest, "timestamp", "left").where(F.col("newest").isNull() | (F.col("batch") >= F.col("newest")))
        return rows.select(schema.names)

    def _process(self, table: str) -> Callable[[DataFrame, int], None]:
        parser = LINE_TABLES[table]
        plan = catalog.SourcePlan(loaded={parser: self.plan.loaded[parser]})
        closes = F.timestamp_add("MINUTE", F.lit(self.window_minutes + self.lateness_minutes),
                                 bucket_start(F.col("timestamp"), self.window_minutes))

        def process(lines: DataFrame, batch: int) -> None:
            events = catalog.parse_sources({table: lines}, self.log_sources, self.year, plan, carry=("received_at",))
            (events.select(*_DETECTOR_COLUMNS, "received_at", closes.alias("closes_at"))
             .write.mode("overwrite").parquet(self._path(table, "arrived", batch)))
            arrived = self._events(table, "arrived", batch)
            (arrived.where(F.col("received_at") > F.col("closes_at")).select(LATE_SCHEMA.names)
             .write.mode("overwrite").parquet(self._path(table, "late", batch)))
            last, clock = self._last_clock(table, batch)
            newest = arrived.agg(F.max("received_at")).first()[0]
            now = max((t for t in (clock, newest) if t is not None), default=None)
            on_time = arrived.where(F.col("received_at") <= F.col("closes_at"))
            again = self._reopened(table, on_time.where(self._closed(clock)), batch)
            waiting = self._events(table, "open", last).unionByName(on_time.where(~self._closed(clock))).distinct()
            waiting.where(~self._closed(now)).write.mode("overwrite").parquet(self._path(table, "open", batch))
            self.emit(waiting.where(self._closed(now)).unionByName(again)).write.mode("overwrite") \
                .parquet(self._path(table, "emitted", batch))
            (self.spark.range(0, 1, 1, 1).select(F.lit(now).cast("timestamp_ntz").alias("clock"))
             .write.mode("overwrite").parquet(self._path(table, "clock", batch)))

        return process

    def run(self, landing_dir: str, max_files_per_trigger: int | None = None) -> BucketStream:
        """Process all lines that landed since the last run."""
        finish([
            start_landed(self.spark, landing_dir, table, self._path(table, "_checkpoint"), self._process(table),
                         max_files_per_trigger)
            for table in self.tables
        ])
        return self

    def results(self, complete: bool = True) -> DataFrame:
        """Rows of closed buckets and, when the input is ``complete``, of those still open.

        The latter are not stored: should more lines land after all, they are counted with them.
        """
        empty = self.emit(empty_table(self.spark, ARRIVED_SCHEMA))
        parts = []
        for table in self.tables:
            last, _ = self._last_clock(table)
            if last < 0:
                continue
            parts.append(self._emitted(table, empty.schema))
            if complete:
                parts.append(self.emit(self._events(table, "open", last)))
        return reduce(DataFrame.unionByName, parts) if parts else empty

    def late_counts(self) -> DataFrame:
        """Events left out per source because their line arrived too late, each line once."""
        late = [
            self.spark.read.schema(LATE_SCHEMA).parquet(self._path(table, "late"))
            for table in self.tables if path_exists(self.spark, self._path(table, "late"))
        ] or [empty_table(self.spark, LATE_SCHEMA)]
        lines = reduce(DataFrame.unionByName, late).distinct()
        return lines.groupBy("source").agg(F.count(F.lit(1)).alias("late_events"))

    def final_before(self) -> dt.datetime | None:
        """Buckets starting before this time are closed in every table; None while a table has no lines yet.

        Only a file that lands out of order by more than ``disorder_minutes`` can still reopen one."""
        clocks = [self._last_clock(table)[1] for table in self.tables]
        if not clocks or None in clocks:
            return None
        return min(clocks) - dt.timedelta(
            minutes=self.window_minutes + self.lateness_minutes + self.disorder_minutes)
