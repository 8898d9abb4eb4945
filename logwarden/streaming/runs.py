"""Streaming jobs run over all landed input: (spark, landing_dir, tables_dir, out_dir) -> result table.

``landing_dir`` holds one folder of line files per line table; ``tables_dir`` provides ``log_sources`` (and, for
scoring, the batch history). Results, state and checkpoints live under ``out_dir``. A run takes up where the last
one stopped and returns the result over everything landed so far.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as al
from ..operators import rules
from ..operators.statistical import zscore_column
from ..operators.timeseries import count_statistics, counts_by_ip, counts_by_key
from ..plans import maintenance as mt
from ..schemas import EVENT_COLUMNS, LINE_TABLES
from ..session import materialize
from ..sources import catalog
from ..sources.store import append_new_events, empty_table, path_exists, read_parts
from ..sources.tables import LogTables, read_log_sources
from .buckets import BucketStream
from .sources import finish, start_landed

SPLIT = "2026-03-16 00:00:00"


def ingest_events(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append parsed events of loaded sources to the event table as lines land, each line once."""
    log_sources = read_log_sources(spark, tables_dir)
    plan = catalog.plan_sources(log_sources)
    stores, queries = [], []
    for table, parser in LINE_TABLES.items():
        if not plan.loaded.get(parser):
            continue
        store = os.path.join(out_dir, "events", table)
        own = catalog.SourcePlan(loaded={parser: plan.loaded[parser]})

        def append(lines: DataFrame, batch: int, table=table, own=own, store=store) -> None:
            append_new_events(catalog.ingest_sources({table: lines}, log_sources, plan=own), store, batch)

        queries.append(start_landed(spark, landing_dir, table, os.path.join(store, "_checkpoint"), append,
                                    max_files_per_trigger))
        stores.append(store)
    if not stores:
        raise ValueError("no loaded log source")
    finish(queries)
    return reduce(DataFrame.unionByName, [read_parts(spark, store).select(*EVENT_COLUMNS) for store in stores])


def _buckets(spark, landing_dir, tables_dir, out_dir, name, window_minutes, emit, max_files=None) -> BucketStream:
    stream = BucketStream(spark, os.path.join(out_dir, name), read_log_sources(spark, tables_dir), window_minutes, emit)
    return stream.run(landing_dir, max_files)


def counts(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str, key: str = "source_ip",
           w: int = 5, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events per (source, bucket, key), late ones left out. ``late_counts`` tells how many those were."""
    emit = partial(counts_by_key, key=key, window_minutes=w)
    stream = _buckets(spark, landing_dir, tables_dir, out_dir, f"counts_{key}_w{w}", w, emit, max_files_per_trigger)
    stream.late_counts().write.mode("overwrite").parquet(os.path.join(out_dir, f"late_{key}_w{w}"))
    return stream.results()


def late_counts(spark: SparkSession, out_dir: str, key: str = "source_ip", w: int = 5) -> DataFrame:
    """Late events per source, as the last run of ``counts`` left them."""
    return spark.read.parquet(os.path.join(out_dir, f"late_{key}_w{w}"))


def _rule(name: str, window_minutes: int, rule, spark, landing_dir, tables_dir, out_dir) -> BucketStream:
    stream = _buckets(spark, landing_dir, tables_dir, out_dir, name, window_minutes, rule)
    stream.late_counts().write.mode("overwrite").parquet(os.path.join(out_dir, f"late_{name}"))
    return stream


_brute_force = partial(_rule, "brute_force", 5, rules.brute_force)
_port_scan = partial(_rule, "port_scan", 60, rules.port_scan)
_http_error_spike = partial(_rule, "http_error_spike", 5, rules.http_error_spike)


def brute_force(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str) -> DataFrame:
    """Addresses with too many failed logins in a five-minute bucket."""
    return _brute_force(spark, landing_dir, tables_dir, out_dir).results()


def port_scan(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str) -> DataFrame:
    """Addresses that used too many client ports in an hour."""
    return _port_scan(spark, landing_dir, tables_dir, out_dir).results()


def http_error_spike(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str) -> DataFrame:
    """Five-minute buckets with too many HTTP errors."""
    return _http_error_spike(spark, landing_dir, tables_dir, out_dir).results()


# ---------------------------------------------------------------- alerts

_FAR_PAST = dt.datetime(1970, 1, 1)


def _with_alert_id(alerts: DataFrame) -> DataFrame:
    """alert_id from a hash of the alert's identity: the same whenever the alert is made again."""
    identity = F.to_json(F.struct("source", "alert_type", "timestamp", "source_ip", "count_source_ip"))
    return alerts.withColumn("alert_id", F.concat(F.lit("ALERT_"), F.sha2(identity, 256)))


def alerts_to_store(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str,
                    window_seconds: int = 300) -> DataFrame:
    """De-duplicated alerts of the streaming rules, each stored once.

    Alerts are compared in the order of their time, across all line tables. Those before the time up to which
    every table is final are stored for good, one part per such time, and count as kept in later runs. The rest
    is worked out anew by each run, since lines may still land for it, and stored in ``recent``. A file that lands
    so late that it reopens buckets from before that time no longer changes the alerts stored for good.
    """
    streams = [rule(spark, landing_dir, tables_dir, out_dir) for rule in (_brute_force, _port_scan)]
    findings = streams[0].results().unionByName(streams[1].results(), allowMissingColumns=True)
    alerts = _with_alert_id(al.findings_to_alerts(findings))
    final, recent = os.path.join(out_dir, "alert_store", "final"), os.path.join(out_dir, "alert_store", "recent")

    final_schema = alerts.withColumn("until", F.lit(_FAR_PAST)).schema

    def kept(until: dt.datetime | None = None) -> DataFrame:
        if not path_exists(spark, final):
            return empty_table(spark, final_schema)
        stored = spark.read.schema(final_schema).parquet(final)
        return stored if until is None else stored.where(F.col("until") < F.lit(until))

    until = min((s.final_before() or _FAR_PAST for s in streams), default=_FAR_PAST)
    since = _FAR_PAST
    if path_exists(spark, final):
        since = kept(until).agg(F.max("until")).first()[0] or _FAR_PAST
    if until > since:
        fresh = alerts.where((F.col("timestamp") >= F.lit(since)) & (F.col("timestamp") < F.lit(until)))
        part = al.dedup_alerts(fresh, window_seconds, prior=kept(until).drop("until"))
        part.withColumn("until", F.lit(until)).write.mode("overwrite").parquet(
            os.path.join(final, f"part={until:%Y%m%d%H%M%S%f}"))
    rest = alerts.where(F.col("timestamp") >= F.lit(max(until, since)))
    stored = kept().select(alerts.columns)
    al.dedup_alerts(rest, window_seconds, prior=stored).write.mode("overwrite").parquet(recent)
    return stored.unionByName(spark.read.schema(alerts.schema).parquet(recent))


def dedup_alerts(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str,
                 window_seconds: int = 300) -> DataFrame:
    """The alerts of the streaming rules that a batch run over all lines would keep."""
    return alerts_to_store(spark, landing_dir, tables_dir, out_dir, window_seconds).drop("alert_id")


# ---------------------------------------------------------------- scoring

def _batch_counts(spark, tables_dir):
    t = LogTables(spark, tables_dir)
    return counts_by_ip(catalog.parse_sources(t.line_tables(), t.log_sources), 5)


def zscore_scoring(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str,
                   split: str = SPLIT, threshold: float = 3.0) -> DataFrame:
    """Bucket counts from ``split`` on, scored against each source's mean and deviation before it."""
    start = F.lit(split).cast("timestamp_ntz")
    path = os.path.join(out_dir, "zscore_baseline")
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        count_statistics(_batch_counts(spark, tables_dir).where(F.col("timestamp") < start)) \
            .write.mode("overwrite").parquet(path)
    baseline = spark.read.parquet(path).select("source", "mean", "std")
    z = zscore_column(F.col("event_count"), F.col("mean"), F.col("std"))

    def score(events: DataFrame) -> DataFrame:
        late = counts_by_ip(events, 5).where(F.col("timestamp") >= start)
        return late.join(baseline, "source", "left").select(
            "source", "timestamp", "source_ip", "event_count", z.alias("z_score"),
            F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("is_anomaly"))

    return _buckets(spark, landing_dir, tables_dir, out_dir, "zscore_scoring", 5, score).results()


def forest_scoring(spark: SparkSession, landing_dir: str, tables_dir: str, out_dir: str,
                   split: str = SPLIT) -> DataFrame:
    """Bucket counts from ``split`` on, scored with a forest fitted once on earlier buckets.

    A score depends on nothing but its count and the stored forest, so only the counts are kept between runs.
    """
    model = os.path.join(out_dir, "forest_model")
    if not path_exists(spark, os.path.join(model, "cutoffs", "_SUCCESS")):
        # The fit reads the counts several times.
        mt.fit_forest_model(materialize(_batch_counts(spark, tables_dir)), split, model)

    closed = _buckets(spark, landing_dir, tables_dir, out_dir, "forest_counts", 5, partial(counts_by_ip, window_minutes=5))
    return mt.score_with_forest(closed.results(), split, model)
