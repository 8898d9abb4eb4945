"""Alert tables: findings and flagged counts to alerts, de-duplication, ids, severity.

An alert row carries source, alert_type, severity, rule_severity, timestamp,
source_ip, details and context (string maps), and count_source_ip, the
address behind the alert (the finding's address for rule alerts, the flagged
row's address for statistical ones, whose source_ip is null).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._workers import ship_by_value
from ..functions.timefmt import epoch_micros
from ..session import materialize

ship_by_value(__name__)

# Severity scale, lowest first.
SEVERITY_RANK = {"INFO": 1, "WARNING": 2, "CRITICAL": 3}
# Order of the alert types within a run.
RULE_ORDER = {"brute_force_login": 1, "port_scan": 2, "statistical_anomaly": 3}
# Finding fields that go into details, in this order when present.
DETAIL_KEYS = ["source_ip", "event_count", "threshold", "unique_ports", "total_connections"]


def severity_rank(sev: Column) -> Column:
    expr = None
    for name, rank in SEVERITY_RANK.items():
        expr = F.when(sev == name, rank) if expr is None else expr.when(sev == name, rank)
    return expr


def rule_order(alert_type: Column) -> Column:
    expr = None
    for name, rank in RULE_ORDER.items():
        expr = F.when(alert_type == name, rank) if expr is None else expr.when(alert_type == name, rank)
    return expr.otherwise(len(RULE_ORDER) + 1)


def alert_severity(finding_severity: Column) -> Column:
    """Rule severity to the alert scale: HIGH and CRITICAL are CRITICAL; unknown is INFO."""
    return (
        F.when(finding_severity.isin("CRITICAL", "HIGH"), "CRITICAL")
        .when(finding_severity == "WARNING", "WARNING")
        .otherwise("INFO")
    )


def _string_map(pairs: list[tuple[str, Column]]) -> Column:
    """Map of the non-null values, in the given key order."""
    m = F.create_map(*[x for k, v in pairs for x in (F.lit(k), v.cast("string"))])
    return F.map_filter(m, lambda k, v: v.isNotNull())


def findings_to_alerts(findings: DataFrame) -> DataFrame:
    """One alert per rule finding, nothing dropped.

    details holds the finding's own fields (numbers as decimal text), context
    its description; rule_severity keeps the rule's severity.
    """
    present = [k for k in DETAIL_KEYS if k in findings.columns]
    details = _string_map([(k, F.col(k)) for k in present])
    return findings.select(
        "source",
        "alert_type",
        alert_severity(F.col("severity")).alias("severity"),
        F.col("severity").alias("rule_severity"),
        "timestamp",
        "source_ip",
        details.alias("details"),
        F.create_map(F.lit("description"), F.col("description")).alias("context"),
        F.col("source_ip").alias("count_source_ip"),
    )


def anomalies_to_alerts(scored: DataFrame) -> DataFrame:
    """statistical_anomaly WARNING alerts for flagged bucket counts.

    The address is not carried (source_ip null), so de-duplication treats all
    statistical alerts as one address; count_source_ip keeps it for lineage.
    """
    return scored.where(F.col("is_anomaly")).select(
        "source",
        F.lit("statistical_anomaly").alias("alert_type"),
        F.lit("WARNING").alias("severity"),
        F.lit(None).cast("string").alias("rule_severity"),
        "timestamp",
        F.lit(None).cast("string").alias("source_ip"),
        F.create_map(F.lit("event_count"), F.col("event_count").cast("string")).alias("details"),
        F.create_map().cast("map<string,string>").alias("context"),
        F.col("source_ip").alias("count_source_ip"),
    )


# ---------------------------------------------------------------- de-duplication

_KEY = ["alert_type", "_ip_null", "_ip"]
_CHAIN = [*_KEY, "_chain_b"]
_KEPT_SCHEMA = "source string, alert_type string, count_source_ip string, _t bigint"


def _keep_flags(window_micros: int):
    """Fold rows sorted by chain and order: keep a new alert unless a kept one is < window earlier.

    Stored (``_new`` = 0) rows are kept alerts by definition and are not emitted.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev_chain = None
        last_kept = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            chain = pdf[_CHAIN]
            starts = np.ones(n, dtype=bool)
            if n > 1:
                same = (chain.iloc[1:].to_numpy() == chain.iloc[:-1].to_numpy()).all(axis=1)
                starts[1:] = ~same
            first = tuple(chain.iloc[0])
            starts[0] = prev_chain is None or first != prev_chain
            ts = pdf["_t"].to_numpy(dtype=np.int64)
            new = pdf["_new"].to_numpy() == 1
            keep = np.zeros(n, dtype=bool)
            for i in range(n):
                t = ts[i]
                if starts[i] or t - last_kept >= window_micros:
                    last_kept = t
                    keep[i] = new[i]
                elif not new[i]:
                    last_kept = t
            prev_chain = tuple(chain.iloc[-1])
            yield pdf.loc[keep, ["source", "alert_type", "count_source_ip", "_t"]]

    return fold


def _dedup_rows(df: DataFrame, new: int) -> DataFrame:
    return df.select(
        "alert_type",
        F.col("source_ip").isNull().alias("_ip_null"),
        F.coalesce(F.col("source_ip"), F.lit("")).alias("_ip"),
        epoch_micros(F.col("timestamp")).alias("_t"),
        F.lit(new).alias("_new"),
        F.col("source") if new else F.lit(None).cast("string").alias("source"),
        F.col("count_source_ip") if new else F.lit(None).cast("string").alias("count_source_ip"),
    )


def dedup_alerts(alerts: DataFrame, window_seconds: int = 300, prior: DataFrame | None = None) -> DataFrame:
    """Drop alerts less than ``window_seconds`` after a kept alert of the same (type, address).

    Alerts of a key (alert_type, source_ip; null equals null) are walked in
    (timestamp, source, rule order, source_ip nulls first, count_source_ip)
    order; an alert is kept unless a kept alert of its key lies less than the
    window before it. A gap of exactly the window is kept; equal times keep
    only the first. ``prior`` holds alerts kept by earlier runs (alert_type,
    source_ip, timestamp): they count as kept, come first at equal times, and
    are not returned.

    The decision is a recurrence on the last kept alert, so it is first split
    into independent chains: cutting time into buckets of the window's width,
    only the first alert of a bucket can be a window or more after everything
    before it, which holds exactly when the previous bucket is empty or its
    last alert is at least a window earlier. Chains come from grouped
    aggregates over (key, bucket); then rows are hash-partitioned by chain and
    each chain is folded in order with constant state. A key that alerts all
    the time is spread over as many tasks as it has pauses, and no chain is
    ever collected into memory.
    """
    w = int(window_seconds) * 1_000_000
    alerts = materialize(alerts)
    rows = _dedup_rows(alerts, 1)
    if prior is not None:
        rows = rows.unionByName(_dedup_rows(prior, 0).distinct())
    # Of equal times only the first alert can be kept. A null sorts first in a struct, as the order asks.
    first = F.min(F.struct("_new", "source", "count_source_ip"))
    rows = (rows.groupBy(*_KEY, "_t").agg(first.alias("_first")).select(*_KEY, "_t", "_first.*")
            .withColumn("_b", F.floor(F.col("_t") / F.lit(w))))
    per_bucket = rows.groupBy(*_KEY, "_b").agg(
        F.min("_t").alias("_first_t"), F.max("_t").alias("_max_t")
    )
    prev = per_bucket.select(
        *_KEY, (F.col("_b") + 1).alias("_b"), F.col("_max_t").alias("_prev_max_t")
    )
    chain_w = Window.partitionBy(*_KEY).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    chains = (
        per_bucket.join(prev, [*_KEY, "_b"], "left")
        .withColumn(
            "_break",
            F.col("_prev_max_t").isNull() | (F.col("_first_t") - F.col("_prev_max_t") >= F.lit(w)),
        )
        .withColumn("_chain_b", F.max(F.when(F.col("_break"), F.col("_b"))).over(chain_w))
        .select(*_KEY, "_b", "_chain_b")
    )
    kept = (
        rows.join(chains, [*_KEY, "_b"])
        .repartition(*_CHAIN)
        .sortWithinPartitions(*_CHAIN, "_t")
        .select(*_CHAIN, "_t", "_new", "source", "count_source_ip")
        .mapInPandas(_keep_flags(w), _KEPT_SCHEMA)
    )
    base = alerts.withColumn("_t", epoch_micros(F.col("timestamp")))
    cond = [
        base["source"].eqNullSafe(kept["source"]),
        base["alert_type"].eqNullSafe(kept["alert_type"]),
        base["_t"] == kept["_t"],
        base["count_source_ip"].eqNullSafe(kept["count_source_ip"]),
    ]
    return base.join(kept, cond, "left_semi").drop("_t")


# ---------------------------------------------------------------- ids and severity

def assign_alert_ids(alerts: DataFrame) -> DataFrame:
    """Number alerts ALERT_000001... in (source, rule order, timestamp, source_ip nulls first, count_source_ip).

    A global row_number would run in one task. Instead the alerts of each (source, rule, day) are numbered on
    their own, and start after all alerts of the days before, whose counts make up a table of one row per day.
    """
    day = F.to_date("timestamp")
    a = materialize(alerts).withColumn("_rule", rule_order(F.col("alert_type"))).withColumn("_day", day)
    group = ["source", "_rule", "_day"]
    sizes = a.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    within = Window.partitionBy(*group).orderBy(
        "timestamp", F.col("source_ip").asc_nulls_first(), F.col("count_source_ip").asc_nulls_first()
    )
    return (
        a.join(offsets, group)
        .withColumn("_pos", F.col("_offset") + F.row_number().over(within))
        .withColumn("alert_id", F.format_string("ALERT_%06d", F.col("_pos")))
        .select(*alerts.columns, "alert_id")
    )


def filter_by_severity(alerts: DataFrame, min_severity: str = "WARNING") -> DataFrame:
    """Alerts whose severity rank is at least min_severity's (INFO 1, WARNING 2, CRITICAL 3)."""
    if min_severity not in SEVERITY_RANK:
        raise ValueError(f"unknown severity {min_severity!r}")
    return alerts.where(severity_rank(F.col("severity")) >= F.lit(SEVERITY_RANK[min_severity]))


def alert_stats(alerts: DataFrame) -> DataFrame:
    """Alert count per severity present, plus a total row with severity null."""
    return alerts.rollup("severity").agg(F.count(F.lit(1)).alias("alert_count"))


def alert_stats_by_type(alerts: DataFrame) -> DataFrame:
    """Alert count per alert type present, plus a total row with alert_type null."""
    return alerts.rollup("alert_type").agg(F.count(F.lit(1)).alias("alert_count"))
