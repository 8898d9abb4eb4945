"""Tables an analyst reads after an alert: attackers, activity over time, logins per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import bucket_start
from ..operators.timeseries import distinct_lines
from ..session import materialize

SUCCESS = ("accepted_login", "successful_login")


def attacker_report(events: DataFrame, findings: DataFrame, alert_history: DataFrame) -> DataFrame:
    """Every address a rule has caught: what it did in all sources, whether it got in, and its earlier alerts.

    ``events`` are distinct and name the ``account`` they are about.
    """
    caught = findings.groupBy("source_ip").agg(
        F.when(F.max(F.col("severity") == "CRITICAL"), "CRITICAL").otherwise("HIGH").alias("severity"),
        F.count(F.lit(1)).alias("findings"),
        F.min("timestamp").alias("first_finding"),
    )
    failed = F.col("action") == "failed_login"
    after = F.col("action").isin(*SUCCESS) & (F.col("timestamp") >= F.col("first_finding"))
    activity = events.join(caught.select("source_ip", "first_finding"), "source_ip").groupBy("source_ip").agg(
        F.count_distinct("source").alias("sources"),
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_if(failed).alias("failed_logins"),
        F.count_distinct(F.when(failed, F.col("account"))).alias("accounts_tried"),
        F.count_if(after).alias("logins_after"),
    )
    earlier = (
        alert_history.select("run_id", "alert_id", "source_ip", "ts").distinct()
        .join(caught.select("source_ip", "first_finding"), "source_ip")
        .where(F.col("ts") < F.col("first_finding"))
        .groupBy("source_ip").agg(F.count_distinct("run_id", "alert_id").alias("earlier_alerts"))
    )
    return caught.join(activity, "source_ip").join(earlier, "source_ip", "left").select(
        "source_ip", "severity", "findings", "first_finding", "sources", "events", "first_seen", "last_seen",
        "failed_logins", "accounts_tried", "logins_after",
        F.coalesce("earlier_alerts", F.lit(0)).cast("bigint").alias("earlier_alerts"),
    )


def _hour(time: str = "timestamp"):
    return bucket_start(F.col(time), 60).alias("hour")


def activity_timeline(events: DataFrame, scored: DataFrame, findings: DataFrame) -> DataFrame:
    """Per source and hour, quiet hours included: events, their mean over 24 hours, addresses and detections."""
    key = ["source", "hour"]
    hourly = events.where("timestamp IS NOT NULL").groupBy("source", _hour()).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("source_ip").alias("addresses"))
    span = F.sequence(F.min("hour"), F.max("hour"), F.expr("INTERVAL 1 HOUR"))
    hours = hourly.groupBy("source").agg(span.alias("_hours")).select("source", F.explode("_hours").alias("hour"))
    anomalies = scored.where("is_anomaly").groupBy("source", _hour()).agg(F.count(F.lit(1)).alias("anomalies"))
    hits = findings.groupBy("source", _hour()).agg(F.count(F.lit(1)).alias("rule_hits"))
    day = Window.partitionBy("source").orderBy("hour").rowsBetween(-23, 0)
    return (
        hours.join(hourly, key, "left").join(anomalies, key, "left").join(hits, key, "left")
        .fillna(0, ["events", "addresses", "anomalies", "rule_hits"])
        .select(*key, "events", "addresses", F.avg("events").over(day).alias("rolling_avg"), "anomalies", "rule_hits")
    )


def login_audit(events: DataFrame) -> DataFrame:
    """Per source, account and day: logins, failures and the addresses the account first logged in from that day.

    ``events`` are distinct and name the ``account`` they are about.
    """
    success, failure = F.col("action").isin(*SUCCESS), F.col("action") == "failed_login"
    per_address = (
        events.where(F.col("timestamp").isNotNull() & (success | failure))
        .groupBy("source", "account", "source_ip", F.to_date("timestamp").alias("day"))
        .agg(
            F.count_if(success).alias("successes"), F.count_if(failure).alias("failures"),
            F.min(F.when(success, F.col("timestamp"))).alias("first_success"),
            F.max(F.when(success, F.col("timestamp"))).alias("last_success"),
        )
    )
    first_day = F.min(F.when(F.col("successes") > 0, F.col("day"))).over(
        Window.partitionBy("source", "account", "source_ip"))
    return (
        per_address.withColumn("_new", F.col("source_ip").isNotNull() & (F.col("day") == first_day))
        .groupBy("source", "account", "day")
        .agg(
            F.sum("successes").alias("successes"), F.sum("failures").alias("failures"),
            F.count("source_ip").alias("addresses"),
            F.min("first_success").alias("first_success"), F.max("last_success").alias("last_success"),
            F.count_if("_new").alias("new_addresses"),
        )
    )


def endpoint_report(events: DataFrame) -> DataFrame:
    """Per web endpoint and day: requests, failures, bytes, clients and the busiest five minutes.

    An endpoint is a path without its query, in which parts made up of digits only are written as ``{id}``.
    """
    endpoint = F.regexp_replace(F.substring_index("path", "?", 1), "(?<![^/])[0-9]+(?![^/])", "{id}")
    key = ["source", "day", "endpoint"]
    requests = distinct_lines(
        events.where("log_type = 'apache_access' AND timestamp IS NOT NULL"), "source", F.to_date("timestamp").alias("day"),
        endpoint.alias("endpoint"), bucket_start(F.col("timestamp"), 5).alias("bucket"), "source_ip", "status", "bytes_sent",
    )
    # One row per client and bucket first: what is shuffled on grows no more with a busy endpoint's requests.
    clients = materialize(requests.groupBy(*key, "bucket", "source_ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(400, 599)).alias("errors"),
        F.sum(F.coalesce("bytes_sent", F.lit(0))).alias("bytes"),
    ))
    buckets = clients.groupBy(*key, "bucket").agg(*[F.sum(c).alias(c) for c in ("requests", "errors", "bytes")])
    total = buckets.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("requests", "errors", "bytes")], F.max("requests").alias("peak"))
    return total.join(clients.groupBy(*key).agg(F.count_distinct("source_ip").alias("clients")), key).select(
        *key, "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_share"), "bytes", "clients", "peak",
    )


# The bucket, in minutes, and the events that count towards an alert of each rule.
EVIDENCE = {"brute_force_login": (5, "action = 'failed_login'"), "port_scan": (60, "true")}


def alert_evidence(alerts: DataFrame, events: DataFrame, lines: DataFrame) -> DataFrame:
    """The raw lines that counted towards each alert, as they were delivered; a line delivered twice comes once.

    The lines are looked up by file and number, so only the few that matter are joined with their text.
    """
    found = []
    for alert_type, (minutes, counted) in EVIDENCE.items():
        own = alerts.where(F.col("alert_type") == alert_type).select("alert_id", "alert_type", "source", "source_ip", "timestamp")
        counted_events = events.where(counted).select(
            "source", "source_ip", "file_path", "line_no", F.col("timestamp").alias("event_time"), bucket_start(F.col("timestamp"), minutes).alias("timestamp"))
        found.append(own.join(counted_events, ["source", "source_ip", "timestamp"]))
    keys = materialize(found[0].unionByName(found[1]).drop("timestamp"))
    return keys.join(lines.select("file_path", "line_no", "line"), ["file_path", "line_no"]).distinct().select(
        "alert_id", "alert_type", "source", "source_ip", "file_path", "line_no", "event_time", "line")
