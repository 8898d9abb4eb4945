"""Reports over reported alerts: JSON Lines, CSV, plain-text digest and a chat payload.

Every report is rendered row by row with Spark expressions and written as a
folder by the executors, in alert_id order (a range-partitioned sort, so the
part files concatenate in order). Only the digest's one-row return value and
the ten-alert chat payload are assembled in a single group, as their shape
requires.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .alerts import DETAIL_KEYS, SEVERITY_RANK

# Detail keys written as JSON numbers.
NUMERIC_DETAIL_KEYS = ["event_count", "threshold", "unique_ports", "total_connections"]
# Severities the digest renders, highest first.
DIGEST_SEVERITIES = ["CRITICAL", "WARNING", "INFO"]


def alert_seq(alert_id: Column) -> Column:
    """The number inside ALERT_nnnnnn, for ordering past six digits."""
    return F.regexp_extract(alert_id, r"([0-9]+)$", 1).cast("bigint")


def _json_string(c: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1)


def map_to_json(m: Column, numeric_keys: list[str] | None = None) -> Column:
    """A string map as a JSON object, with the numeric keys' integer values unquoted."""
    numeric = F.array(*[F.lit(k) for k in (numeric_keys or [])])

    def entry(e):
        raw = F.array_contains(numeric, e["key"]) & e["value"].rlike(r"^-?[0-9]+$")
        value = F.when(raw, e["value"]).otherwise(_json_string(e["value"]))
        return F.concat(_json_string(e["key"]), F.lit(":"), value)

    body = F.array_join(F.transform(F.map_entries(F.coalesce(m, F.create_map().cast("map<string,string>"))), entry), ",")
    return F.concat(F.lit("{"), body, F.lit("}"))


def iso_time(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def export_json(alerts: DataFrame) -> DataFrame:
    """alert_id and json: one JSON object per alert with nested details and context."""
    json = F.concat(
        F.lit('{"alert_id":'), _json_string(F.col("alert_id")),
        F.lit(',"alert_type":'), _json_string(F.col("alert_type")),
        F.lit(',"severity":'), _json_string(F.col("severity")),
        F.lit(',"timestamp":'), _json_string(iso_time(F.col("timestamp"))),
        F.lit(',"details":'), map_to_json(F.col("details"), NUMERIC_DETAIL_KEYS),
        F.lit(',"context":'), map_to_json(F.col("context")),
        F.lit("}"),
    )
    return alerts.select("alert_id", json.alias("json"))


def detail_keys_of(alerts: DataFrame) -> list[str]:
    """Distinct details keys over all alerts (a handful of values)."""
    rows = alerts.select(F.explode(F.map_keys("details")).alias("k")).distinct().collect()
    return sorted(r.k for r in rows)


def export_csv(alerts: DataFrame, detail_keys: list[str] | None = None) -> DataFrame:
    """alert_id, alert_type, severity, timestamp and one detail_K column per details key, sorted by name.

    ``detail_keys`` skips the small query that finds the keys.
    """
    keys = detail_keys if detail_keys is not None else detail_keys_of(alerts)
    cols = {
        "alert_id": F.col("alert_id"),
        "alert_type": F.col("alert_type"),
        "severity": F.col("severity"),
        "timestamp": iso_time(F.col("timestamp")),
    }
    for k in keys:
        cols[f"detail_{k}"] = F.coalesce(F.try_element_at(F.col("details"), F.lit(k)), F.lit(""))
    return alerts.select(*[cols[name].alias(name) for name in sorted(cols)])


def _title(key: Column) -> Column:
    return F.initcap(F.regexp_replace(key, "_", " "))


def alert_block(alerts: DataFrame) -> Column:
    """The text block of one alert: heading, id, time, details, context."""
    order = F.array(*[F.lit(k) for k in DETAIL_KEYS])

    def rank(e):
        pos = F.array_position(order, e["key"])
        return F.when(pos > 0, pos).otherwise(F.lit(len(DETAIL_KEYS) + 1))

    entries = F.map_entries(F.col("details"))
    ranked = F.transform(entries, lambda e: F.struct(rank(e).alias("r"), e["key"].alias("k"), e["value"].alias("v")))
    detail_lines = F.transform(
        F.array_sort(ranked),
        lambda e: F.concat(F.lit("  "), _title(e["k"]), F.lit(": "), e["v"]),
    )
    ctx = F.coalesce(F.col("context"), F.create_map().cast("map<string,string>"))
    ctx_lines = F.when(
        F.size(ctx) > 0,
        F.concat(
            F.array(F.lit("  Context:")),
            F.transform(F.map_entries(ctx), lambda e: F.concat(F.lit("    - "), e["key"], F.lit(": "), e["value"])),
        ),
    ).otherwise(F.array().cast("array<string>"))
    head = F.array(
        F.concat(F.lit("["), F.col("severity"), F.lit("] "), F.upper(F.regexp_replace("alert_type", "_", " "))),
        F.concat(F.lit("  Alert ID: "), F.col("alert_id")),
        F.concat(F.lit("  Time: "), F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss")),
    )
    return F.array_join(F.concat(head, detail_lines, ctx_lines), "\n")


def _plural(n: Column) -> Column:
    return F.concat(n.cast("string"), F.when(n == 1, F.lit(" alert")).otherwise(F.lit(" alerts")))


def digest_items(alerts: DataFrame) -> DataFrame:
    """The digest's items with sort keys; joined by line feeds in key order they give the digest."""
    rank = F.when(F.col("severity") == "CRITICAL", 3).when(F.col("severity") == "WARNING", 2).when(
        F.col("severity") == "INFO", 1
    )
    shown = alerts.where(F.col("severity").isin(*DIGEST_SEVERITIES)).withColumn("_r", rank)
    blocks = shown.select(
        F.lit(1).alias("part"), (-F.col("_r")).alias("sev"), F.lit(1).alias("sub"),
        alert_seq(F.col("alert_id")).alias("seq"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("i"), alert_block(shown).alias("text")),
            F.struct(F.lit(1).alias("i"), F.lit("").alias("text")),
        )).alias("e"),
    )
    per_sev = shown.groupBy("severity", "_r").agg(F.count(F.lit(1)).alias("k"))
    headings = per_sev.select(
        F.lit(1).alias("part"), (-F.col("_r")).alias("sev"), F.lit(0).alias("sub"), F.lit(0).cast("bigint").alias("seq"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("i"), F.concat(F.lit("\n"), F.col("severity"), F.lit(" ("), F.col("k").cast("string"), F.lit("):")).alias("text")),
            F.struct(F.lit(1).alias("i"), F.lit("-" * 30).alias("text")),
        )).alias("e"),
    )
    total = alerts.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    frame = total.select(
        F.explode(F.array(
            F.struct(F.lit(0).alias("part"), F.lit(0).alias("i"), F.concat(F.lit("Security Alert Summary ("), _plural(F.col("n")), F.lit(")")).alias("text")),
            F.struct(F.lit(0).alias("part"), F.lit(1).alias("i"), F.lit("=" * 50).alias("text")),
            F.struct(F.lit(0).alias("part"), F.lit(2).alias("i"), F.lit("").alias("text")),
            F.struct(F.lit(2).alias("part"), F.lit(0).alias("i"), F.lit("\nEnd of Report").alias("text")),
        )).alias("e"),
    ).select(
        F.col("e.part").alias("part"), F.lit(0).alias("sev"), F.lit(0).alias("sub"),
        F.lit(0).cast("bigint").alias("seq"), F.struct(F.col("e.i").alias("i"), F.col("e.text").alias("text")).alias("e"),
    )
    return (
        frame.unionByName(headings).unionByName(blocks)
        .select("part", "sev", "sub", "seq", F.col("e.i").alias("i"), F.col("e.text").alias("text"))
    )


DIGEST_ORDER = ["part", "sev", "sub", "seq", "i"]


def alert_digest(alerts: DataFrame) -> DataFrame:
    """One row, report: the whole digest text ('' when there are no alerts)."""
    items = digest_items(alerts)
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in DIGEST_ORDER], F.col("text"))))
    return items.agg(F.coalesce(F.array_join(F.transform(ordered, lambda e: e["text"]), "\n"), F.lit("")).alias("report"))


def write_digest(alerts: DataFrame, path: str) -> None:
    """Write the digest as a text folder; its part files, in name order, hold the digest's lines."""
    digest_items(alerts).orderBy(*DIGEST_ORDER).select("text").write.mode("overwrite").text(path)


def chat_summary(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` alerts by alert_id with the total, the header and each alert's section."""
    total = alerts.agg(F.count(F.lit(1)).alias("total"))
    first = alerts.orderBy(alert_seq(F.col("alert_id"))).limit(limit)
    ranked = first.select(
        "alert_id",
        alert_seq(F.col("alert_id")).alias("_seq"),
        F.concat(F.lit("*["), F.col("severity"), F.lit("]* "), F.col("alert_type"), F.lit("\n"), alert_block(first)).alias("section"),
    )
    # At most `limit` rows, and total is a single row.
    return (
        ranked.crossJoin(F.broadcast(total))
        .select(
            F.row_number().over(Window.orderBy("_seq")).cast("int").alias("position"),
            "alert_id",
            "total",
            F.concat(F.lit("*Security Alert Summary* ("), _plural(F.col("total")), F.lit(")")).alias("header"),
            "section",
        )
    )


def chat_payload(summary: DataFrame) -> DataFrame:
    """One row, payload: the chat message JSON (header, divider, sections, fallback text)."""
    def section(text: Column) -> Column:
        return F.struct(F.lit("section").alias("type"), F.struct(F.lit("mrkdwn").alias("type"), text.alias("text")).alias("text"))

    agg = summary.agg(
        F.first("header").alias("header"),
        F.first("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("position", "section"))).alias("s"),
    )
    blocks = F.concat(
        F.array(F.to_json(section(F.col("header"))), F.to_json(F.struct(F.lit("divider").alias("type")))),
        F.transform(F.col("s"), lambda e: F.to_json(section(e["section"]))),
    )
    return agg.select(
        F.concat(
            F.lit('{"blocks":['), F.array_join(blocks, ","), F.lit('],"text":'),
            _json_string(F.concat(F.lit("Security alerts: "), _plural(F.col("total")))), F.lit("}"),
        ).alias("payload")
    )


def write_reports(
    alerts: DataFrame,
    out_dir: str,
    min_severity: str = "WARNING",
    formats=("text", "json", "csv"),
) -> DataFrame:
    """Filter at min_severity and write each format under out_dir; one row per format.

    Re-running overwrites; with no alerts, empty outputs are still written.
    """
    from .alerts import filter_by_severity

    if unknown := set(formats) - {"text", "json", "csv"}:
        raise ValueError(f"unknown report formats {sorted(unknown)}")
    reported = filter_by_severity(alerts, min_severity).persist()
    n = reported.count()
    ordered = reported.orderBy(alert_seq(F.col("alert_id")))
    rows = []
    for fmt in formats:
        path = os.path.join(out_dir, {"json": "alerts_json", "csv": "alerts_csv", "text": "alerts_digest"}[fmt])
        if fmt == "json":
            export_json(ordered).select("json").write.mode("overwrite").text(path)
        elif fmt == "csv":
            (export_csv(ordered).write.mode("overwrite")
             .option("header", True).option("escape", '"').option("emptyValue", "")
             .csv(path))
        else:
            write_digest(reported, path)
        rows.append((fmt, n, path))
    reported.unpersist()
    return alerts.sparkSession.createDataFrame(rows, "format string, alerts bigint, path string")


__all__ = [
    "export_json", "export_csv", "alert_digest", "chat_summary", "chat_payload", "write_reports",
    "write_digest", "SEVERITY_RANK",
]
