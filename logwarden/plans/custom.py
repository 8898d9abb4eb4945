"""Detection with formats and rules of the user beside the built-in ones, and one ready-made of each."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import bucket_start
from ..operators.rules import rule_findings
from ..session import materialize
from ..sources import catalog
from ..sources.catalog import LogFormat
from ..sources.grammars import SSH_MESSAGE, windows_time
from .detection import DETECTOR_COLUMNS

# A rule takes events (DETECTOR_COLUMNS and account, one row per line) and returns findings.
Rule = Callable[[DataFrame], DataFrame]
FINDING_COLUMNS = ["source", "alert_type", "severity", "timestamp", "source_ip", "event_count", "unique_ports", "total_connections"]


def custom_detection(
    line_tables: dict[str, DataFrame], log_sources: DataFrame, formats: Sequence[LogFormat] = (), rules: Sequence[Rule] = (),
    year: int = 2026,
) -> DataFrame:
    """Findings of the built-in rules and the user's over the events of the built-in formats and the user's.

    A finding has the columns of ``FINDING_COLUMNS`` and those that the user's rules add, null where a rule lacks them.
    """
    account = F.coalesce("account", "user").alias("account")
    parsed = catalog.parse_sources(line_tables, log_sources, year, formats=formats)
    events = materialize(parsed.select(*DETECTOR_COLUMNS, account).distinct())
    found = [rule_findings(events).select(*FINDING_COLUMNS), *[rule(events) for rule in rules]]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def parse_iso_ssh(lines: DataFrame) -> DataFrame:
    """SSH logins whose lines start with an ISO 8601 time; its fraction and its offset are ignored."""
    stamp = r"(?U)^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})"

    def group(i: int):
        return F.regexp_extract("clean", stamp + SSH_MESSAGE, i)

    failed = group(4) == "Failed"
    return lines.where(F.col("clean").rlike(stamp + SSH_MESSAGE)).select(
        "source", "file_path", "line_no",
        F.lit("ssh_auth").alias("log_type"),
        windows_time(F.concat_ws(" ", group(1), group(2))).alias("timestamp"),
        group(3).alias("hostname"),
        F.when(failed, "failed_login").otherwise("accepted_login").alias("action"),
        F.when(failed, group(5)).otherwise(group(8)).alias("user"),
        F.when(~failed, group(7)).alias("auth_type"),
        group(9).alias("source_ip"),
        group(10).try_cast("int").alias("port"),
    )


ISO_SSH = LogFormat("ssh", parse_iso_ssh)


def password_spray(events: DataFrame, threshold: int = 5, window_minutes: int = 60) -> DataFrame:
    """Addresses that fail to log in to more than ``threshold`` accounts of a source within one bucket."""
    failed = events.where("action = 'failed_login' AND timestamp IS NOT NULL")
    return (
        failed.groupBy("source", bucket_start(F.col("timestamp"), window_minutes).alias("timestamp"), "source_ip")
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_distinct("account").alias("accounts"))
        .where(F.col("accounts") > threshold)
        .withColumns({"alert_type": F.lit("password_spray"), "severity": F.lit("HIGH")})
    )
