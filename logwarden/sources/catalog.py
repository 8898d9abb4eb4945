"""The source catalog: which configured sources a run loads, and ingest over them.

``log_sources`` is a small settings table (one row per configured source).
It is read on the driver to build the plan: each loaded source becomes an
``IN`` filter on its line table (a join when there are very many), which
Parquet pushes down to the scan, so lines of disabled or unknown sources are never parsed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_content, is_content_raw
from ..schemas import LINE_TABLES
from . import grammars
from .lines import LINE_KEY, with_clean_line

log = logging.getLogger("logwarden")

KNOWN_PARSERS = ("apache", "ssh", "windows")
# Line table holding each format's lines.
TABLE_OF_PARSER = {parser: table for table, parser in LINE_TABLES.items()}

# Up to this many source names are pushed down to the scan as a list; more are joined with the lines.
MAX_LISTED_SOURCES = 1000


@dataclass(frozen=True)
class LogFormat:
    """A format that the user adds: how lines of sources with ``log_type`` (in lower case) are read.

    ``parse`` takes content lines (source, file_path, line_no, the raw line and its cleaned text ``clean``) and returns
    events: these three columns and any of the other event columns; what it leaves out is null. Lines of a built-in
    type are also read by their own grammar.
    """

    log_type: str
    parse: Callable[[DataFrame], DataFrame]


def source_status(log_sources: DataFrame, formats: Sequence[LogFormat] = ()) -> DataFrame:
    """Per source: 'disabled', 'skipped' (no path or type), 'error' (unknown type) or 'loaded'.

    Checks apply in that order; type matching ignores letter case only.
    ``parser`` is the lower-case type of a loaded source, else null.
    """
    t = F.lower(F.col("log_type"))
    status = (
        F.when(~F.col("enabled"), "disabled")
        .when(F.col("path").isNull() | F.col("log_type").isNull(), "skipped")
        .when(~t.isin(*KNOWN_PARSERS, *[f.log_type for f in formats]), "error")
        .otherwise("loaded")
    )
    return log_sources.select(
        "source_name",
        status.alias("status"),
        F.when(status == "loaded", t).alias("parser"),
    )


@dataclass
class SourcePlan:
    """Loaded source names per parser, and the names the run cannot load."""

    loaded: dict[str, list[str]] = field(default_factory=dict)
    errors: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    disabled: list[str] = field(default_factory=list)

    @property
    def loaded_sources(self) -> list[tuple[str, str]]:
        return sorted((s, p) for p, names in self.loaded.items() for s in names)


def log_problem(source: str, status: str) -> None:
    """Report a source that its settings keep from being loaded."""
    if status == "error":
        log.error("log source %s has an unknown log type; it is not loaded", source)


def plan_sources(log_sources: DataFrame, formats: Sequence[LogFormat] = ()) -> SourcePlan:
    """Read the settings table on the driver and report sources of unknown type."""
    plan = SourcePlan(loaded={p: [] for p in [*KNOWN_PARSERS, *[f.log_type for f in formats]]})
    for r in source_status(log_sources, formats).toLocalIterator():
        if r.status == "loaded":
            plan.loaded[r.parser].append(r.source_name)
        elif r.status == "error":
            plan.errors.append(r.source_name)
            log_problem(r.source_name, r.status)
        elif r.status == "skipped":
            plan.skipped.append(r.source_name)
        else:
            plan.disabled.append(r.source_name)
    return plan


def source_lines(line_tables: dict[str, DataFrame], plan: SourcePlan, parser: str) -> DataFrame | None:
    """Rows of the parser's line table, or of all for a user's own type, that belong to its loaded sources."""
    names = plan.loaded.get(parser) or []
    if not names:
        return None
    own = TABLE_OF_PARSER.get(parser)
    lines = line_tables[own] if own else reduce(DataFrame.unionByName, line_tables.values())
    if len(names) > MAX_LISTED_SOURCES:
        loaded = lines.sparkSession.createDataFrame([(n,) for n in names], "source string")
        return lines.join(loaded, "source", "left_semi").select(lines.columns)
    return lines.where(F.col("source").isin(*names))


def parse_lines(lines: DataFrame, parser: str, year: int = 2026, carry=()) -> DataFrame:
    """Clean, drop blank and comment lines, and parse with the parser's grammar.

    ``carry`` names line columns (such as received_at) kept beside the event columns.
    """
    content = with_clean_line(lines.where(is_content_raw(F.col("line"))))
    return grammars.PARSERS[parser](content, year, carry)


def parse_sources(
    line_tables: dict[str, DataFrame],
    log_sources: DataFrame,
    year: int = 2026,
    plan: SourcePlan | None = None,
    carry=(),
    formats: Sequence[LogFormat] = (),
) -> DataFrame:
    """Typed events of every loaded source, one per matching line row.

    A replayed line appears once per copy; copies are exact, so operators
    collapse them with a ``distinct`` over just the columns they use (a
    narrow, hash-aggregated shuffle that Spark also combines map-side).
    """
    plan = plan or plan_sources(log_sources, formats)
    parts = []
    for parser in KNOWN_PARSERS:
        lines = source_lines(line_tables, plan, parser)
        if lines is not None:
            parts.append(parse_lines(lines, parser, year, carry))
    for f in formats:
        lines = source_lines(line_tables, plan, f.log_type)
        if lines is not None:
            content = with_clean_line(lines.where(is_content_raw(F.col("line"))))
            parts.append(grammars.as_events(f.parse(content), carry))
    if not parts:
        return _empty_events(line_tables)
    return reduce(DataFrame.unionByName, parts)


def ingest_sources(
    line_tables: dict[str, DataFrame],
    log_sources: DataFrame,
    year: int = 2026,
    plan: SourcePlan | None = None,
) -> DataFrame:
    """Typed events of every loaded source, one per distinct matching line."""
    return parse_sources(line_tables, log_sources, year, plan).distinct()


def _empty_events(line_tables: dict[str, DataFrame]) -> DataFrame:
    any_table = next(iter(line_tables.values()))
    return grammars.parse_access(with_clean_line(any_table).where(F.lit(False)))


def classified_lines(
    line_tables: dict[str, DataFrame], plan: SourcePlan, year: int = 2026
) -> DataFrame:
    """Distinct lines of loaded sources with how ingest treats each one.

    Columns: source, log_type (the parser), file_path, line_no, line (raw, of
    unparsed lines only), copies, kind ('skipped', 'unparsed' or 'event') and
    no_time (an event whose time is impossible). Lines are classified before
    their copies are counted, so the text of parsed lines is not shuffled.
    """
    parts = []
    for parser in KNOWN_PARSERS:
        lines = source_lines(line_tables, plan, parser)
        if lines is None:
            continue
        c = with_clean_line(lines)
        clean = F.col("clean")
        matched = clean.rlike(grammars.GRAMMARS[parser])
        kind = (
            F.when(~is_content(clean), "skipped").when(~matched, "unparsed").otherwise("event")
        )
        no_time = (kind == "event") & grammars.event_time(parser, clean, year).isNull()
        classified = c.select(
            "source", *LINE_KEY, F.when(kind == "unparsed", F.col("line")).alias("line"),
            kind.alias("kind"), no_time.alias("no_time"), F.xxhash64("line").alias("_text"),
        )
        # Copies are exact, so grouping on every column keeps one of each.
        parts.append(
            classified.groupBy(*classified.columns).agg(F.count(F.lit(1)).alias("copies"))
            .select("source", F.lit(parser).alias("log_type"), *LINE_KEY, "line", "copies", "kind", "no_time")
        )
    if not parts:
        raise ValueError("no loaded log source")
    return reduce(DataFrame.unionByName, parts)


def quarantine_unparsed_lines(
    line_tables: dict[str, DataFrame], log_sources: DataFrame, year: int = 2026
) -> DataFrame:
    """Content lines of loaded sources that their format's grammar rejects (raw text)."""
    plan = plan_sources(log_sources)
    return (
        classified_lines(line_tables, plan, year)
        .where(F.col("kind") == "unparsed")
        .select("source", "log_type", "file_path", "line_no", "line")
    )


def parse_error_report(
    line_tables: dict[str, DataFrame], log_sources: DataFrame, year: int = 2026
) -> DataFrame:
    """Per loaded source: lines, skipped, unparsed, events, no_time and replayed copies.

    lines = skipped + unparsed + events. A loaded source with no lines gets zeros.
    """
    plan = plan_sources(log_sources)
    spark = log_sources.sparkSession
    counts = classified_lines(line_tables, plan, year).groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "skipped").alias("skipped"),
        F.count_if(F.col("kind") == "unparsed").alias("unparsed"),
        F.count_if(F.col("kind") == "event").alias("events"),
        F.count_if(F.col("no_time")).alias("no_time"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replayed"),
    )
    # One row per source at most, so the counts side is safe to broadcast.
    names = spark.createDataFrame([(s,) for s, _ in plan.loaded_sources], "source string")
    metrics = ["lines", "skipped", "unparsed", "events", "no_time", "replayed"]
    return names.join(F.broadcast(counts), "source", "left").select(
        "source", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )
