"""Cleaning raw lines and collapsing replayed copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_line, is_content_raw

LINE_KEY = ["file_path", "line_no"]


def with_clean_line(lines: DataFrame) -> DataFrame:
    """Add ``clean`` (the cleaned text) to a line table."""
    return lines.withColumn("clean", clean_line(F.col("line")))


def read_log_lines(line_tables: dict[str, DataFrame]) -> DataFrame:
    """Cleaned content lines of every line table, one row per (file_path, line_no).

    U+FFFD marks are removed and outer white space stripped; empty and '#'
    lines are dropped. ``log_table`` names the table a row came from.
    Replayed copies are exact, so keeping any one of them is deterministic.
    """
    parts = [
        with_clean_line(df.where(is_content_raw(F.col("line"))))
        .select(
            F.lit(name).alias("log_table"),
            "source",
            "file_path",
            "line_no",
            F.col("clean").alias("line"),
        )
        for name, df in line_tables.items()
    ]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(LINE_KEY)


def drop_replayed_lines(line_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (file_path, line_no) with its columns unchanged and its copy count.

    Nothing else is filtered: blank, comment and malformed lines stay. The
    aggregate runs map-side first, so a line delivered many times is combined
    before the shuffle.
    """
    parts = [df.withColumn("log_table", F.lit(name)) for name, df in line_tables.items()]
    lines = reduce(DataFrame.unionByName, parts)
    cols = ["log_table", "batch_id", "source", "host", "received_at", "line"]
    return lines.groupBy(*LINE_KEY).agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    ).select(
        "log_table", "batch_id", "source", "host", "file_path", "line_no",
        "received_at", "line", "copies",
    )
