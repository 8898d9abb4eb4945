"""Readers for the input tables, each with its declared schema.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Schemas are declared rather than inferred so a job fails fast on a drifted
input and Parquet scans prune to the columns a plan needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ALERT_HISTORY_SCHEMA, LINE_SCHEMA, LINE_TABLES, LOG_SOURCES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of access_lines, auth_lines, winevent_lines."""
    if name not in LINE_TABLES:
        raise ValueError(f"not a line table: {name}")
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(tables_dir, name))


def read_log_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LOG_SOURCES_SCHEMA).parquet(table_path(tables_dir, "log_sources"))


def read_alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_HISTORY_SCHEMA).parquet(table_path(tables_dir, "alert_history"))


class LogTables:
    """The line tables and the source settings of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def lines(self, name: str) -> DataFrame:
        return read_line_table(self.spark, self.tables_dir, name)

    @property
    def log_sources(self) -> DataFrame:
        return read_log_sources(self.spark, self.tables_dir)

    @property
    def alert_history(self) -> DataFrame:
        return read_alert_history(self.spark, self.tables_dir)

    def line_tables(self) -> dict[str, DataFrame]:
        return {name: self.lines(name) for name in LINE_TABLES}
