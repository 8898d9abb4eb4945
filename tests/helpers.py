"""Small builders for hand-made test tables."""

import datetime as dt

from pyspark.sql import functions as F

from logwarden.schemas import EVENT_FIELDS, LINE_SCHEMA, LOG_SOURCES_SCHEMA

T0 = dt.datetime(2025, 12, 5, 14, 0, 0)  # a Friday


def line_rows(spark, table_lines, source="src", file_path="/logs/f1"):
    """A line table from raw texts, numbered from 1 in one file."""
    rows = [
        (1, source, "h1", file_path, i + 1, T0, text) for i, text in enumerate(table_lines)
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def events(spark, rows):
    """Events from dicts; missing columns are null."""
    full = [tuple(r.get(name) for name, _ in EVENT_FIELDS) for r in rows]
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])
    return spark.createDataFrame(full, schema)


def sources(spark, rows):
    return spark.createDataFrame(rows, LOG_SOURCES_SCHEMA)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def counted(df, column):
    """The table with a counter of how many of its rows jobs have worked out, copies of the work included."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def count(value):
        rows.add(1)
        return value

    return df.withColumn(column, F.udf(count, df.schema[column].dataType)(column)), rows
