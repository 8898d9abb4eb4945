"""Tables that the jobs of this subpackage read, and intermediate tables they write."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.session import work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the cluster's shared checkpoint folder."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Later steps start from its files, also after an executor is lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, keep: list[str], text: str, work: Callable, schema: str) -> DataFrame:
    """Run ``work(columns, texts)`` over Arrow batches; it yields record batches of ``schema``.

    ``columns`` maps the names of ``keep`` to Arrow arrays; ``texts`` is the string column."""
    narrow = df.select(*[F.col(c) for c in keep], F.col(text).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from work({c: batch.column(i) for i, c in enumerate(keep)}, batch.column(len(keep)))

    return narrow.mapInArrow(run, schema)


def bit_table(cells: DataFrame, bits: int, *flags: str) -> list[np.ndarray]:
    """One bitmap of ``bits`` bits for each boolean column, set at ``cell`` where the column is true.

    ``cell`` must be unique in ``cells`` or the flags may repeat; the driver receives at most
    ``bits / 8`` bytes a flag, whatever the number of rows."""
    place = F.col("cell") + 1  # the built-in functions count positions from 1
    rows = (
        cells.where(F.greatest(*[F.col(f) for f in flags], F.lit(False)))
        .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(*[F.expr(f"bitmap_construct_agg(bitmap_bit_position(cell + 1)) FILTER (WHERE {f})").alias(f) for f in flags])
    ).toArrow()
    tables = [np.zeros(max(1, bits // 32768) * 4096, np.uint8) for _ in flags]
    for i, bucket in enumerate(rows["bucket"].to_pylist()):
        for table, flag in zip(tables, flags, strict=True):
            part = rows[flag][i].as_buffer()
            if part is not None:
                table[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, np.uint8)
    return tables


def is_set(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (table[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bits_for(n: int) -> int:
    """The size of a bitmap for ``n`` keys, as a power of two: 16 bits a key, 128 MB at most."""
    return min(max(15, (16 * n).bit_length()), 30)


def probably_in(spark: SparkSession, key: Column, keys: DataFrame) -> Column:
    """Whether ``key`` may be among the ids in the first column of ``keys``; never false for one that is.

    The executors receive a bitmap of bounded size, so that most rows without a partner need not be
    shuffled for a join. ``keys`` is read twice: it should be a stored table."""
    bits = bits_for(keys.count())

    def cell(id_: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(id_), 64 - bits)

    (table,) = bit_table(keys.select(cell(F.col(keys.columns[0])).alias("cell"), F.lit(True).alias("found")), 1 << bits, "found")
    table = spark.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def found(cells: pa.Array) -> pa.Array:
        return pa.array(is_set(table.value, cells.to_numpy().view(np.uint64)))

    return found(cell(key))
