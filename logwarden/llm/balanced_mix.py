"""Mixing sources to target weights by balanced sampling (the cube method).

A source that has to give ``r`` times its words gives every document ``floor(r)`` times, and
each once more with chance ``r - floor(r)``. The flight phase moves these chances, three
documents at a time, along the direction that changes neither the expected number of words nor
that of documents, until they reach 0 or 1. It runs in blocks of bounded size; what a block
leaves undecided meets in later levels, until a landing problem of a few small documents remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import map_texts, read_table, stored
from logwarden.llm.words import stretches, word_bounds

WEIGHTS = (1, 2, 3)  # of the sources in turn
MOST_COPIES = 3
BLOCK = 4096  # documents balanced together
KEPT_BACK = 16  # one document in so many waits for the next level
LANDING = 12  # documents whose last chances are settled by trying every outcome


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share all words among the sources by weight; no source gives more than ``most`` times its own.

    What a source cannot give is shared again by weight. So there is a level at which each source
    gives its weight times the level or, if less, its limit. A source is at its limit when the
    level at which it reaches it asks no more than all words in total.
    One row per source, in the order of its name's code points, null last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (in_turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    shared = (
        totals.withColumn("weight", weight)
        .withColumn("level", limit / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every))
        .withColumn("below", F.sum(limit).over(by_level))
        .withColumn("above", F.sum("weight").over(every) - F.sum("weight").over(by_level))
        .withColumn("full", F.col("below") + F.col("level") * F.col("above") <= F.col("total"))
        .withColumn("left", F.col("total") - F.sum(F.when(F.col("full"), limit).otherwise(0.0)).over(every))
        .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every))
    )
    target = F.when(F.col("full"), limit).otherwise(F.least(limit, F.try_divide(F.col("weight") * F.col("left"), F.col("open"))))
    return shared.select("source", "source_size", "n_docs", target.alias("target"))


def flight(size: np.ndarray, chance: np.ndarray, seed: int, landing: bool = False) -> np.ndarray:
    """Move chances to 0 or 1 until at most two are open, keeping their sum and that of chance x size.

    With ``landing`` it stops as soon as the documents not yet touched could just make up for
    rounding the three in flight."""
    random = np.random.Generator(np.random.PCG64(seed)).random
    slack = np.cumsum((size * np.minimum(chance, 1 - chance))[::-1])[::-1]
    slack = [*slack.tolist(), 0.0]
    chance, size = chance.tolist(), size.astype(float).tolist()
    following, active = 0, []
    while True:
        while len(active) < 3 and following < len(size):
            active.append(following)
            following += 1
        if len(active) < 3 or landing and slack[following] < sum(size[at] for at in active):
            return np.array(chance)
        i, j, k = active
        move = (size[k] - size[j], size[i] - size[k], size[j] - size[i])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        ahead = back = float("inf")
        for at, m in zip(active, move, strict=True):
            if m > 0:
                ahead, back = min(ahead, (1 - chance[at]) / m), min(back, chance[at] / m)
            elif m < 0:
                ahead, back = min(ahead, -chance[at] / m), min(back, -(1 - chance[at]) / m)
        step = ahead if random() * (ahead + back) < back else -back
        for at, m in zip(active, move, strict=True):
            chance[at] += step * m
            if chance[at] < 1e-9 or chance[at] > 1 - 1e-9:
                chance[at] = float(round(chance[at]))
        active = [at for at in active if 0 < chance[at] < 1]


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Settle the open chances, largest document first, so that the words come nearest to what is expected.

    For the last ``LANDING`` documents every outcome is tried."""
    out = chance.copy()
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    open_ = open_[np.argsort(-size[open_], kind="stable")]
    ahead = 0.0
    for at in open_[:-LANDING]:
        out[at] = abs(ahead + size[at] * (1 - chance[at])) < abs(ahead - size[at] * chance[at])
        ahead += size[at] * (out[at] - chance[at])
    last = open_[-LANDING:]
    ways = (np.arange(2 ** len(last))[:, None] >> np.arange(len(last))) & 1
    words = np.abs(ahead + ways @ size[last] - chance[last] @ size[last])
    docs = np.abs(ways.sum(1) - chance[last].sum())
    out[last] = ways[np.lexsort((docs, np.round(words, 6)))[0]]
    return out


def _settler(columns: list[str], last: bool):
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        size, chance = block["size"].to_numpy(np.float64), block["chance"].to_numpy().copy()
        if last:
            chance = land(size, flight(size, chance, len(block), landing=True))
        else:
            now = np.arange(len(block)) % KEPT_BACK > 0
            chance[now] = flight(size[now], chance[now], len(block))
        return block.assign(chance=chance)[columns]

    return settle


def sample(units: DataFrame) -> DataFrame:
    """Settle ``chance`` (0 to 1) of each row to 0 or 1, balanced within ``stratum``.

    ``units`` has stratum, doc_id, size and chance, and may have more columns. The largest documents
    of a block are settled first, so that small ones are left for the landing. Each block keeps back
    some documents of all sizes for the next level. Equal input gives equal output."""
    settled = [units.where("chance <= 0 OR chance >= 1 OR chance IS NULL")]
    left = stored(units.where("chance > 0 AND chance < 1"), "open-chances")
    while True:
        blocks = left.groupBy("stratum").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        last = (blocks.agg(F.max("blocks")).first()[0] or 1) == 1

        dealt = left.join(blocks, "stratum").withColumn("_block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        # Without this, the join before would leave all blocks of a source in one task.
        dealt = dealt.repartition("stratum", "_block")
        done = dealt.groupBy("stratum", "_block").applyInPandas(_settler(left.columns, last), left.schema)
        done = stored(done, "settled-chances")
        if last:
            return reduce(DataFrame.unionByName, [*settled, done])
        settled.append(done.where("chance <= 0 OR chance >= 1"))
        left = done.where("chance > 0 AND chance < 1")


def _sizes(docs: DataFrame) -> DataFrame:
    def work(columns, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for a, b, data, rows in stretches(texts):
            size = np.diff(word_bounds(data, rows)[2]).astype(np.int64)
            yield pa.record_batch([*(columns[c].slice(a, b - a) for c in ("doc_id", "source")), size], ["doc_id", "source", "size"])

    return map_texts(docs.withColumn("source", F.col("source").cast("string")), ["doc_id", "source"], "text", work, "doc_id bigint, source string, size bigint")


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document, so that every source comes to its target.

    A document's size is its number of words (null text: 0). Null is a source of its own. Rows
    repeated with their doc_id are drawn one by one. Documents of size 0 may be drawn, which
    changes no total; a source without words has target 0 and is left out.

    Returns doc_id, size, source_size, target, copies and taken (words)."""
    sizes = stored(_sizes(docs), "document-sizes")
    targets = stored(source_targets(sizes), "source-targets")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        F.coalesce(F.concat(F.lit("="), sizes["source"]), F.lit("")).alias("stratum"),
        "doc_id", "size", "source_size", "target",
        F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"),
    )
    copies = (F.col("whole") + F.round("chance").cast("bigint")).alias("copies")
    return sample(rows).select("doc_id", "size", "source_size", "target", copies).withColumn("taken", F.col("size") * F.col("copies"))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("copies")
