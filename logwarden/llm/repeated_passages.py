"""Removal of passages that an earlier document already holds.

A window is a run of ``WINDOW`` words. Every window has an anchor: the least hash among its
short word runs. Neighbouring windows mostly share their anchor, so they form blocks, and
equal windows always have equal anchors. The first pass counts anchors in a count-min sketch,
merged over all partitions; as an anchor's estimate is never below its count, a window that
repeats is never lost. The second pass groups only windows whose anchor may repeat: whole
blocks where an anchor always stands in the same words, single windows elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import bit_table, bits_for, is_set, map_texts, probably_in, read_table, stored
from logwarden.llm.words import mix, range_hashes, stretches, word_bounds, word_hashes

WINDOW = 50
ANCHOR = 8  # words of the runs among which a window's anchor is chosen
SKETCH_ROWS = 2
LEAST_BITS, MOST_BITS = 20, 29  # cells of a sketch row, as a power of two: four an anchor, 64 MB a bitmap at most
BYTES_PER_ANCHOR = 128  # of text, about


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


class _Windows:
    """The windows of a stretch of documents, cut into blocks of equal anchor."""

    def __init__(self, data: np.ndarray, rows: np.ndarray, window: int):
        starts, ends, self.before = word_bounds(data, rows)
        self.window = window
        self.words = [word_hashes(data, starts, ends, seed) for seed in (1, 2)]
        count = np.maximum(np.diff(self.before) - window + 1, 0)
        self.row = np.repeat(np.arange(len(count)), count)
        first = np.cumsum(count) - count
        self.at = np.arange(len(self.row)) - np.repeat(first - self.before[:-1], count)  # first word
        if not len(self.at):
            self.block = self.length = self.anchor = np.zeros(0, np.int64)
            return
        run = min(ANCHOR, window)
        k = np.arange(len(starts) - run + 1)
        anchor = _sliding_min(range_hashes(self.words[0], k, k + run, 3), window - run + 1)[self.at]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (self.row[1:] != self.row[:-1])
        self.block = np.flatnonzero(new)  # its first window
        self.length = np.diff(np.append(self.block, len(anchor)))
        self.anchor = anchor[self.block]

    def keys(self, first: np.ndarray, length: np.ndarray, seed: int) -> list[np.ndarray]:
        """128 bits for the words that ``length`` windows from each ``first`` cover."""
        at = self.at[first]
        return [range_hashes(w, at, at + length + self.window - 1, seed).view(np.int64) for w in self.words]


def _sketch_bits(docs: DataFrame) -> int:
    """The size of a sketch row for a table's amount of text.

    Beyond ``MOST_BITS`` more windows pass as repeated; the second pass still decides rightly."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(LEAST_BITS, (4 * size // BYTES_PER_ANCHOR).bit_length()), MOST_BITS)


def _cells(anchor: np.ndarray, bits: int) -> list[np.ndarray]:
    """An anchor's cell in each row of the sketch."""
    return [
        (mix(anchor + np.uint64(r + 1)) >> np.uint64(64 - bits)) + np.uint64(r << bits)
        for r in range(SKETCH_ROWS)
    ]


def _sketch(docs: DataFrame, window: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the cells counted more than once, and of those with different words around the anchor."""

    def work(_, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for _, _, data, rows in stretches(texts):
            w = _Windows(data, rows, window)
            if len(w.block):
                around = w.keys(w.block, w.length, 4)[0]
                for cells in _cells(w.anchor, bits):
                    yield pa.record_batch([cells.view(np.int64), around], ["cell", "around"])

    marks = map_texts(docs, [], "text", work, "cell bigint, around bigint")
    merged = marks.groupBy("cell").agg(
        (F.count(F.lit(1)) > 1).alias("repeated"), (F.min("around") != F.max("around")).alias("varied")
    )
    repeated, varied = bit_table(merged, SKETCH_ROWS << bits, "repeated", "varied")
    return repeated, varied


def _suspects(docs: DataFrame, window: int, bits: int, sketch, shared=None) -> DataFrame:
    """Runs of windows that may repeat: doc_id, first word, windows, and the 128-bit key of their words.

    ``shared`` is a bitmap of keys, with its size as a power of two, that narrows them down further."""

    def work(columns, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        repeated, varied = sketch.value
        for a, b, data, rows in stretches(texts):
            w = _Windows(data, rows, window)
            if not len(w.block):
                continue
            cells = _cells(w.anchor, bits)
            again = np.logical_and.reduce([is_set(repeated, c) for c in cells])
            mixed = again & np.logical_and.reduce([is_set(varied, c) for c in cells])
            whole = again & ~mixed
            single = np.flatnonzero(np.repeat(mixed, w.length))
            ids = columns["doc_id"].slice(a, b - a)
            for first, length, seed in ((w.block[whole], w.length[whole], 3), (single, np.ones(len(single), int), 4)):
                if not len(first):
                    continue
                k1, k2 = w.keys(first, length, seed)
                if shared is not None:
                    table, size = shared.value
                    kept = is_set(table, k1.view(np.uint64) >> np.uint64(64 - size))
                    first, length, k1, k2 = first[kept], length[kept], k1[kept], k2[kept]
                row = w.row[first]
                place = (w.at[first] - w.before[row]).astype(np.int32)
                yield pa.record_batch(
                    [ids.take(pa.array(row)), place, length.astype(np.int32), k1, k2],
                    ["doc_id", "place", "length", "k1", "k2"],
                )

    schema = "doc_id bigint, place int, length int, k1 bigint, k2 bigint"
    return map_texts(docs, ["doc_id"], "text", work, schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller doc_id.

    Words are runs of anything but ASCII white space. A null, empty or short text loses nothing.
    Rows with a null doc_id lose nothing and take nothing from others; rows repeated with their
    doc_id are judged alike.

    Returns doc_id, n_words, n_removed, kept_text (the words left, joined by single spaces)."""
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    bits = _sketch_bits(docs)
    sketch = spark.sparkContext.broadcast(_sketch(docs, window, bits))
    named = docs.where("doc_id IS NOT NULL")
    owners = (
        _suspects(named, window, bits, sketch)
        .groupBy("k1", "k2")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where("owner < last")
        .drop("last")
    )
    owners = stored(owners, "window-owners")
    size = bits_for(owners.count())
    cells = owners.select(F.shiftrightunsigned("k1", 64 - size).alias("cell"), F.lit(True).alias("shared"))
    (shared,) = bit_table(cells, 1 << size, "shared")
    # Finding the suspects once more costs less than keeping all of them.
    repeats = stored(
        _suspects(named, window, bits, sketch, spark.sparkContext.broadcast((shared, size)))
        .join(owners.hint("merge"), ["k1", "k2"])
        .where("owner < doc_id")
        .select("doc_id", F.struct("place", "length").alias("run"))
        .groupBy("doc_id")
        .agg(F.collect_set("run").alias("runs")),
        "repeated-runs",
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, runs = batch.column(0), batch.column(1), batch.column(2)
            for a, b, data, rows in stretches(texts):
                starts, ends, before = word_bounds(data, rows)
                n_words, removed, kept = np.diff(before), [], []
                for i in range(b - a):
                    keep = np.ones(n_words[i], bool)
                    if runs[a + i].is_valid:
                        run = runs[a + i].values
                        place, length = (run.field(k).to_numpy() for k in (0, 1))
                        depth = np.zeros(n_words[i] + 1, int)
                        np.add.at(depth, place, 1)
                        np.add.at(depth, place + length + window - 1, -1)
                        keep = np.cumsum(depth)[:-1] == 0
                    removed.append(int(n_words[i] - keep.sum()))
                    raw = data[rows[i] : rows[i + 1]].tobytes()
                    words = raw.translate(_TO_SPACE).split()
                    if removed[-1]:
                        words = [words[j] for j in np.flatnonzero(keep)]
                    kept.append(b" ".join(words).decode())
                yield pa.record_batch(
                    [ids.slice(a, b - a), n_words.astype(np.int64), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    loses = F.coalesce(probably_in(spark, F.col("doc_id"), repeats), F.lit(False))
    joined = docs.where(loses).join(repeats, "doc_id", "left").select("doc_id", "text", "runs")
    whole = docs.where(~loses).withColumn("runs", F.lit(None).cast(repeats.schema["runs"].dataType))
    return joined.union(whole).mapInArrow(strip, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


_TO_SPACE = bytes(32 if b in (9, 10, 11, 12, 13) else b for b in range(256))


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier document holds, and the digest of what is left."""
    out = remove_repeats(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
