"""Near-copies: documents linked by the similarity of their word shingles, and their groups.

Each document gets a signature of ``SYMBOLS`` minhashes of 16 bits. A multi-index join finds
every pair of signatures that differ in at most ``allowed_difference`` symbols: the signature is cut
into chunks which may err by 0 or 1 symbols so that, by the pigeonhole principle, one chunk of
such a pair stays within its allowance; each way to err is a key. Pairs that the signatures
admit are then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.components import component_roots
from logwarden.llm.tables import map_texts, probably_in, read_table, stored
from logwarden.llm.words import mix, range_hashes, stretches, word_bounds, word_hashes

SHINGLE = 5
LEAST_PERCENT = 85  # of the union that two linked sets share, unless the caller says otherwise
SYMBOLS = 64
CHUNKS = 16
MISSED = 1e-4  # of the pairs just alike enough, the share whose signatures may differ too much
BLOCK_ROWS = 256  # signatures compared with each other at once
TEXT_BLOCK = 6_000_000  # characters of text, and
TEXT_ROWS = 1_000  # documents whose sets are compared at once

_RANDOM = np.random.Generator(np.random.PCG64(5))
_FACTORS = _RANDOM.integers(0, 2**32, SYMBOLS, np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, SYMBOLS, np.uint32)


def allowed_difference(least_percent: int) -> int:
    """The fewest symbols that signatures must be let differ in, to miss at most ``MISSED`` of the pairs.

    A symbol of two sets that share ``least_percent`` of their union differs with the chance of the rest."""
    unlike, beyond = 1 - least_percent / 100, 1.0
    for most in range(SYMBOLS):
        beyond -= comb(SYMBOLS, most) * unlike**most * (1 - unlike) ** (SYMBOLS - most)
        if beyond <= MISSED:
            return most
    return SYMBOLS


def chunk_keys(symbols: int, chunks: int, most: int) -> list[tuple[int, ...]]:
    """The symbol positions that make up each key.

    The allowances of the chunks, each plus one, add up to ``most`` + 1. So if every chunk erred by
    more than its allowance, the whole would differ in more than ``most`` symbols."""
    keys = []
    for i, chunk in enumerate(np.array_split(np.arange(symbols), chunks)):
        allowed = (most + 1) // chunks + (i < (most + 1) % chunks) - 1
        if allowed >= 0:
            keys += combinations(chunk.tolist(), len(chunk) - allowed)
    return keys


def shingle_sets(data: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row; texts of fewer words are one shingle."""
    starts, ends, before = word_bounds(data, rows)
    words = word_hashes(data, starts, ends, 1, lower=True)
    n = np.diff(before)
    width = np.minimum(n, SHINGLE)
    count = np.where(n > 0, n - width + 1, 0)
    to = np.cumsum(count)
    at = np.arange(count.sum()) - np.repeat(to - count - before[:-1], count)
    hashes = range_hashes(words, at, at + np.repeat(width, count), 3)
    return [np.unique(x) for x in np.split(hashes, to[:-1])]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit symbols for each non-empty set."""
    sizes = np.array([len(x) for x in sets])
    x = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum(sizes) - sizes
    out = np.empty((len(sets), SYMBOLS), np.uint16)
    for k in range(SYMBOLS):
        least = np.minimum.reduceat((x ^ _SHIFTS[k]) * _FACTORS[k], first)
        out[:, k] = mix(least.astype(np.uint64) + np.uint64(k << 32)) & np.uint64(0xFFFF)
    return out


def _sign(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, and its signature."""

    def work(columns, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for a, b, data, rows in stretches(texts):
            sets = shingle_sets(data, rows)
            sizes = np.array([len(x) for x in sets])
            full = [x for x in sets if len(x)]
            signed = iter(_signatures(full) if full else [])
            signature = [next(signed).tobytes() if n else None for n in sizes]
            k1, k2 = ([int(mix(x + np.uint64(s)).sum(dtype=np.uint64).view(np.int64)) for x in sets] for s in (1, 2))
            yield pa.record_batch(
                [columns["doc_id"].slice(a, b - a), sizes.astype(np.int64), pa.array(k1, pa.int64()), pa.array(k2, pa.int64()), pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "k1", "k2", "signature"],
            )

    return map_texts(docs, ["doc_id"], "text", work, "doc_id bigint, n_shingles bigint, k1 bigint, k2 bigint, signature binary")


def _forest(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component, from a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label[None, :], len(linked)).min(1)
        new = np.minimum(label, least)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _in_blocks(df: DataFrame, blocks: str, by: str, *keys: str) -> DataFrame:
    """Deal the members of a group of ``blocks`` blocks out to all pairs of blocks (``low``, ``high``).

    Any two members meet in some pair, and no pair holds more than two blocks."""
    own = F.pmod(F.xxhash64(by), F.col(blocks)).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1), lambda x: (x != F.col("_own")) | (F.col(blocks) == 1))
    return (
        df.withColumn("_own", own)
        .withColumn("_other", F.explode(others))
        .withColumns({"low": F.least("_own", "_other"), "high": F.greatest("_own", "_other")})
        .drop("_own", "_other", blocks)
    )


def _unlike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of symbols in which each signature of ``a`` differs from each of ``b``."""
    out = np.zeros((len(a), len(b)), np.uint8)
    for k in range(SYMBOLS):
        out += a[:, k, None] != b[None, :, k]
    return out


def _symbols(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _candidate_links(classes: DataFrame, most: int) -> DataFrame:
    """Links that connect all signatures with at most ``most`` differing symbols.

    The signatures that share a key are first compared with one of them, the centre. Those near it are
    connected through it, whatever their number. Only the others are compared with all that share the key,
    so the work and the links grow with the size of a group of near-copies, not with its square."""
    keys = chunk_keys(SYMBOLS, CHUNKS, most)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, signatures = batch.column(0), batch.column(1)
            if not len(ids):
                continue
            matrix = _symbols(signatures).astype(np.uint64)
            for k, places in enumerate(keys):
                key = np.full(len(matrix), k, np.uint64)
                for p in places:
                    key = mix((key << np.uint64(16)) ^ (key >> np.uint64(48)) ^ matrix[:, p])
                yield pa.record_batch([key.view(np.int64), ids], ["key", "id"])

    signed = classes.select("id", "signature")
    keyed = signed.mapInArrow(emit, "key bigint, id bigint")
    shared = keyed.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last"), F.count(F.lit(1)).alias("size"))
    shared = stored(shared.where("centre < last").drop("last"), "shared-keys")
    members = stored(keyed.join(shared.hint("merge"), "key").where("id <> centre"), "key-members")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unlike = (_symbols(batch.column(2)) != _symbols(batch.column(3))).sum(1)
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(unlike <= most)], ["id", "centre", "near"])

    centres = signed.select(F.col("id").alias("centre"), F.col("signature").alias("other"))
    pairs = members.select("id", "centre").distinct().join(signed.hint("merge"), "id").join(centres, "centre")
    pairs = stored(pairs.select("id", "centre", "signature", "other").mapInArrow(measure, "id bigint, centre bigint, near boolean"), "centre-pairs")

    # Of two signatures one is the centre, so only larger groups can have others left.
    members = members.where("size > 2").join(pairs.hint("merge"), ["id", "centre"])
    far = members.where("NOT near")
    counted = stored(far.groupBy("key", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("far_blocks")), "far-keys")
    counted = counted.withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS).cast("int")).drop("size").hint("merge")

    def dealt(rows: DataFrame, blocks: str, own: str, other: str) -> DataFrame:
        """Each row in its own block of one kind, with every block of the other kind."""
        return rows.join(counted, "key").select(
            "key", "id", "near", F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1)).alias(other))

    everyone = dealt(members, "blocks", "block", "far_block").unionByName(dealt(far, "far_blocks", "far_block", "block"))
    groups = (
        everyone.distinct().join(signed.hint("merge"), "id").repartition("key", "far_block", "block")
        .groupBy("key", "far_block", "block").agg(F.sort_array(F.collect_list(F.struct((~F.col("near")).alias("far"), "id", "signature"))).alias("members"))
        .select("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(0)
            flat = lists.flatten()
            far, ids, matrix = flat.field(0).to_numpy(zero_copy_only=False), flat.field(1).to_numpy(), _symbols(flat.field(2))
            a, b = [], []
            end = 0
            for n in lists.value_lengths().to_pylist():
                rows, end = slice(end, end + n), end + n
                # Those near the centre come first and are connected already.
                n_near = n - int(far[rows].sum())
                linked = np.ones((n, n), bool)
                linked[n_near:] = _unlike(matrix[rows][n_near:], matrix[rows]) <= most
                linked[:n_near, n_near:] = linked[n_near:, :n_near].T
                a.append(ids[rows][n_near:])
                b.append(ids[rows][_forest(linked)[n_near:]])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.record_batch([a[a != b], b[a != b]], ["a", "b"])

    near = pairs.where("near").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    return near.union(groups.mapInArrow(compare, "a bigint, b bigint"))


def _confirm(docs: DataFrame, near: DataFrame, least_percent: int) -> DataFrame:
    """Links between the documents of each candidate group whose full sets share ``least_percent`` of their union.

    ``near`` has id and root. A spanning forest of the true links leaves each task."""
    # Most documents have no near-copy; their texts are not shuffled.
    texts = docs.where(probably_in(docs.sparkSession, F.col("doc_id"), near)).select(F.col("doc_id").alias("id"), "text")
    members = stored(texts.join(near.hint("merge"), "id"), "near-texts")
    sizes = members.groupBy("root").agg(
        F.greatest(F.ceil(F.sum(F.char_length("text")) / TEXT_BLOCK), F.ceil(F.count(F.lit(1)) / TEXT_ROWS)).alias("blocks")
    )
    dealt = _in_blocks(members.join(sizes, "root"), "blocks", "id")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group["id"].to_numpy()
        sets = [s for _, _, data, rows in stretches(group["text"].chunk(0)) for s in shingle_sets(data, rows)]
        size = np.array([len(s) for s in sets])
        shared = np.zeros((len(sets), len(sets)), np.float32)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), size)
        often = count[column] > 1
        row, column = row[often], (np.cumsum(count > 1) - 1)[column[often]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        width = 2048
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [start, start + width])
            part = np.zeros((len(sets), width), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            shared += part @ part.T
        union = size[:, None] + size[None, :] - shared
        root = _forest(100 * shared.astype(np.float64) >= least_percent * union)
        linked = ids != ids[root]
        return pa.table({"a": ids[linked], "b": ids[root][linked]})

    # Without this, the join before would leave all blocks of a group in one task.
    dealt = dealt.select("root", "low", "high", "id", "text").repartition("root", "low", "high")
    return dealt.groupBy("root", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def group_near_copies(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents connected by links between like shingle sets; the smallest doc_id of a group stays.

    Sets are alike when they share at least ``least_percent`` of their union.
    Words are runs of anything but ASCII white space, A-Z in lower case. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows with a null doc_id are left out;
    rows repeated with their doc_id share its verdict.

    Returns doc_id, n_shingles, component_id, kept."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = stored(_sign(docs), "signatures")
    classes = stored(
        signed.where("n_shingles > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")),
        "shingle-sets",
    )
    near = component_roots(_candidate_links(classes, allowed_difference(least_percent)))
    near = stored(near.select(F.col("node").alias("id"), "root").union(near.select("root", "root").distinct()), "near-groups")
    roots = component_roots(_confirm(docs, near, least_percent))
    classes = stored(
        classes.join(roots, F.col("id") == F.col("node"), "left").select("k1", "k2", F.coalesce("root", "id").alias("component_id")),
        "components",
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(classes.hint("merge"), ["k1", "k2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near-copies of others, and which one of each group stays."""
    return group_near_copies(read_table(spark, tables_dir, "documents"))
