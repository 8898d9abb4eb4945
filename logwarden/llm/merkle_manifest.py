"""A Merkle manifest of a table: one hash tree over the rows of each source, and one over the sources.

A parent is the hash of up to ``FANOUT`` children. It keeps, beside its digest, the state its hash was
in before each child. To check one row, folding resumes that state with the digest the row has now
and takes in only the siblings to its right, level by level up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.llm import midstates
from logwarden.llm.tables import stored

FANOUT = 16
NODE = "tree string, at bigint, n bigint, digest string, children array<string>, states binary"


def row_digest(*fields: Column) -> Column:
    """The leaf of a row: SHA-256 of its fields, each as its length in bytes, a colon and its text; '-' for null."""
    texts = [f.cast("string") for f in fields]
    marked = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of every tree from 0 (``at``) in the given order, and count them (``n``).

    Rows are sorted over all tasks; a tree that spans several of them goes on counting where the task before ended."""
    in_order = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    in_order = stored(in_order.withColumn("_row", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("_row", 33).alias("_part")
    pieces = in_order.groupBy("tree", part).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows")
    pieces = pieces.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("n"))
    return (
        in_order.withColumn("_part", part)
        .join(pieces, ["tree", "_part"])
        .withColumn("at", F.col("_row") + F.col("_shift"))
        .drop("_part", "_row", "_shift")
    )


def _blocks(digests: pa.Array) -> np.ndarray:
    """The digests of a column in a row, one block each."""
    return np.frombuffer("".join(digests.to_pylist()).encode(), np.uint8).reshape(-1, midstates.BLOCK)


def _hash_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the digest of each parent and the states before each of its children."""
    for batch in batches:
        children = batch.column("children")
        size = children.value_lengths().to_numpy()
        first = np.cumsum(size) - size
        blocks = _blocks(children.flatten())
        state = np.repeat(midstates.START[None, :], len(size), 0)
        kept = np.empty((len(blocks), 8), np.uint32)
        for k in range(size.max(initial=0)):
            more = np.flatnonzero(size > k)
            kept[first[more] + k] = state[more]
            state[more] = midstates.absorb(state[more], blocks[first[more] + k])
        digests = midstates.finish(state, size)
        states = [kept[a : a + n].tobytes() for a, n in zip(first, size, strict=True)]
        yield pa.record_batch(
            [batch.column("tree"), batch.column("at"), batch.column("n"), pa.array([d.tobytes().decode() for d in digests], pa.string()), children, pa.array(states, pa.binary())],
            ["tree", "at", "n", "digest", "children", "states"],
        )


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels of parents above numbered leaves, lowest first; a tree of one leaf has none."""
    levels, nodes = [], leaves
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        children = F.transform(F.sort_array(F.collect_list(F.struct("at", "digest"))), lambda c: c["digest"])
        up = F.floor(F.col("at") / FANOUT)
        groups = nodes.where("n > 1").groupBy("tree", up.alias("up")).agg(
            F.ceil(F.first("n") / FANOUT).alias("n"), children.alias("children"))
        nodes = stored(groups.select("tree", F.col("up").alias("at"), "n", "children").mapInArrow(_hash_children, NODE), "manifest-level")
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """tree and the digest of its top."""
    tops = leaves.select("tree", "digest", "n")
    for level in levels:
        tops = tops.union(level.select("tree", "digest", "n"))
    return tops.where("n = 1").drop("n")


def _with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves with the way from each to the root: ``siblings`` (their digests) and ``steps`` for folding.

    ``above`` has the way on from the top of each tree, and other columns that its leaves get."""
    slot = F.pmod("at", F.lit(FANOUT)).cast("int")
    left = F.array_join(F.slice("_children", F.lit(1), slot), "")
    right = F.array_join(F.slice("_children", slot + 2, F.lit(FANOUT)), "")
    step = F.struct(F.substring(F.col("_states"), slot * 32 + 1, F.lit(32)).alias("state"), slot.alias("slot"), right.alias("right"))
    ways = [c for c in above.columns if c != "tree"]
    parents = None
    for rows in [*reversed(levels), leaves]:
        found = rows.where("n = 1").join(above, "tree")
        if parents is not None:
            up = parents.select("tree", F.col("at").alias("_up"), F.col("children").alias("_children"), F.col("states").alias("_states"), *ways)
            below = rows.where("n > 1").withColumn("_up", F.floor(F.col("at") / FANOUT)).join(up, ["tree", "_up"])
            below = below.withColumns({"siblings": F.concat(left, right, "siblings"), "steps": F.concat(F.array(step), "steps")})
            found = found.unionByName(below.select(found.columns))
        parents = found
    return parents


@F.arrow_udf(T.StringType())
def fold(digest: pa.Array, steps: pa.Array) -> pa.Array:
    """The root that each leaf ``digest`` leads to by its ``steps``."""
    count = steps.value_lengths().to_numpy()
    first = np.cumsum(count) - count
    flat = steps.flatten()
    states = np.frombuffer(b"".join(flat.field("state").to_pylist()), np.uint32).reshape(-1, 8)
    slots = flat.field("slot").to_numpy()
    right = _blocks(flat.field("right"))
    n_right = pc.binary_length(flat.field("right")).to_numpy() // midstates.BLOCK
    first_right = np.cumsum(n_right) - n_right
    now = _blocks(digest).copy()
    for level in range(count.max(initial=0)):
        rows = np.flatnonzero(count > level)
        at = first[rows] + level
        state = midstates.absorb(states[at], now[rows])
        for k in range(n_right[at].max()):
            more = np.flatnonzero(n_right[at] > k)
            state[more] = midstates.absorb(state[more], right[first_right[at[more]] + k])
        now[rows] = midstates.finish(state, slots[at] + 1 + n_right[at])
    return pa.array([d.tobytes().decode() for d in now], pa.string())


def audit(rows: DataFrame) -> DataFrame:
    """Check rows against the manifest of what was recorded of them.

    ``rows`` has doc_id, source, recorded (the ``row_digest`` to build the manifest from) and found (the one
    that the row has now; null when it is gone). The leaves of a source stand in the order of doc_id, then
    digest, so equal rows are leaves of their own. A null source is a source, the first one.

    Returns doc_id, leaf, subroot (top of its source's tree), root, siblings (all digests that prove the leaf,
    from its level up and from left to right), folded_root (the root that the found digest leads to)
    and verified (whether that is the root)."""
    tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), "doc_id", F.col("recorded").alias("digest"), "found"), "leaves")
    leaves = stored(_numbered(leaves, "doc_id", "digest"), "leaves")
    levels = _grow(leaves)

    tops = stored(_tops(leaves, levels), "subroots")
    sources = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    sources = stored(sources, "subroots")
    upper = _grow(sources)
    root = _tops(sources, upper).select(
        "tree", F.col("digest").alias("root"), F.lit("").alias("siblings"),
        F.array().cast("array<struct<state: binary, slot: int, right: string>>").alias("steps"),
    )
    above = _with_paths(sources, upper, root).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings", "steps")
    above = stored(above, "subroot-paths")
    paths = _with_paths(leaves, levels, above)
    folded = F.when(F.col("found").isNotNull(), fold(F.coalesce("found", "digest"), "steps"))
    return paths.withColumn("folded_root", folded).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
