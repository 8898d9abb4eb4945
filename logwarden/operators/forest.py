"""Isolation forest per source (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Fitting and scoring are distributed and repeatable:

1. Sampling. Tree ``t`` of a source is grown on the min(256, n) rows with the
   lowest hash of (seed, t, row key). Each row keeps only the trees whose
   hash falls under a per-source rate of about four samples' worth, so the
   n x trees pairs are never materialised; the exact lowest-hash sample is
   then cut from those candidates with a window per (source, tree).
2. Fitting. ``groupBy(source, tree).applyInPandas`` grows each tree on its
   sample (at most 256 rows) to depth ceil(log2 psi): a node picks a random
   non-constant feature and a uniform split between its minimum and maximum,
   from a generator seeded by (seed, source, tree). The model is a node table.
3. Scoring. Only distinct feature vectors are scored, in blocks that meet
   their source's trees on the executors, and joined back. The score is
   2^(-mean path / c(psi)).
4. Labelling. Rows scoring strictly above the source's (1 - contamination)
   quantile of row scores are anomalies (ml_prediction -1).

Labels therefore do not depend on how the input is partitioned.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._workers import ship_by_value
from ..session import materialize

ship_by_value(__name__)

EULER_GAMMA = 0.5772156649
FEATURE_COLUMNS = ["z_event_count", "z_hour", "z_weekday"]
ROW_KEY = ["source", "timestamp", "source_ip"]
NODE_SCHEMA = (
    "source string, tree int, psi int, node int, depth int, feature int, split double, "
    "left int, right int, size int"
)
# Feature vectors scored together by one task.
BLOCK_VECTORS = 50_000


def average_path(m):
    """c(m): average unsuccessful-search path length in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def forest_samples(
    rows: DataFrame, n_trees: int = 100, max_samples: int = 256, seed: int = 42,
    features: list[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """(source, tree, psi, features...) for the lowest-hash sample of each tree."""
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    # One row per source.
    r = rows.join(F.broadcast(sizes), "source")
    psi = F.least(F.col("_n"), F.lit(max_samples))
    rate = F.least(F.lit(1.0), F.lit(4.0) * psi / F.col("_n") + F.lit(64.0) / F.col("_n"))
    key = [F.col(c) for c in ROW_KEY]
    # explode + filter stay inside whole-stage codegen; only candidates leave the task.
    cand = (
        r.select("source", psi.cast("int").alias("psi"), rate.alias("_rate"), *features, *ROW_KEY[1:],
                 F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col("tree"), *key))
        .where(F.shiftrightunsigned(F.col("_h"), 11) / F.lit(float(2**53)) < F.col("_rate"))
    )
    w = Window.partitionBy("source", "tree").orderBy("_h", *ROW_KEY[1:])
    picked = cand.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.col("psi"))
    return picked.select("source", "tree", "psi", "_h", *features)


def _tree_seed(seed: int, source: str, tree: int) -> int:
    digest = hashlib.md5(f"{seed}/{source}/{tree}".encode()).digest()
    return int.from_bytes(digest[:4], "little")


def _grow(x: np.ndarray, rng: np.random.RandomState, max_depth: int):
    """Grow one isolation tree; returns node arrays (depth, feature, split, left, right, size)."""
    depth, feature, split, left, right, size = [], [], [], [], [], []

    def new(d, n):
        depth.append(d); feature.append(-1); split.append(0.0)
        left.append(-1); right.append(-1); size.append(n)
        return len(depth) - 1

    stack = [(new(0, len(x)), np.arange(len(x)))]
    while stack:
        node, idx = stack.pop()
        d = depth[node]
        if d >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(usable[rng.randint(usable.size)])
        s = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < s
        feature[node], split[node] = f, s
        li, ri = idx[go_left], idx[~go_left]
        left[node] = new(d + 1, len(li))
        right[node] = new(d + 1, len(ri))
        stack.append((left[node], li))
        stack.append((right[node], ri))
    return depth, feature, split, left, right, size


def _fitter(seed: int, features: list[str]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_h", kind="mergesort")
        source, tree, psi = pdf["source"].iloc[0], int(pdf["tree"].iloc[0]), int(pdf["psi"].iloc[0])
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.RandomState(_tree_seed(seed, source, tree))
        max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        depth, feature, split, left, right, size = _grow(x, rng, max_depth)
        n = len(depth)
        return pd.DataFrame({
            "source": [source] * n, "tree": [tree] * n, "psi": [psi] * n,
            "node": np.arange(n, dtype=np.int32), "depth": depth, "feature": feature,
            "split": split, "left": left, "right": right, "size": size,
        })

    return fit


def fit_forest(
    scaled: DataFrame, n_trees: int = 100, max_samples: int = 256, seed: int = 42,
    features: list[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """The node table of each source's forest."""
    samples = forest_samples(scaled, n_trees, max_samples, seed, features)
    return samples.groupBy("source", "tree").applyInPandas(_fitter(seed, features), NODE_SCHEMA)


def tree_arrays(nodes: pd.DataFrame) -> list[tuple]:
    """The node arrays of each tree of one source."""
    return [
        tuple(t[c].to_numpy() for c in ("feature", "split", "left", "right", "depth", "size"))
        for _, t in nodes.sort_values(["tree", "node"]).groupby("tree")
    ]


def mean_path_length(trees: list, x: np.ndarray) -> np.ndarray:
    """Mean over trees of the depth reached plus c(size) of the leaf, for each row of x."""
    total = np.zeros(len(x))
    for feature, split, left, right, depth, size in trees:
        node = np.zeros(len(x), dtype=np.int64)
        while True:
            f = feature[node]
            idx = np.flatnonzero(f >= 0)
            if idx.size == 0:
                break
            at = node[idx]
            go_left = x[idx, f[idx]] < split[at]
            node[idx] = np.where(go_left, left[at], right[at])
        total += depth[node] + average_path(size[node])
    return total / len(trees)


def anomaly_scores(trees: list, psi: int, x: np.ndarray) -> np.ndarray:
    """2^(-mean path / c(psi)); a one-row sample gives 0.5 for every point."""
    c = float(average_path([psi])[0])
    if c == 0:
        return np.full(len(x), 0.5)
    return np.power(2.0, -mean_path_length(trees, x) / c)


def _scorer(features: list[str]):
    def score(vectors: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        scores = np.full(len(vectors), np.nan)
        if len(nodes):
            scores = anomaly_scores(tree_arrays(nodes), int(nodes["psi"].iloc[0]), vectors[features].to_numpy(dtype=float))
        return vectors[["source", *features]].assign(anomaly_score=scores)

    return score


def score_vectors(vectors: DataFrame, nodes: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """anomaly_score for (source, features...) rows; null for a source without a forest.

    Each source's vectors are cut into blocks of about BLOCK_VECTORS, and every block meets the source's trees
    (about 50,000 nodes) in one task. So neither the number of sources nor a large source has a limit.
    """
    vectors = materialize(vectors.select("source", *features))
    sizes = vectors.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_VECTORS)).alias("_blocks"))
    block = F.pmod(F.xxhash64(*features), F.col("_blocks")).cast("int")
    blocks = sizes.select("source", F.explode(F.sequence(F.lit(0), (F.col("_blocks") - 1).cast("int"))).alias("_block"))
    schema = ", ".join(["source string"] + [f"{c} double" for c in features] + ["anomaly_score double"])
    return (
        vectors.join(sizes, "source").withColumn("_block", block).drop("_blocks").groupBy("source", "_block")
        .cogroup(nodes.join(blocks, "source").groupBy("source", "_block"))
        .applyInPandas(_scorer(features), schema)
    )


def score_rows(scaled: DataFrame, nodes: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Adds anomaly_score, scoring each distinct feature vector once."""
    vectors = scaled.select("source", *features).distinct()
    scored = score_vectors(vectors, nodes, features)
    cond = [scaled["source"] == scored["source"]] + [scaled[c].eqNullSafe(scored[c]) for c in features]
    return scaled.join(scored, cond, "left").select(scaled["*"], scored["anomaly_score"])


def score_cutoffs(scored: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Per source: the (1 - contamination) quantile of row scores and the row count."""
    if not 0 < contamination <= 0.5:
        raise ValueError("contamination must be in (0, 0.5]")
    return scored.groupBy("source").agg(
        F.percentile("anomaly_score", 1.0 - contamination).alias("cutoff"),
        F.count(F.lit(1)).alias("n_fit"),
    )


def label(scored: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """is_anomaly when the score is strictly above the source's cut-off; ml_prediction -1 / 1."""
    # One row per source.
    j = scored.join(F.broadcast(cutoffs), "source", "left")
    flag = F.coalesce((F.col("anomaly_score") > F.col("cutoff")) & (F.col("n_fit") > 1), F.lit(False))
    return j.withColumn("is_anomaly", flag).withColumn(
        "ml_prediction", F.when(F.col("is_anomaly"), -1).otherwise(1).cast("int")
    ).drop("cutoff", "n_fit")


OUTPUT = ["source", "timestamp", "source_ip", "event_count", "hour_of_day", "day_of_week",
          "anomaly_score", "ml_prediction", "is_anomaly"]


def isolation_forest(
    scaled: DataFrame, contamination: float = 0.05, n_trees: int = 100, max_samples: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Fit a forest per source on the standardised rows and label those same rows."""
    scaled = materialize(scaled)
    nodes = materialize(fit_forest(scaled, n_trees, max_samples, seed))
    scored = score_rows(scaled, nodes)
    out = label(scored, score_cutoffs(scored, contamination))
    return out.select(*[c for c in OUTPUT if c in out.columns])
