"""A text quality score from a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table over its bins, and so have a few pairs of features.
The score is the sum of the entries a text falls on. Boosting fits the tables by turns: each turn
adds a small tree over one feature, or one pair, that corrects what the others leave.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.llm.language_mixture import held_out
from logwarden.llm.tables import read_table, stored
from logwarden.llm.words import stretches, word_bounds, word_hashes

FEATURES = (
    "words", "word_length", "upper", "digits", "symbols", "stops", "commas", "breaks",
    "bare_symbols", "repeated_words", "capitalised", "distinct_words", "long_characters", "symbol_endings",
)
TRAINING_ROWS = 20_000  # labelled texts learnt from, about, drawn by a hash of their id
ACCEPT = 0.7  # least score of a text that counts as good

_UPPER, _DIGIT, _LONG = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = _DIGIT[48:58] = _LONG[128:] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[33:127] = True
_SYMBOL[[*range(48, 58), *range(65, 91), *range(97, 123), *b".,'-"]] = False


def text_features(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty text has only zeros."""
    starts, ends, before = word_bounds(data, rows)

    def total(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

    hashes = word_hashes(data, starts, ends, 1, lower=True)
    size, n = np.maximum(np.diff(rows), 1), np.maximum(np.diff(before), 1)
    symbol, length = _SYMBOL[data], ends - starts
    in_word = np.concatenate([[0], np.cumsum(symbol)])
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[before[:-1][before[:-1] < len(again)]] = False
    distinct = np.array([len(np.unique(x)) for x in np.split(hashes, before[1:-1])])
    return np.column_stack([
        np.log1p(np.diff(before)),
        total(length, before) / n,
        total(_UPPER[data], rows) / size,
        total(_DIGIT[data], rows) / size,
        total(symbol, rows) / size,
        total(data == 46, rows) / n,
        total(data == 44, rows) / n,
        total(data == 10, rows) / n,
        total(in_word[ends] - in_word[starts] == length, before) / n,
        total(again, before) / n,
        total(_UPPER[data[starts]], before) / n,
        distinct / n,
        total(_LONG[data], rows) / size,
        total(symbol[ends - 1], before) / n,
    ]).astype(np.float32)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def features(texts: pa.Array) -> pa.Array:
    """The features of each text; null counts as empty."""
    parts = [text_features(data, rows) for _, _, data, rows in stretches(texts)]
    values = np.concatenate(parts).ravel() if parts else np.zeros(0, np.float32)
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(FEATURES), dtype=np.int32), values)


@dataclass
class AdditiveModel:
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)  # of each feature's bins
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)
    examples: int = 0  # learnt from

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for b, table in zip(bins, self.tables, strict=True):
            total += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins, from sums of gradients and curvatures."""
    a, b = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(a):
        return 0.0, 0
    gain = a**2 / (b + 1) + (g.sum() - a) ** 2 / (h.sum() - b + 1) - g.sum() ** 2 / (h.sum() + 1)
    gain[(b < 1) | (h.sum() - b < 1)] = 0
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree of up to four leaves over one feature's bins."""
    out = np.zeros(len(g))
    leaves = [(0, len(g))]
    for _ in range(3):
        gain, at, leaf = max((*_best_cut(g[a:b], h[a:b]), (a, b)) for a, b in leaves)
        if gain <= 0:
            break
        leaves.remove(leaf)
        leaves += [(leaf[0], leaf[0] + at), (leaf[0] + at, leaf[1])]
    for a, b in leaves:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut along the first feature, then one on each side along the second; also its gain."""
    best, out = 0.0, np.zeros(g.shape)
    for cut in range(1, len(g)):
        sides, gain = [], 0.0
        for side in (slice(0, cut), slice(cut, None)):
            gs, hs = g[side].sum(0), h[side].sum(0)
            more, at = _best_cut(gs, hs)
            gain += more
            sides.append((side, at, gs, hs))
        if gain > best:
            best, out = gain, np.zeros(g.shape)
            for side, at, gs, hs in sides:
                for part in (slice(0, at), slice(at, None)):
                    out[side, part] = gs[part].sum() / (hs[part].sum() + 1)
    return best, out


def fit(x: np.ndarray, y: np.ndarray, n_bins: int = 32, turns: int = 250, n_pairs: int = 5, rate: float = 0.1) -> AdditiveModel:
    """Fit to features ``x`` and labels ``y`` (0 or 1)."""
    if not len(y):
        return AdditiveModel(0.0, [np.zeros(0)] * x.shape[1], [np.zeros(1)] * x.shape[1])
    share = np.clip(y.mean(), 0.01, 0.99)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) for c in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], examples=len(y))
    bins = model.bins(x)
    total = np.full(len(y), model.base)

    def sums(place: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return tuple(np.bincount(place, w, size).reshape(shape) for w in (y - p, p * (1 - p)))

    for _ in range(turns):
        for b, table in zip(bins, model.tables, strict=True):
            step = rate * _tree(*sums(b, table.shape))
            table += step
            total += step[b]
    found = []
    for i, j in combinations(range(len(bins)), 2):
        shape = (len(model.tables[i]), len(model.tables[j]))
        found.append((_pair_tree(*sums(bins[i] * shape[1] + bins[j], shape))[0], i, j))
    model.pairs = [(i, j) for gain, i, j in sorted(found, reverse=True)[:n_pairs] if gain > 0]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(turns // 5):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            step = rate * _pair_tree(*sums(bins[i] * table.shape[1] + bins[j], table.shape))[1]
            table += step
            total += step[bins[i], bins[j]]
    return model


def train(featured: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn ``labels.quality`` from (doc_id, features); about ``limit`` labelled rows reach the driver."""
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality IN (0, 1)")
    share = limit / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = featured.join(labels, "doc_id").orderBy("doc_id").select("features", "quality").toPandas()
    x = np.array(rows["features"].tolist(), np.float32).reshape(-1, len(FEATURES))
    return fit(x, rows["quality"].to_numpy(float))


def scorer(model: AdditiveModel):
    """A column function from ``features`` to a score between 0 and 1."""

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(model.score(x.flatten().to_numpy().reshape(-1, len(FEATURES))))

    return score


def trained_scores(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, AdditiveModel]:
    """Features of every document, and a model that learnt from the labelled ones not held out."""
    featured = stored(docs.select("doc_id", features(F.col("text").cast("string")).alias("features")), "text-features")
    return featured, train(featured.where(~held_out()), labels)


def quality_of(text: Column, model: AdditiveModel) -> Column:
    return scorer(model)(features(text.cast("string")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's text for quality; null and empty texts are scored as texts without words."""
    featured, model = trained_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    scored = featured.select("doc_id", held_out().alias("held_out"), scorer(model)("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
