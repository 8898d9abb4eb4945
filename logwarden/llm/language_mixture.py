"""Language identification for texts that may mix languages.

Byte trigrams of labelled texts give each language a likelihood for every word. A document is
a mixture: expectation-maximisation finds the share of each language that explains its words
best. Languages leave the set, the smallest share first, as long as the likelihood falls by less
than the penalty for carrying one more language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import map_texts, read_table
from logwarden.llm.words import stretches

GRAMS = 1 << 16  # trigram classes
TRAINING_DOCS = 20_000  # labelled texts learnt from, about, drawn by a hash of their id
FIRST_STEPS, MORE_STEPS = 8, 4  # of expectation-maximisation, before and after a language leaves

# Letters keep their lower-case byte and every byte of longer characters counts as a letter; the rest separates words.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _word_grams(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram classes of all words, the first trigram of each word, and the words before each row."""
    text = np.insert(_FOLD[data], rows, 32)
    rows = rows + np.arange(len(rows))
    inside = text != 32
    # A word's trigrams start at the space before it and end with the space behind it.
    at = np.flatnonzero(inside[1:])
    a, b, c = (text[at + i].astype(np.uint32) for i in (0, 1, np.minimum(2, len(text) - 1 - at)))
    grams = ((a << 16 | b << 8 | c) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    first = np.flatnonzero(~inside[at])
    return grams, first, np.searchsorted(at[first], rows)


@dataclass
class LanguageModel:
    languages: list[str]
    log_chance: np.ndarray  # language x trigram class

    def shares(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Share of each language in each row; all 0 for rows without letters."""
        grams, first, before = _word_grams(data, rows)
        shares = np.zeros((len(rows) - 1, len(self.languages)))
        some = np.flatnonzero(np.diff(before))
        if not len(some) or not self.languages:
            return shares
        fit = np.stack([np.add.reduceat(t[grams], first) for t in self.log_chance])
        fit -= fit.max(0)
        # Log-likelihoods under -30 would vanish beside the best language.
        fit = np.exp(np.maximum(fit, -30)).astype(np.float32)
        shares[some] = _choose(fit, before[some], np.diff(before)[some])
        return shares


def _fit(chance: np.ndarray, share: np.ndarray, first: np.ndarray, n: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of the shares (language x row); also the log-likelihood."""
    for _ in range(steps):
        part = chance * np.repeat(share, n, axis=1)
        total = part.sum(0)
        part /= total
        share = np.add.reduceat(part, first, axis=1) / n
    total = (chance * np.repeat(share, n, axis=1)).sum(0)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-30)), first)


def _choose(chance: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    share = np.full((len(chance), len(n)), 1 / len(chance), np.float32)
    share, likely = _fit(chance, share, first, n, FIRST_STEPS)
    every = np.arange(len(n))
    todo = every
    while len(todo) and len(chance) > 1:
        less = share[:, todo].copy()
        used = less > 0
        less[np.where(used, less, 2).argmin(0), np.arange(len(todo))] = 0
        can = (used.sum(0) > 1) & (less.sum(0) > 0)
        todo, less = todo[can], less[:, can]
        if not len(todo):
            break
        size = n[todo]
        at = np.repeat(first[todo] - np.cumsum(size) + size, size) + np.arange(size.sum())
        less, now = _fit(chance[:, at], (less / less.sum(0)).astype(np.float32), np.cumsum(size) - size, size, MORE_STEPS)
        # One share less to estimate is worth half the logarithm of the number of words.
        better = now >= likely[todo] - 0.5 * np.log(size) - 1e-3
        todo = todo[better]
        share[:, todo], likely[todo] = less[:, better], now[better]
    return share.T


def train(docs: DataFrame, limit: int = TRAINING_DOCS) -> LanguageModel:
    """Learn trigram chances from texts with a ``lang``; about ``limit`` of them, all if there are fewer.

    Every language has an equal part of the limit, so a rare one is learnt from a large table as from a small one.
    The driver receives one row per language and trigram class that occurs."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy(F.col("lang").cast("string").alias("lang")).count().collect()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    for r in sizes:
        if r["count"] * len(sizes) > limit:
            labelled = labelled.where((F.col("lang").cast("string") != r.lang) | (draw < limit / len(sizes) / r["count"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for a, _, data, rows in stretches(batch.column(1)):
                grams, first, before = _word_grams(data, rows)
                to = np.append(first, len(grams))[before]
                for i, part in enumerate(np.split(grams, to[1:-1])):
                    table = tables.setdefault(languages[a + i], np.zeros(GRAMS, np.int64))
                    table += np.bincount(part, minlength=GRAMS)
        for language, table in tables.items():
            gram = np.flatnonzero(table)
            yield pa.record_batch([pa.array([language] * len(gram)), gram, table[gram]], ["lang", "gram", "n"])

    counts = labelled.select(F.col("lang").cast("string"), "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), GRAMS), 0.1)
    table[[languages.index(x) for x in rows["lang"]], rows["gram"].to_numpy(int)] += rows["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language with the largest share in each text, and that share.

    A null text, or one without a letter, is ``und`` with score 0; so is every text if the model
    knows no language. Of equal shares the language first by name wins.

    Returns doc_id, lang_pred, score and languages (all that the text is a mixture of)."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_chance))

    def work(columns, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        names = np.array([*model.languages, "und"], object)
        for a, b, data, rows in stretches(texts):
            shares = model.shares(data, rows)
            letters = columns["letters"].slice(a, b - a).to_numpy(zero_copy_only=False)
            shares[~letters] = 0
            score = shares.max(1) if len(model.languages) else np.zeros(b - a)
            best = np.where(score > 0, shares.argmax(1) if len(model.languages) else 0, len(model.languages))
            mixed = [[names[j] for j in np.flatnonzero(s)] for s in shares]
            yield pa.record_batch(
                [columns["doc_id"].slice(a, b - a), pa.array(names[best], pa.string()), np.minimum(score, 1), pa.array(mixed, pa.list_(pa.string()))],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    docs = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return map_texts(docs, ["doc_id", "letters"], "text", work, "doc_id bigint, lang_pred string, score double, languages array<string>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model that learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
