"""Periodic runs: the same few words over and over, found and cut down to one round.

A word of a run that goes round at least ``ROUNDS`` times occurs that often within the run. So words
that are rarer than that in their segment of the text split it, again and again until nothing
splits; most texts are used up by then. What survives is scanned for the lag at which words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logwarden.llm.tables import map_texts

ROUNDS = 4  # times that a run goes round at least
LEAST_WORDS = 6  # of a run
SPLITS = 100  # rounds of splitting; the scan is exact for whatever they leave
BATCH_BYTES = 4_000_000  # of results that leave a task at once


def surviving_words(words: np.ndarray) -> np.ndarray:
    """Positions of the numbered ``words`` that may lie in a run, in order."""
    at = np.arange(len(words))
    for _ in range(SPLITS):
        if len(at) < LEAST_WORDS:
            return at[:0]
        segment = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        _, word, count = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        stays = (count[word] >= ROUNDS) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        if stays.all():
            break
        at = at[stays]
    return at


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of the numbered ``words``, by start and period.

    A run is a longest stretch of consecutive words in which words a period apart are equal; it has at
    least ``LEAST_WORDS`` words and ``ROUNDS`` periods, and its period is the smallest possible.

    A window of ``width`` words inside a run whose period is at most that width comes again after one
    period and no sooner. The windows double in width, so each period is met by the windows of one
    width only, and the work grows with n log n whatever the periods are."""
    at = surviving_words(words)
    window = np.full(len(words) + 1, -1)  # a number for the window that starts at each position
    window[at] = words[at]
    runs, width = [np.zeros((0, 3), np.int64)], 1
    while len(at):
        order = np.argsort(window[at], kind="stable")
        same = np.diff(window[at[order]]) == 0
        lag = np.zeros(len(at), np.int64)
        lag[order[:-1]] = np.where(same, np.diff(at[order]), 0)
        lag[lag > width] = 0
        first = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(lag, prepend=-1) != 0))
        last = np.append(first[1:], len(at)) - 1
        start, period = at[first], lag[first]
        length = at[last] - start + period + width
        # Windows half as wide have already met the shorter periods.
        found = (2 * period > width) & (length >= np.maximum(LEAST_WORDS, ROUNDS * period))
        runs.append(np.stack([start, length, period], 1)[found])
        at = at[at + width < len(words)]
        at = at[window[at + width] >= 0]
        _, number = np.unique(window[at] * (int(window.max()) + 1) + window[at + width], return_inverse=True)
        window[:] = -1
        window[at] = number
        width *= 2
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without_rounds(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that repeat the first round of a run."""
    if not len(runs):
        return b" ".join(words)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with one round of each left.

    Words are runs of anything but ASCII white space and compare exactly. A word goes when some run
    holds it behind the first round. Null, empty and blank texts have no runs and an empty result.
    Every row is judged by itself, so repeated rows and null ids change nothing.

    Returns doc_id, runs (start, length and period in words, by start and period), collapsed."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def judged(text: pa.Scalar) -> tuple[list[dict], bytes]:
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        found = find_runs(numbers)
        return [dict(zip(run.names, r, strict=True)) for r in found.tolist()], _without_rounds(words, found)

    def work(columns, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        first, runs, collapsed, size = 0, [], [], 0
        for i, text in enumerate(texts, 1):
            found, left = judged(text)
            runs.append(found)
            collapsed.append(left)
            size += len(left) + 24 * len(found)
            if size > BATCH_BYTES or i == len(texts):
                ids = columns["doc_id"].slice(first, i - first)
                texts_left = pa.array(collapsed, pa.binary()).cast(pa.string())
                yield pa.record_batch([ids, pa.array(runs, pa.list_(run)), texts_left], ["doc_id", "runs", "collapsed"])
                first, runs, collapsed, size = i, [], [], 0

    return map_texts(docs, ["doc_id"], "text", work, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
