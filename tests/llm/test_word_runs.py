"""Periodic runs against a plain search over every period."""

import random

import numpy as np

from logwarden.llm.word_runs import collapse_runs, find_runs, surviving_words


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and not any(s == start and n == end - start for s, n, _ in found):
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rnd):
    letters = "abcdefgh"[: rnd.choice([1, 2, 3, 8])]
    words = []
    while len(words) < rnd.choice([5, 40, 300]):
        if rnd.random() < 0.5:
            words += rnd.choices(letters, k=rnd.randint(1, 9))
        else:
            words += rnd.choices(letters, k=rnd.randint(1, 12)) * rnd.randint(1, 7)
    return words


def test_runs_equal_a_plain_search():
    rnd = random.Random(7)
    for _ in range(600):
        words = made_up_words(rnd)
        numbers = np.unique(words, return_inverse=True)[1].astype(np.int64)
        assert [tuple(r) for r in find_runs(numbers).tolist()] == plain_runs(words), words


def test_rare_words_use_up_a_text_without_runs():
    words = np.arange(3000) % 1000  # every word comes three times only
    assert len(surviving_words(words)) == 0
    assert len(surviving_words(np.concatenate([words, np.zeros(6, np.int64)]))) == 6


def test_collapsed_texts(spark):
    rows = [
        (1, "x a b\ta b a\nb a b a y"),
        (2, "no no no no no"),
        (3, "no " * 6),
        (4, None),
        (5, " \t\n"),
        (None, "é é é é é é z"),
        (5, "long " * 200_000),
        (6, "a" * 300_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS runs", "2 AS collapsed")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs.coalesce(1)).collect()]
    assert got == [
        (1, [(1, 9, 2)], "x a b y"),
        (2, [], "no no no no no"),
        (3, [(0, 6, 1)], "no"),
        (4, [], ""),
        (5, [], ""),
        (None, [(0, 6, 1)], "é z"),
        (5, [(0, 200_000, 1)], "long"),
        (6, [], "a" * 300_000),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0
