"""Identifiers against Python's regular expressions; all persons, addresses and numbers are made up for the tests."""

import os
import random
import re

from logwarden.llm.personal_data import PATTERNS, find_personal_data
from logwarden.llm.tables import read_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, digits[::-1]))) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m[0])]


def base_spans(row):
    return [tuple(s) for s in row.spans if s.kind in PATTERNS]


def test_well_formed_identifiers_equal_plain_search(spark):
    rnd = random.Random(5)
    parts = ["a", "@", ".", "b.c", "_", "%", "é", "𝒳", " ", "\n", "-", "7", "12", "255", "300", "+", "(", "4111111111111111", "000.1.2.3", "+49 30 1234567"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(1500)]
    texts += [None, "", "a" * 2_000, "1" * 2_000, "1." * 1_000, "a@b" + ".c" * 2_000, "+" + "1(" * 1_000, "a@b.c " * 2_000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS kind", "2 AS row", "3 AS value")
    got = {r.doc_id: base_spans(r) for r in find_personal_data(docs.repartition(4)).collect()}
    assert got == {i: plain_spans(t) for i, t in rows}
    assert find_personal_data(docs.limit(0)).count() == 0
    long = ["a" * 300_000, "1" * 300_000, "1." * 100_000, "a@b" + ".c" * 100_000, "+" + "1(" * 100_000]  # the plain search takes hours
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id bigint, text string")
    got = {r.doc_id: base_spans(r) for r in find_personal_data(docs).collect()}
    assert [len(got[i]) for i in range(5)] == [0, 0, 25_000, 1, 0] and got[3] == [("email", 0, 200_003)]


def test_documents_equal_plain_search(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    got = {r.doc_id: base_spans(r) for r in find_personal_data(docs).collect()}
    assert got == {r.doc_id: plain_spans(r.text) for r in docs.select("doc_id", "text").collect()}


def test_contexts_of_known_identifiers_give_away_others(spark):
    texts = [f"For tickets call me at +49 30 555 00{i}0 today" for i in range(4)]
    texts += [
        "Please CALL  me\nat 030-5550199, thanks",  # no country code
        "or text me at 030-5550199 or",
        *[f"text me at +49 30 555 01{i}0" for i in range(3)],
        *[f"text me at 030 55502{i}" for i in range(2)],
        *[f"see page {n}" for n in range(10)],  # numbers that no identifier vouches for
        *[f"from page {n}" for n in ("10.0.0.1", "12", "13", "14")],
    ]
    rows = [(None if i == 4 else i % 20, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = find_personal_data(docs)
    assert got.count() == len(rows)
    new = sorted((str(r.doc_id), s.kind, s.start, s.end) for r in got.collect() for s in r.spans if s.kind not in PATTERNS)
    assert new == [
        ("10", "context_phone", 11, 21),
        ("5", "context_phone", 14, 25),
        ("9", "context_phone", 11, 21),
        ("None", "context_phone", 19, 30),
    ]
