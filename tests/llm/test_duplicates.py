"""De-duplication against plain Python on small made-up texts, odd rows included."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logwarden.llm import digest_index, near_copies, repeated_passages
from logwarden.llm.components import component_roots
from logwarden.llm.tables import scratch_path, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = {i: i + 32 for i in range(65, 91)}


def made_up_docs():
    rnd = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(400)]
    texts = [" ".join(rnd.choices(vocabulary, k=n)) for n in (120, 300, 60, 90, 4, 1)]
    passage = " ".join(rnd.choices(vocabulary, k=70))
    near = texts[1].split()
    near[150] = "changed"
    texts += [texts[0], texts[0].replace(" ", "\n ", 3), " ".join(near), passage + " x", "y " + passage, texts[4].upper()]
    texts += [None, "", " \t\n", "same " * 200, "same " * 260, "a" * 100_000]
    return [(i * 3, text, "extra") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), "doc_id bigint, text string, digest string").repartition(3)


def test_exact_copies(spark, docs):
    groups = defaultdict(list)
    for i, text, _ in made_up_docs():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g
    }
    index = digest_index.DigestIndex(spark, scratch_path(spark, "index"), buckets=4)
    assert {tuple(r) for r in digest_index.deduplicate(docs, index).collect()} == expected
    known = index.rows().count()
    assert len(index.rows().inputFiles()) <= 4  # one for each bucket
    later = spark.createDataFrame([(900, made_up_docs()[2][1]), (901, "new")], "doc_id bigint, text string")
    assert {(r.doc_id, r.keep_id) for r in digest_index.deduplicate(later, index).collect()} == {(900, 6), (901, 901)}
    assert index.rows().count() == known + 1
    assert digest_index.deduplicate(docs.limit(0), index).count() == 0


def test_repeated_passages(docs):
    words = {i: WORD.findall(text or "") for i, text, _ in made_up_docs()}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    expected = set()
    for i, w in words.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        expected.add((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert {tuple(r) for r in repeated_passages.remove_repeats(docs).collect()} == expected
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_near_copies(docs):
    sets = {}
    for i, text, _ in made_up_docs():
        w = WORD.findall((text or "").translate(A_TO_Z))
        n = min(5, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    expected = {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_copies.group_near_copies(docs).collect()} == expected
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0


def test_corpus_keeps_one_of_two_documents_that_are_four_fifths_alike(spark):
    words = [f"word{i}" for i in range(100)]
    edited = ["new" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles are shared
    other = ["new" if i in (20, 40, 60) else w for i, w in enumerate(words[::-1])]
    rows = [(i, " ".join(w)) for i, w in enumerate((words, edited, other))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}
    assert near_copies.group_near_copies(docs).where("kept").count() == 3
    assert [near_copies.allowed_difference(p) for p in (100, 85, 80)] == [0, 21, 26]


def test_corpus_keeps_one_of_rows_that_share_a_doc_id_or_have_none(spark):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(1, "one text"), (1, "one text"), (1, "another"), (None, "third text"), (None, "third  text"), (None, long), (None, long + " end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.text for r in left.collect()) == sorted(["one text", "another", "third  text", long, long + " end"])
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.text for r in left.collect())[:3] == ["another", "one text", "third text"] and left.count() == 4


def test_every_pair_within_the_allowed_difference_shares_a_key():
    keys = near_copies.chunk_keys(12, 4, 5)
    rnd = random.Random(1)
    for _ in range(2000):
        wrong = set(rnd.sample(range(12), 5))
        assert any(not wrong & set(key) for key in keys)


def test_links_grow_with_the_size_of_a_group(spark):
    rnd = random.Random(9)
    texts = [[f"{name}{i}" for i in range(300)] for name in "ab"]

    def links(n):
        rows = []
        for i in range(n):
            words = list(texts[i % 2])
            words[rnd.randrange(300)] = f"new{i}"
            rows.append((i, " ".join(words)))
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        signed = near_copies._sign(docs).select(F.col("doc_id").alias("id"), "signature")
        pairs = stored(near_copies._candidate_links(signed, 21), "links")
        roots = {r.node: r.root for r in component_roots(pairs).collect()}
        assert roots == {i: i % 2 for i in range(2, n)}
        return pairs.count()

    few, many = links(400), links(1600)
    assert many < 6 * few


def test_signatures_far_from_the_centre_are_linked(spark):
    """A chain: each signature is near the next one only, and all share most keys' symbols with the first."""
    import numpy as np

    base = np.arange(64, dtype=np.uint16)
    rows = []
    for i in range(700):
        signature = base.copy()
        changed = np.arange(i, i + 20) % 40 + 24
        signature[changed] = 1000 + changed + 100 * (np.arange(i, i + 20) // 40)
        rows.append((i, signature.tobytes()))
    signed = spark.createDataFrame(rows, "id bigint, signature binary")
    matrix = np.array([np.frombuffer(s, np.uint16) for _, s in rows])
    root = near_copies._forest((matrix[:, None] != matrix[None]).sum(2) <= 8)
    got = {r.node: r.root for r in component_roots(near_copies._candidate_links(signed, 8)).collect()}
    assert {i: int(r) for i, r in enumerate(root) if r != i} == got
    assert len(got) > 600
