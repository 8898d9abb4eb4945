"""The Merkle manifest against plain hashing with hashlib."""

import hashlib

import pytest
from pyspark.sql import functions as F

from logwarden.llm.merkle_manifest import audit, row_digest



def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests):
    """The root and, for each leaf, its siblings from the lowest level up."""
    proofs = [""] * len(digests)
    member = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        up, up_member = [], []
        for a in range(0, len(digests), 16):
            group = digests[a : a + 16]
            for k in range(len(group)):
                for i in member[a + k]:
                    proofs[i] += "".join(group[:k] + group[k + 1 :])
            up.append(sha("".join(group)))
            up_member.append([i for m in member[a : a + 16] for i in m])
        digests, member = up, up_member
    return digests[0], proofs


def plain_audit(rows):
    """rows: (doc_id, source, recorded, found). Folding is done by building the whole tree anew."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in sources}
    tops = {s: plain_root([r[2] for r in t]) for s, t in trees.items()}
    root, upper = plain_root([tops[s][0] for s in sources])
    out = []
    for k, s in enumerate(sources):
        for i, r in enumerate(trees[s]):
            folded = None
            if r[3] is not None:
                top, _ = plain_root([x[3] if j == i else x[2] for j, x in enumerate(trees[s])])
                folded, _ = plain_root([top if x == s else tops[x][0] for x in sources])
            out.append((r[0], r[2], tops[s][0], root, tops[s][1][i] + upper[k], folded, folded == root))
    return out


def key(row):
    return tuple(str(x) for x in row)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {"a": 300, None: 16, "": 1, "é": 33, "b": 2}, {f"s{i}": 1 for i in range(20)}])
def test_audit_equals_plain_hashing(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            found = None if i % 11 == 0 else sha(f"x{i}" if i % 5 == 0 else f"{i}")
            rows.append((i * 7 % 1009, source, sha(f"{i}"), found))
    rows += [rows[0], (None, rows[0][1], sha("no id"), sha("no id"))]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, recorded string, found string")
    got = audit(table.withColumn("digest", F.lit(1)).repartition(5))
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(plain_audit(rows), key=key)


def test_no_rows(spark):
    table = spark.createDataFrame([], "doc_id bigint, source string, recorded string, found string")
    assert audit(table).count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é:", "")], "a bigint, b string, c string, d string")
    assert row.select(row_digest(*[F.col(c) for c in "abcd"])).first()[0] == sha("2:12-3:é:0:")
