"""Byte-level byte-pair encoding with a public vocabulary, and decoding.

Texts are split into words by the vocabulary's pattern. Words that make up a fair part of the
corpus are encoded once: a fold over Spark's higher-order functions merges, step by step, the
adjacent pieces whose union has the lowest rank in a literal rank table. The rest are encoded
in the tasks that meet them, by the same rule. Each text's ids are then strung together from its
words, and decoded by concatenating the bytes of every id.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import read_table, stored

RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's split pattern, with the white space of all scripts named as Java's expressions do.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
# A word is encoded once for all if at least one word in so many is it. So there are never more of them than this.
COMMON = 1_000_000
SLOTS = 1 << 15  # of the literal rank table
LONGEST_FOLDED = 64  # bytes; longer words are left to the tasks

# Pieces stand between these two marks, and each byte is the character of its number.
OPEN, CLOSE = "Ā", "ā"
_NO_RANK = 1 << 40
TEXTS = 1000  # strung together at once


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}


def _rank_table(ranks: dict[bytes, int]) -> Column:
    """A literal array of small maps; a piece's rank is in the map at its checksum."""
    slots: list[dict[str, int]] = [{} for _ in range(SLOTS)]
    for piece, rank in ranks.items():
        slots[zlib.crc32(piece) % SLOTS][piece.decode("latin-1")] = rank
    return F.from_json(F.lit(json.dumps(slots)), "array<map<string,int>>")


def _with(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def fold_merges(word: Column, ranks: dict[bytes, int]) -> Column:
    """The pieces of a word (binary), each byte written as one character, after all ranked merges."""
    table = _rank_table(ranks)

    def rank(piece: Column) -> Column:
        slot = F.get(table, (F.crc32(F.encode(piece, "ISO-8859-1")) % SLOTS).cast("int"))
        return F.try_element_at(slot, piece)

    def pieces(state: Column) -> Column:
        return F.split(F.substring(state, F.lit(2), F.length(state) - 2), CLOSE + OPEN)

    def mark(*x: Column) -> Column:
        return F.concat(*(y for p in x for y in (F.lit(OPEN), p, F.lit(CLOSE))))

    def step(state: Column, _: Column) -> Column:
        def merge(parts: Column) -> Column:
            pairs = F.transform(
                F.slice(parts, F.lit(1), F.size(parts) - 1),
                lambda a, i: _with(F.get(parts, i + 1), lambda b: F.struct(rank(F.concat(a, b)).alias("r"), i.alias("i"), a.alias("a"), b.alias("b"))),
            )
            best = F.array_min(F.filter(pairs, lambda p: p["r"].isNotNull()))
            return _with(
                best,
                lambda b: F.when(b.isNull(), F.struct(state["text"].alias("text"), F.lit(True).alias("done"))).otherwise(
                    F.struct(
                        F.replace(state["text"], mark(b["a"], b["b"]), mark(F.concat(b["a"], b["b"]))).alias("text"),
                        F.lit(False).alias("done"),
                    )
                ),
            )

        return F.when(state["done"], state).otherwise(_with(pieces(state["text"]), merge))

    text = F.decode(word, "ISO-8859-1")
    start = F.struct(F.regexp_replace(text, "(?s)(.)", f"{OPEN}$1{CLOSE}").alias("text"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda state: pieces(state["text"]))


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: always merge the leftmost adjacent pair of lowest rank."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # piece i is word[i:ends[i]]

    def pair(i: int) -> tuple[int, int, int] | None:
        if ends[i] < n and (rank := ranks.get(word[i : ends[ends[i]]])) is not None:
            return rank, i, ends[ends[i]]
        return None

    queue = [p for i in range(n) if (p := pair(i))]
    heapq.heapify(queue)
    while queue:
        _, i, end = heapq.heappop(queue)
        if ends[i] < 0 or ends[i] == n or ends[ends[i]] != end:
            continue  # one of the two pieces has changed since
        ends[ends[i]], ends[i] = -1, end
        if end < n:
            before[end] = i
        for at in (i, before[i]):
            if at >= 0 and (p := pair(at)):
                heapq.heappush(queue, p)
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i : ends[i]]])
        i = ends[i]
    return out


def rank_pairs(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every two pieces whose union has a rank, as first id x 2**32 + second id, and that rank."""
    pairs = [
        (ranks[piece[:cut]] << 32 | ranks[piece[cut:]], rank)
        for piece, rank in ranks.items()
        for cut in range(1, len(piece))
        if piece[:cut] in ranks and piece[cut:] in ranks
    ]
    keys, unions = np.array(pairs, np.int64).reshape(-1, 2).T
    return keys, unions


def merge_words(words: list[bytes], ranks: dict[bytes, int], pairs: tuple[pd.Index, np.ndarray]) -> list[list[int]]:
    """What ``merge_word`` gives for each word, one merge of all unfinished words at a time."""
    out = [[ranks[w]] if w in ranks else None if len(w) <= LONGEST_FOLDED else merge_word(w, ranks) for w in words]
    todo = [i for i, ids in enumerate(out) if ids is None]
    if not todo:
        return out
    known, unions = pairs
    unions = np.append(unions, _NO_RANK)
    single = np.array([ranks[bytes([b])] for b in range(256)])
    size = np.array([len(words[i]) for i in todo])
    ids = single[np.frombuffer(b"".join(words[i] for i in todo), np.uint8)]
    word = np.repeat(np.arange(len(todo)), size)
    done = []
    while len(ids):
        rank = np.full(len(ids), _NO_RANK)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = unions[known.get_indexer(ids[inner] << 32 | ids[inner + 1])]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        least = np.minimum.reduceat(rank, first)
        length = np.diff(np.append(first, len(ids)))
        ended = np.repeat(least == _NO_RANK, length)
        done.append((word[ended], ids[ended]))
        hits = np.flatnonzero((rank == np.repeat(least, length)) & ~ended)
        hits = hits[np.diff(word[hits], prepend=-1) != 0]  # the leftmost of each word
        ids[hits] = rank[hits]
        stays = ~ended
        stays[hits + 1] = False
        ids, word = ids[stays], word[stays]
    word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    ids, to = ids[order].tolist(), np.cumsum(np.bincount(word, minlength=len(todo))).tolist()
    for i, a, b in zip(todo, [0, *to], to, strict=False):
        out[i] = ids[a:b]
    return out


def common_words(words: DataFrame, ranks: dict[bytes, int]) -> dict[bytes, list[int]]:
    """Ids of the words that make up at least one in ``COMMON`` of the table's ``words`` (arrays)."""
    counts = stored(words.select(F.explode("words").alias("word")).groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.where((F.col("count") > 1) & (F.col("count") * COMMON >= total)).select(F.encode("word", "UTF-8").alias("word"))
    folded = common.where(F.length("word") <= LONGEST_FOLDED).select("word", fold_merges(F.col("word"), ranks).alias("pieces"))
    rows = stored(folded, "common-words").toArrow()
    pieces = rows["pieces"].combine_chunks()
    ids = [ranks[p.encode("latin-1")] for p in pieces.flatten().to_pylist()]
    to = np.cumsum(pieces.value_lengths().to_numpy()).tolist() if len(pieces) else []
    return {w: ids[a:b] for w, a, b in zip(rows["word"].to_pylist(), [0, *to], to, strict=False)}


def _strings(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.large_binary())


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text, as one without special tokens, and decode the ids again.

    Null counts as an empty text, which has no tokens. ``ranks`` must hold every single byte.

    Returns doc_id, n_tokens, ids (decimal, joined by single spaces) and decoded (binary)."""
    words = F.regexp_extract_all(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(PATTERN), F.lit(0))
    split = docs.select("doc_id", words.alias("words"))
    known = docs.sparkSession.sparkContext.broadcast((ranks, rank_pairs(ranks), common_words(split, ranks)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, (keys, unions), common = known.value
        pairs = pd.Index(keys), unions
        bytes_of = _strings([p for p, _ in sorted(ranks.items(), key=lambda x: x[1])])
        digits_of = _strings([b"%d " % r for r in range(len(ranks))])
        for batch in batches:
            if not batch.num_rows:
                continue
            # A bounded number of texts at a time keeps few distinct words in memory.
            for a in range(0, batch.num_rows, TEXTS):
                lists = batch.column(1).slice(a, TEXTS)
                coded = lists.flatten().dictionary_encode()
                met = coded.dictionary.cast(pa.binary()).to_pylist()
                rest = iter(merge_words([w for w in met if w not in common], ranks, pairs))
                ids = [common[w] if w in common else next(rest) for w in met]
                own = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.array([i for x in ids for i in x], np.int32))
                chosen = own.take(coded.indices)
                tokens = chosen.flatten()
                to_word = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                to = np.concatenate([[0], np.cumsum(chosen.value_lengths().to_numpy())])[to_word]
                digits = _joined(digits_of.take(tokens), to)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(a, TEXTS), np.diff(to).astype(np.int64),
                        pc.binary_slice(digits, 0, -1).cast(pa.string()), _joined(bytes_of.take(tokens), to),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return split.mapInArrow(work, "doc_id bigint, n_tokens bigint, ids string, decoded binary")


def _joined(parts: pa.Array, to: np.ndarray) -> pa.Array:
    """The parts between each two places of ``to``, concatenated; they already lie side by side."""
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
    data = parts.buffers()[2] or pa.py_buffer(b"")
    ends = offsets[to] if len(offsets) else np.zeros(len(to), np.int64)
    return pa.BinaryArray.from_buffers(pa.binary(), len(to) - 1, [None, pa.py_buffer(ends.astype(np.int32)), data])


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text decoded from them."""
    out = encode(read_table(spark, tables_dir, "documents"), read_ranks(vocabulary_path()))
    return out.select(
        "doc_id", "n_tokens",
        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
