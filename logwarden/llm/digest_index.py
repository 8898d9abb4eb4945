"""Exact de-duplication against a stored index of text digests.

The index is a table bucketed and sorted by digest, one row for each text ever kept. New
documents are reduced to one row per digest, anti-joined with the index bucket by bucket
(a sort-merge join that never moves the index), and what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import read_table, scratch_path, stored

BUCKETS = 64


class DigestIndex:
    """The index at ``path``, made there when absent.

    ``buckets`` holds for the life of an index: choose it so that a bucket fits a task
    (64 suits up to some billions of texts; a 100 TB corpus wants thousands)."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, new: DataFrame) -> None:
        """Add (digest, keep_id) rows, one file a bucket, leaving out digests the index has.

        Running it again after a failure adds nothing twice."""
        known = self.rows().select("digest").hint("merge")
        fresh = new.select("digest", "keep_id").join(known, "digest", "left_anti")
        # Dealt by bucket, not by digest: each bucket is one file, also when Spark uses another number of tasks.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        fresh.repartition(self.buckets, bucket).write.insertInto(self.table)


def text_digest(text: str):
    """SHA-256 of the text without its ASCII white space; null counts as empty."""
    bare = F.translate(F.coalesce(F.col(text), F.lit("")), " \t\n\x0b\x0c\r", "")
    return F.unhex(F.sha2(bare.cast("binary"), 256))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every document which one of its equals stays; the index learns the new texts.

    Texts are equal when they agree but for ASCII white space. A text that the index has keeps
    the document stored there; of a new text, the document with the most characters, then the
    smallest doc_id stays (a null doc_id counts as the smallest). Null texts are empty texts and
    equal each other. Rows repeated with their doc_id count as one document and share its verdict.

    Returns doc_id, keep_id, group_size (rows of ``docs`` with the text), kept, text_sha256."""
    digests = stored(
        docs.select(
            F.col("doc_id"),
            text_digest("text").alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        ),
        "digests",
    )
    groups = stored(
        digests.groupBy("digest").agg(
            F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id"))["doc_id"].alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "digest-groups",
    )
    index.append(groups)
    decided = stored(
        groups.drop("keep_id").join(index.rows().hint("merge"), "digest"), "digest-verdicts"
    )
    # Both sides are dealt out anew here, so Spark can split a text that many documents share.
    return digests.join(decided.hint("merge"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays, over a new index."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return deduplicate(read_table(spark, tables_dir, "documents"), index)
