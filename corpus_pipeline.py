"""From raw documents to tokens: filter, de-duplicate, mix and encode a corpus.

Each stage is a function of (spark, docs, tables_dir). Its result is written as Parquet and read
again as the next stage's documents, so a run that loses executors goes on from files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import balanced_mix, byte_pairs, digest_index, near_copies, quality_model
from logwarden.llm.tables import read_table, scratch_path, stored

NEAR_PERCENT = 80  # of their word shingles that two documents share, from which one of them is dropped


ROW = "_row"  # a key of each row, for a doc_id may be null or come twice


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with the key ``ROW``, which holds once they are written."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _one_of_each(docs: DataFrame, verdicts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drop the rows that ``verdicts`` does not keep; it takes and returns their keys as doc_id."""
    docs = docs if ROW in docs.columns else stored(_numbered(docs), "numbered")
    dropped = verdicts(docs.select(F.col(ROW).alias("doc_id"), "text")).where("NOT kept").select(F.col("doc_id").alias(ROW))
    return docs.join(stored(dropped, "dropped"), ROW, "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, rejects.

    Without a label to learn from, nothing is known of the quality and all documents stay."""
    _, model = quality_model.trained_scores(docs, read_table(spark, tables_dir, "labels"))
    if not model.examples:
        return _numbered(docs)
    return _numbered(docs.where(quality_model.quality_of(F.col("text"), model) >= quality_model.ACCEPT))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text."""
    index = digest_index.DigestIndex(spark, scratch_path(spark, "digest-index"))
    return _one_of_each(docs, lambda rows: digest_index.deduplicate(rows, index))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies."""
    return _one_of_each(docs, lambda rows: near_copies.group_near_copies(rows, NEAR_PERCENT))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source has its share of the words.

    A document taken twice becomes two rows. Documents without a doc_id are taken once."""
    copies = balanced_mix.mix_sources(docs.where("doc_id IS NOT NULL")).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = F.coalesce(F.col("_copies"), F.lit(1)).cast("int")
    mixed = docs.join(stored(copies.where("_copies <> 1"), "copies"), "doc_id", "left")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), taken))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the corpus: doc_id, n_tokens and the token ids of every text."""
    encoded = byte_pairs.encode(docs, byte_pairs.read_ranks(byte_pairs.vocabulary_path()))
    ids = F.when(F.col("n_tokens") > 0, F.split("ids", " ").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    return encoded.select("doc_id", "n_tokens", ids.alias("token_ids"))


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
