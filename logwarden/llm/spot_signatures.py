"""Document fingerprints from spot signatures, in DataFrame functions only.

A signature is a common word (the anchor) with the chain of content words that follows it. Menus
and other boilerplate hold few common words, so the signatures speak for a text's sentences. Signs
that stand alone and the starts of lines are anchors too, so that texts without sentences have some.
A fingerprint is the set of a text's signature hashes, in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import read_table, stored

CHAIN = 3  # content words in a signature, at most
NEIGHBOURHOOD = 1000  # documents next to each other by id that are handled together

# Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he in is it not of on or that the this to was were will with "
    "aber als am auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie sind und von wird zu "
    "au aux avec ce dans de du elle est et il la le les mais ne nous ou par pas pour que qui se sur un une "
    "con como del el en era lo los las más no para pero por su sus si una y"
).split()

_ANCHOR = r"(?:(?:" + "|".join(dict.fromkeys(ANCHORS)) + r")[^\p{L}\p{N}\x20\x09-\x0D]*|[^\p{L}\p{N}\x20\x09-\x0D]+)"
_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"
_EDGE = rf"(?!{_WORD})"
_CONTENT = rf"(?!{_ANCHOR}{_EDGE}){_WORD}+"
SIGNATURE = rf"(?:(?m:^)|(?<!{_WORD}){_ANCHOR}{_EDGE}{_SPACE}+){_CONTENT}(?:{_SPACE}+{_CONTENT}){{0,{CHAIN - 1}}}"
PLAIN_CHAIN = rf"{_WORD}+(?:{_SPACE}+{_WORD}+){{0,{CHAIN - 1}}}"


def signatures(text: Column) -> Column:
    """The sorted distinct 32-bit signature hashes of a text.

    A text in which no anchor has a chain gives successive chains of any words; one without words gives none."""
    lower = F.lower(text)
    found = F.regexp_extract_all(lower, F.lit(SIGNATURE), F.lit(0))
    plain = F.regexp_extract_all(lower, F.lit(PLAIN_CHAIN), F.lit(0))
    chains = F.transform(F.array(found), lambda x: F.when(F.size(x) > 0, x).otherwise(plain))[0]
    return F.array_sort(F.array_distinct(F.transform(chains, lambda x: F.hash(x))))


def as_text(hashes: Column) -> Column:
    """A fingerprint as eight hexadecimal digits a signature, joined by spaces."""
    return F.array_join(F.transform(hashes, lambda x: F.right(F.hex(x.cast("bigint") + F.lit(1 << 32)), F.lit(8))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two fingerprints, 0 if either is empty.

    The sets are compared only where the ranges of hashes that they span overlap."""
    apart = (F.size(a) == 0) | (F.size(b) == 0)
    apart = apart | (F.get(a, F.lit(0)) > F.get(b, F.size(b) - 1)) | (F.get(b, F.lit(0)) > F.get(a, F.size(a) - 1))
    common = F.transform(F.array(F.size(F.array_intersect(a, b))), lambda n: n / (F.size(a) + F.size(b) - n))[0]
    return F.when(apart, F.lit(0.0)).otherwise(common)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: the ``columns`` of the document that follows in descending order of doc_id.

    The smallest id is followed by the largest. Ids are cut into neighbourhoods of bounded size; the
    first document of each is also sent to the one before it. Only ids of the neighbourhoods' first
    documents are ever ordered as a whole."""
    docs = docs.where("doc_id IS NOT NULL")
    n, low, high = docs.agg(F.count("doc_id"), F.min("doc_id"), F.max("doc_id")).first()
    width = max(1, NEIGHBOURHOOD * ((high or 0) - (low or 0) + 1) // max(n, 1))
    place = F.floor((F.col("doc_id") - F.lit(low or 0)) / width)
    firsts = docs.groupBy(place.alias("place")).agg(F.max("doc_id").alias("first_id"))
    in_order = Window.orderBy("place")
    before = F.coalesce(F.lead("place").over(in_order), F.min("place").over(Window.partitionBy()))
    firsts = stored(firsts.select("first_id", before.alias("place")), "neighbourhoods")
    own = docs.select(place.alias("place"), F.lit(False).alias("guest"), "doc_id", *columns)
    guests = docs.join(firsts, F.col("doc_id") == F.col("first_id")).select("place", F.lit(True).alias("guest"), "doc_id", *columns)
    order = Window.partitionBy("place").orderBy("guest", F.col("doc_id").desc())
    following = F.lead(F.struct(*columns)).over(order).alias("next")
    return own.union(guests).select("doc_id", "guest", *columns, following).where("NOT guest").drop("guest")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the next one, and the text with its second half taken from the next.

    Null counts as an empty text, whose fingerprint is empty. Rows without a doc_id are left out; of
    rows repeated with their doc_id, each is followed by another until the last."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text")).withColumn("marks", signatures(F.col("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left(F.col("next.text"), half))
    return (
        with_next(docs, ["text", "marks"])
        .withColumn("n_chars", F.char_length("text"))
        .select("doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), "marks", F.col("next.marks").alias("next_marks"), edited.alias("edited"))
        .withColumn("edited_marks", signatures(F.col("edited")))
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how much each keeps when half the text is replaced."""
    marked = fingerprint_edits(read_table(spark, tables_dir, "documents"))
    return marked.select(
        "doc_id", "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
