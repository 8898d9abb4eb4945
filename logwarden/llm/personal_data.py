"""Personal data in texts: well-formed identifiers, and others that stand where identifiers stand.

Four patterns find e-mail addresses, IP addresses, card and phone numbers. These seeds show which
words introduce an identifier ("call me at ..."). The words before an identifier and the
identifier form a graph; seeds lend trust to the words that introduce them, trusted words to what
else they introduce, round after round. Identifiers in an unusual form are found this way.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import read_table, stored

# What each kind of identifier looks like. The look-behind and the possessive quantifiers only keep
# long runs of letters or digits from being tried at each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word with a digit or an at sign, with the groups of digits that go on behind single spaces.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[(0-9]\S*+)*+"
KINDS = [*PATTERNS, "candidate"]
# Short patterns that every text with a match of the kind has; most texts fail them and are done with.
HINTS = ["@", r"[0-9]\.[0-9]", r"[0-9][\x20-]?[0-9]", r"\+[0-9]", "[0-9@]"]
MATCHES = "array<struct<kind: int, gap: int, tail: string, value: string>>"

CONTEXT_TAIL = 80  # characters before an identifier that are searched for the words that introduce it
CONTEXT = r"(?:^|\s)((?:[^\s0-9@]+\s+)?[^\s0-9@]+)\s+$"
LEAST_KNOWN = 3  # different known identifiers that words must introduce before they are trusted, and
LEAST_TRUST = 0.6  # the share of all they introduce that must be known
MOST_ROUNDS = 10


def _found(text: Column, kind: int, pattern: str) -> Column:
    """Every match with the length of the text since the match before, and the end of that text."""
    matches = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(
            F.lit(kind).alias("kind"), F.char_length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_TAIL)).alias("tail"), value.alias("value")),
    )
    return F.when(text.rlike(HINTS[kind]), F.filter(matches, lambda m: m["value"].isNotNull())).otherwise(F.array().cast(MATCHES))


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (
        F.when(kind == KINDS.index("ip"), small)
        .when(kind == KINDS.index("card"), F.length(digits).between(16, 19) & F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))"))
        .when(kind == KINDS.index("phone"), F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _located(docs: DataFrame) -> DataFrame:
    """Matches of every kind with their place in characters, and a row without match for each document.

    Overlapping candidates are left out. Columns: row, doc_id, kind, start, end, value, context."""
    matches = F.concat(*[_found(F.col("text"), i, p) for i, p in enumerate([*PATTERNS.values(), CANDIDATE])])
    matches = F.concat(matches, F.array(F.struct(F.lit(len(KINDS)), F.lit(0), F.lit(""), F.lit(""))).cast(MATCHES))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("row", "doc_id", F.posexplode_outer(matches).alias("pos", "m")).select("row", "doc_id", "pos", "m.*")

    same_kind = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.char_length("value")).over(same_kind)
    is_candidate = F.col("kind") == KINDS.index("candidate")
    # A candidate is the word without the punctuation around it.
    left = F.ltrim("value", F.lit("\"'([{<*#&"))
    bare = F.rtrim(left, F.lit("\"')]}>*#&%$.,;:!?"))
    rows = (
        rows.repartition("row").withColumn("end", end).where(_valid(F.col("kind"), F.col("value")))
        .withColumn("end", F.when(is_candidate, F.col("end") - F.char_length(left) + F.char_length(bare)).otherwise(F.col("end")))
        .withColumn("value", F.when(is_candidate, bare).otherwise(F.col("value")))
        .withColumn("start", F.col("end") - F.char_length("value"))
    )
    base = F.col("kind") < KINDS.index("candidate")
    forth = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    back = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    covered = (F.max(F.when(base, F.col("end"))).over(forth) > F.col("start")) | (F.min(F.when(base, F.col("start"))).over(back) < F.col("end"))
    context = F.lower(F.regexp_replace(F.regexp_extract("tail", CONTEXT, 1), r"\s+", " "))
    return (
        rows.withColumn("covered", F.coalesce(covered, F.lit(False))).where(~(is_candidate & F.col("covered")))
        .select("row", "doc_id", "kind", "start", "end", "value", context.alias("context"))
    )


def trusted_contexts(found: DataFrame) -> DataFrame:
    """The words that introduce identifiers of a kind: context, kind and trust.

    ``found`` has kind, value and context. Each round scores a context by the share of the different
    values it introduces that are known, each as far as it is trusted, and passes that trust on to its
    other values; what several contexts introduce is trusted more. It ends when nothing new is found."""
    candidate = KINDS.index("candidate")
    links = stored(
        found.where(F.col("context") != "").select("context", F.lower("value").alias("value"), F.col("kind").alias("own")).distinct(), "contexts")
    seeds = links.where(F.col("own") < candidate).select("value", F.col("own").alias("kind")).distinct().withColumn("trust", F.lit(1.0))
    sizes = links.groupBy("context").agg(F.count_distinct("value").alias("values"))
    known, n_known = stored(seeds, "known-identifiers"), -1
    for _ in range(MOST_ROUNDS):
        scored = (
            links.select("context", "value").distinct().join(known, "value")
            .groupBy("context", "kind").agg(F.sum("trust").alias("trust"), F.count(F.lit(1)).alias("known"))
            .where(F.col("known") >= LEAST_KNOWN).join(sizes, "context")
            .select("context", "kind", (F.col("trust") / F.col("values")).alias("trust")).where(F.col("trust") >= LEAST_TRUST)
        )
        contexts = stored(scored, "trusted-contexts")
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(0.01)))))
        new = links.where(F.col("own") == candidate).join(contexts, "context").groupBy("value", "kind").agg((1 - doubt).alias("trust"))
        known = stored(seeds.unionByName(new).groupBy("value", "kind").agg(F.max("trust").alias("trust")), "known-identifiers")
        n_before, n_known = n_known, known.count()
        if n_known == n_before:
            break
    return contexts


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where every text holds personal data: doc_id and spans (kind, start, end).

    Spans count characters from 0, the end not included. Kinds are those of ``PATTERNS``, in that order,
    then ``context_<kind>`` for what only its context gives away. Spans of different kinds may overlap; those
    of ``context_`` kinds overlap no other. Null and empty texts have none. Each row is a document of its own,
    also when ids are null or repeat."""
    found = stored(_located(docs), "identifiers")
    contexts = trusted_contexts(found.where(F.col("kind") < len(KINDS)))
    best = contexts.groupBy("context").agg(F.max(F.struct("trust", (-F.col("kind")).alias("first")))["first"].alias("first"))
    best = stored(best.select("context", (len(KINDS) + 1 - F.col("first")).alias("as")), "trusted-contexts")
    candidate = F.col("kind") == KINDS.index("candidate")
    new = found.where(candidate).join(best, "context").select("row", "doc_id", F.col("as").alias("kind"), "start", "end")
    spans = found.where(~candidate).select("row", "doc_id", "kind", "start", "end").unionByName(new)
    names = F.array(*[F.lit(k) for k in [*PATTERNS, "", "", *[f"context_{k}" for k in PATTERNS]]])
    span = F.when(F.col("kind") != len(KINDS), F.struct("kind", "start", "end"))
    named = F.transform(F.sort_array(F.collect_list(span)), lambda s: F.struct(
        F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), named.alias("spans")).drop("row")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digest of the well-formed identifiers of every document, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: ~s["kind"].startswith("context_"))
    return found.select(
        "doc_id", *[of(kind) for kind in PATTERNS], F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
