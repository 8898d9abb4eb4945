"""Attacks as sessions of failed logins, and the logins that follow them.

Fixed buckets miss a burst that crosses their border. Sessions end after a quiet gap instead, and the height of a
burst is the most failures within any span of the given length. Time is cut into blocks as long as the gap:
failures of one address in one block always belong together, so a busy address is spread over its blocks, and what
is left of each block is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import epoch_micros, from_epoch_micros
from ..session import materialize

SUCCESS = ("accepted_login", "successful_login")
MINUTE = 60_000_000


def _block(micros: Column, minutes: int) -> Column:
    return F.floor(micros / F.lit(minutes * MINUTE))


def _key(*columns: str) -> Column:
    """One text for each combination of values, nulls included."""
    return F.to_json(F.struct(*columns))


def _with_sessions(failures: DataFrame, gap: int, span: int, threshold: int) -> tuple[DataFrame, DataFrame]:
    """The attacks, and the blocks (source_ip, block) that belong to each. ``span`` is at most ``gap``."""
    moments = failures.groupBy("source_ip", "at").agg(F.count(F.lit(1)).alias("n"))
    # A span that starts in a block may end in the next one, which lends it the failures it needs.
    own = _block(F.col("at"), gap)
    lent = F.when(_block(F.col("at") - span * MINUTE, gap) < own, F.array(own, own - 1)).otherwise(F.array(own))
    moments = moments.withColumn("block", F.explode(lent))
    within = Window.partitionBy("source_ip", "block").orderBy("at").rangeBetween(0, span * MINUTE - 1)
    is_own = F.col("block") == own
    blocks = (
        moments.withColumn("peak", F.sum("n").over(within)).where(is_own).groupBy("source_ip", "block")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("failures"), F.max("peak").alias("peak"))
    )
    in_order = Window.partitionBy("source_ip").orderBy("block")
    quiet = F.col("first") - F.lag("last").over(in_order) >= gap * MINUTE
    blocks = materialize(blocks.withColumn("start", F.when(F.coalesce(quiet, F.lit(True)), F.col("first")))
                         .withColumn("start", F.last("start", ignorenulls=True).over(in_order)))
    attacks = blocks.groupBy("source_ip", "start").agg(
        F.max("last").alias("end"), F.sum("failures").alias("failures"), F.max("peak").alias("peak"),
    ).where(F.col("peak") > threshold)
    return attacks, blocks.join(attacks.select("source_ip", "start"), ["source_ip", "start"]).select("source_ip", "start", "block")


def _failures(events: DataFrame) -> DataFrame:
    """Failed logins with a time and an address, one row for each line; ``at`` in microseconds."""
    failed = events.where("action = 'failed_login' AND timestamp IS NOT NULL AND source_ip IS NOT NULL")
    return failed.select("source", "source_ip", "account", epoch_micros(F.col("timestamp")).alias("at"))


def attack_sessions(events: DataFrame, gap: int = 30, span: int = 5, threshold: int = 10) -> DataFrame:
    """Sessions of failed logins with more than ``threshold`` of them within some ``span`` minutes.

    A session holds an address's failures in all sources until ``gap`` minutes or more pass without one. Severity is
    CRITICAL when the peak is above twice the threshold, else HIGH. ``events`` are distinct and name the ``account``.
    """
    failures = _failures(events)
    attacks, blocks = _with_sessions(failures, gap, span, threshold)
    tried = (
        failures.select("source", "source_ip", "account", _block(F.col("at"), gap).alias("block")).distinct()
        .join(blocks, ["source_ip", "block"]).groupBy("source_ip", "start")
        .agg(F.count_distinct("account").alias("accounts"), F.count_distinct("source").alias("sources"))
    )
    return attacks.join(tried, ["source_ip", "start"]).select(
        "source_ip", from_epoch_micros(F.col("start")).alias("session_start"), from_epoch_micros(F.col("end")).alias("session_end"),
        F.when(F.col("peak") > 2 * threshold, "CRITICAL").otherwise("HIGH").alias("severity"),
        "failures", "peak", "accounts", "sources",
    )


def logins_after_attacks(events: DataFrame, gap: int = 30, span: int = 5, threshold: int = 10) -> DataFrame:
    """Every successful login with the latest attack on its account at or before it, whatever address it came from.

    An attack is a failed login of an ``attack_sessions`` row. Logins and attacks of an account are matched within
    one hour at a time, and the last attack of each hour is handed on to the later ones, so that an account that
    everybody tries is spread over many tasks. ``new_address`` marks the first login from an address.
    """
    failures = _failures(events)
    _, blocks = _with_sessions(failures, gap, span, threshold)
    attacks = (
        failures.withColumn("block", _block(F.col("at"), gap)).join(blocks, ["source_ip", "block"])
        .groupBy(_key("source", "account").alias("who"), "at").agg(F.min("source_ip").alias("attacker"))
        .select("who", "at", F.struct("at", "attacker").alias("attack"))
    )
    logins = events.where(F.col("action").isin(*SUCCESS) & F.col("timestamp").isNotNull()).select(
        "source", "file_path", "line_no", "timestamp", "account", "source_ip", epoch_micros(F.col("timestamp")).alias("at"),
        _key("source", "account").alias("who"), _key("source", "account", "source_ip").alias("who_from_where"),
    )
    both = logins.unionByName(attacks, allowMissingColumns=True).withColumn("hour", _block(F.col("at"), 60))
    both = materialize(both)
    # Of rows with the same time, each sees the attack: one at the login's own second counts as before it.
    same_hour = Window.partitionBy("who", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("who").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("who", "hour").agg(F.max("attack").alias("last"))
    hours = hours.select("who", "hour", F.max("last").over(earlier).alias("handed"))
    first = both.where("line_no IS NOT NULL").groupBy("who_from_where").agg(F.min("at").alias("first"))
    attack = F.coalesce("latest", "handed")
    return (
        both.withColumn("latest", F.max("attack").over(same_hour)).where("line_no IS NOT NULL")
        .join(hours, ["who", "hour"]).join(first, "who_from_where").select(
            "source", "file_path", "line_no", "timestamp", "account", "source_ip",
            from_epoch_micros(attack["at"]).alias("attacked_at"), attack["attacker"].alias("attacker_ip"),
            F.floor((F.col("at") - attack["at"]) / 1_000_000).alias("seconds_since"), (F.col("at") == F.col("first")).alias("new_address"),
        )
    )
