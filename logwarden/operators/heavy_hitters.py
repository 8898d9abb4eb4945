"""Heavy-hitter addresses with a mergeable Misra-Gries summary.

Each task folds its rows into at most ``k`` counters per source (the
mergeable summary of Agarwal et al., "Mergeable Summaries", PODS 2012):
batch counts are added up, and whenever many have gathered, the (k+1)-th
largest count of each source is subtracted from its others and non-positive
ones are dropped. Summing the task summaries per (source, address)
underestimates a true count by at most N / (k + 1), N the source's events.
Only ``k`` rows per source and task are shuffled, however many distinct
addresses there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._workers import ship_by_value
from ..session import materialize
from .timeseries import distinct_lines

ship_by_value(__name__)

# A row without an address holds the number of the source's events.
SUMMARY_SCHEMA = "source string, source_ip string, cnt bigint"
KEY = ["source", "source_ip"]
# Counters that a task gathers before it prunes them; a prune costs about as much as adding so many up.
GATHERED = 100_000


def _add_up(parts: list[pa.Table]) -> pa.Table:
    """One row per key with the sum of its counts."""
    return pa.concat_tables(parts).group_by(KEY).aggregate([("cnt", "sum")]).rename_columns([*KEY, "cnt"])


def _prune(summary: pa.Table, k: int) -> pa.Table:
    """Keep at most k counters per source, subtracting the (k+1)-th largest count."""
    s = summary.to_pandas().sort_values("cnt", ascending=False, kind="stable")
    next_largest = s[s.groupby("source", dropna=False).cumcount() == k]
    s = s.merge(next_largest[["source", "cnt"]].rename(columns={"cnt": "cut"}), "left", "source")
    s["cnt"] -= s.pop("cut").fillna(0).astype("int64")
    return pa.Table.from_pandas(s[s["cnt"] > 0], summary.schema, preserve_index=False)


def _misra_gries(k: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        totals: list[pa.Table] = []
        gathered, limit = 0, GATHERED
        for batch in batches:
            rows = pa.Table.from_batches([batch]).select(KEY)
            counts = rows.filter(rows["source_ip"].is_valid()).group_by(KEY).aggregate([([], "count_all")])
            counts = counts.rename_columns([*KEY, "cnt"])
            parts.append(counts)
            totals.append(counts.set_column(1, "source_ip", pa.nulls(len(counts), counts["source_ip"].type)))
            gathered += len(counts)
            if gathered >= limit:
                parts, totals = [_prune(_add_up(parts), k)], [_add_up(totals)]
                gathered = len(parts[0])
                limit = gathered + GATHERED
        if parts:
            yield from pa.concat_tables([_prune(_add_up(parts), k), _add_up(totals)]).to_batches()

    return fold


def approx_heavy_hitter_ips(events: DataFrame, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Addresses with at least ``min_share`` of their source's events, counts within ``error`` x N.

    Reported when the estimate reaches (min_share - error) N, so every true heavy
    hitter appears and no address below that line does.
    """
    k = int(1.0 / error)
    summaries = distinct_lines(events, *KEY).mapInArrow(_misra_gries(k), SUMMARY_SCHEMA)
    summary = materialize(summaries.groupBy(*KEY).agg(F.sum("cnt").alias("est_count")))
    est = summary.where(F.col("source_ip").isNotNull())
    totals = summary.where(F.col("source_ip").isNull()).select("source", F.col("est_count").alias("n"))
    # totals has one row per source.
    return (
        est.join(F.broadcast(totals), "source")
        .where(F.col("est_count") >= F.lit(min_share - error) * F.col("n"))
        .select(
            "source",
            "source_ip",
            F.col("est_count").cast("bigint").alias("est_count"),
            (F.col("est_count") / F.col("n")).alias("share"),
        )
    )
