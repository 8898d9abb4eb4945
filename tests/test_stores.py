"""Stored baselines and the report archive."""

import os

import numpy as np
from pyspark.sql import functions as F

from logwarden.operators.baselines import read_baselines, store_daily_summaries
from logwarden.plans.archive import ReportArchive
from logwarden.schemas import ALERT_HISTORY_SCHEMA

from .helpers import T0, at


def test_baselines_equal_statistics_of_all_counts(spark, out_dir):
    counts = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"),
        F.timestamp_add("MINUTE", (F.col("id") % 9000).cast("int") * 5, F.lit("2026-03-02").cast("timestamp_ntz")).alias("timestamp"),
        (F.pmod(F.xxhash64("id"), F.lit(997)) * F.pmod(F.xxhash64("id"), F.lit(3)) + 1).alias("event_count"),
    )
    wrong = counts.where("timestamp < '2026-03-04'").withColumn("event_count", F.lit(10**9).cast("bigint"))
    store_daily_summaries(wrong, out_dir)
    store_daily_summaries(counts, out_dir)
    rows = counts.withColumn("week", F.trunc("timestamp", "week")).toPandas()
    got = {(r.source, r.week): r for r in read_baselines(spark, out_dir).collect()}
    groups = {k: g.event_count for k, g in rows.groupby(["source", "week"])} | {(k, None): g.event_count for k, g in rows.groupby("source")}
    assert set(got) == set(groups) and len(got) > 8
    for key, values in groups.items():
        r, x = got[key], np.sort(values.to_numpy())
        assert (r.n, r.min, r.max) == (len(x), x[0], x[-1])
        assert np.isclose(r.mean, x.mean()) and np.isclose(r.std, x.std(ddof=1))
        for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            low, high = np.searchsorted(x, q), np.searchsorted(x, q, "right") - 1
            assert low <= high and low - 0.01 * len(x) - 1 <= p * (len(x) - 1) <= high + 0.01 * len(x) + 1
    first = read_baselines(spark, out_dir, to_day="2026-03-02").where("week IS NULL AND source = 'a'").first()
    assert first.n == counts.where("source = 'a' AND timestamp < '2026-03-03'").count()


def _alerts(spark, runs):
    rows = [(run, f"ALERT_{i:06d}", "port_scan", "INFO", None, T0, None, '{"a": "x, \\"y\\""}', None, at(86_400 * day + i))
            for run, day, n in runs for i in range(1, n + 1)]
    return spark.createDataFrame(rows + rows[:1], ALERT_HISTORY_SCHEMA)


def test_only_expired_reports_are_deleted(spark, out_dir, caplog):
    earlier = ReportArchive(spark, out_dir)
    earlier.write(_alerts(spark, [(7, -9, 2)]))
    archive = ReportArchive(spark, out_dir)
    archive.write(_alerts(spark, [(1, 0, 3), (2, 1, 4), (3, 2, 5)]))
    stray = os.path.join(out_dir, "reports", "notes.txt")
    with open(stray, "w") as f:
        f.write("kept")
    cut = str(at(86_400 * (365 + 1) + 4))  # the second run's latest alert is just 365 days old
    for _ in range(2):
        archive.expire(cut)
        got = {r.run_id: (r.kept, r.alerts, r.path and os.path.isdir(r.path)) for r in archive.contents().collect()}
        assert got == {1: (False, None, None), 2: (False, None, None), 3: (True, 5, True)}
    assert os.path.exists(stray) and earlier.contents().first().alerts == 2
    assert "run_id=7 has expired" in caplog.text
    kept = archive.contents().where("kept").first().path
    back = spark.read.option("header", True).option("escape", '"').option("pathGlobFilter", "*.csv").csv(kept)
    assert {r.details for r in back.collect()} == {'{"a": "x, \\"y\\""}'}
