"""Isolation forest laws on planted outliers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from logwarden.operators import forest as fo
from logwarden.plans.detection import ml_features


def _counts(spark):
    rows = []
    start = dt.datetime(2026, 3, 2)
    for i in range(400):
        ts = start + dt.timedelta(minutes=5 * i)
        rows.append(("s", ts, f"10.0.0.{i % 7}", 3 + (i % 3)))
    rows += [("s", start + dt.timedelta(minutes=5 * k), "203.0.113.9", 500 + k) for k in (11, 222, 333)]
    rows.append(("t", start, "a", 5))
    return spark.createDataFrame(rows, "source string, timestamp timestamp_ntz, source_ip string, event_count bigint")


def test_planted_outliers_rank_first_and_share_bounded(spark):
    out = fo.isolation_forest(ml_features(_counts(spark)), contamination=0.05).toPandas()
    s = out[out.source == "s"].sort_values("anomaly_score", ascending=False)
    assert set(s.head(3).event_count) == {511, 722, 833}
    flagged = s[s.is_anomaly]
    assert len(flagged) <= math.ceil(0.05 * len(s)) + (s.anomaly_score == flagged.anomaly_score.min()).sum()
    assert flagged.anomaly_score.min() >= s[~s.is_anomaly].anomaly_score.max()
    assert set(out.ml_prediction) <= {-1, 1}
    assert not out[out.source == "t"].is_anomaly.any()  # a single row flags nothing


def test_labels_do_not_depend_on_partitioning(spark):
    feats = ml_features(_counts(spark))
    a = fo.isolation_forest(feats.repartition(1)).toPandas().sort_values(["source", "timestamp", "source_ip"])
    b = fo.isolation_forest(feats.repartition(5)).toPandas().sort_values(["source", "timestamp", "source_ip"])
    assert list(a.is_anomaly) == list(b.is_anomaly)
    assert (abs(a.anomaly_score.values - b.anomaly_score.values) < 1e-12).all()


def test_score_with_stored_forest_laws(spark, data_dir, out_dir):
    import os

    from logwarden import jobs

    scored = jobs.score_with_forest(spark, os.path.join(data_dir, "sf0.001"), out_dir=out_dir).toPandas()
    assert len(scored) > 0 and str(scored.timestamp.min()) >= "2026-03-16"
    for _, g in scored.groupby("source"):
        if g.is_anomaly.any() and (~g.is_anomaly).any():
            assert g[g.is_anomaly].anomaly_score.min() > g[~g.is_anomaly].anomaly_score.max()
    same = scored.groupby(["source", "event_count", "hour_of_day", "day_of_week"]).anomaly_score.nunique()
    assert (same == 1).all()


def test_many_sources_are_scored_by_their_own_forest(spark):
    start = dt.datetime(2026, 3, 2)
    rows = [(f"s{s}", start + dt.timedelta(hours=i), "192.0.2.1", 90 if i == 7 else 3 + i % 2)
            for s in range(150) for i in range(12)]
    counts = spark.createDataFrame(rows, "source string, timestamp timestamp_ntz, source_ip string, event_count bigint")
    found = fo.isolation_forest(ml_features(counts), contamination=0.05, n_trees=10)
    assert found.where("anomaly_score IS NULL").count() == 0
    top = found.groupBy("source").agg(F.max_by("event_count", "anomaly_score").alias("top"))
    assert top.where("top = 90").count() >= 140
