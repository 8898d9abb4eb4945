"""Session settings and the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("logwarden")

# Settings the jobs are written for: ANSI SQL, zone-less times in UTC, AQE.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="logwarden-")
        log.warning("spark.checkpoint.dir is unset; using %s (set a shared folder on a cluster)", base)
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, "logwarden", *parts)


def materialize(df):
    """Write an intermediate table to the checkpoint folder as Parquet and read it back.

    Used where a plan reads the same input several times (self-joins, counts
    then numbering), so upstream parsing runs once and a lost executor
    re-reads the written table instead of recomputing the lineage.
    """
    path = work_dir(df.sparkSession, "intermediate", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
