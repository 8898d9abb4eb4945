"""Line streams and the run over all input that has landed."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..schemas import LINE_SCHEMA
from ..sources.store import path_exists


def start_landed(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                 process: Callable[[DataFrame, int], None],
                 max_files_per_trigger: int | None = None) -> StreamingQuery | None:
    """Start handing every file of ``landing_dir/<table>`` that no earlier run has seen to ``process``.

    Returns the query, which ends by itself, or None when nothing has landed for the table yet.
    Without ``max_files_per_trigger`` a backlog is one micro-batch. With it, files are taken oldest first.
    """
    path = os.path.join(landing_dir, table)
    if not path_exists(spark, path):
        return None
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(path).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def finish(queries: list[StreamingQuery | None]) -> None:
    """Wait until all queries, which run side by side, have ended; raises what stopped one of them."""
    for query in queries:
        if query is not None:
            query.awaitTermination()
