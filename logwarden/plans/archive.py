"""A dated archive of alert reports, from which old reports are deleted."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import delete_folder
from .maintenance import REPORT_DAYS

log = logging.getLogger("logwarden")

LIST = "run_id bigint, report_date timestamp_ntz, path string"


class ReportArchive:
    """Reports below ``folder``: one folder for each run's alerts, and a list of them with their dates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._own = os.path.join(folder, "reports", uuid.uuid4().hex)  # what this archive object writes lies here
        self._deleted: set[str] = set()

    def write(self, alerts: DataFrame) -> None:
        """Write the alerts of every run_id as JSON and as CSV and list the reports, dated by their latest written_at."""
        alerts = alerts.dropDuplicates(["run_id", "alert_id"]).hint("rebalance", "run_id")
        alerts.write.partitionBy("run_id").json(self._own)
        alerts.write.mode("append").partitionBy("run_id").option("header", True).option("escape", '"').csv(self._own)
        dated = alerts.groupBy("run_id").agg(F.max("written_at").alias("report_date"))
        path = F.concat(F.lit(self._own + "/run_id="), F.col("run_id").cast("string"))
        dated.select("run_id", "report_date", path.alias("path")).write.mode("append").parquet(os.path.join(self.folder, "list"))

    def reports(self) -> DataFrame:
        """run_id, date and folder of every report ever listed."""
        return self.spark.read.schema(LIST).parquet(os.path.join(self.folder, "list"))

    def expire(self, as_of: str, days: int = REPORT_DAYS) -> None:
        """Delete the reports dated ``days`` days or more before ``as_of`` that this object has written.

        Only folders that it made itself are deleted, so no entry of the list can lead it to other files. Expired reports
        of earlier archive objects are named in the log, for whoever keeps them."""
        cut = F.timestamp_add("DAY", F.lit(-days), F.lit(as_of).cast("timestamp_ntz"))
        for r in self.reports().where(F.col("report_date") <= cut).toLocalIterator():
            if r.path != os.path.join(self._own, f"run_id={r.run_id}"):
                log.warning("report %s has expired; it was not written by this archive run and stays", r.path)
            elif r.path not in self._deleted:
                delete_folder(self.spark, r.path)
                self._deleted.add(r.path)

    def contents(self) -> DataFrame:
        """The reports that this object wrote: whether each is kept, and the alerts read back from its files."""
        own = self.reports().where(F.col("path").startswith(self._own + "/"))
        files = self.spark.read.schema("alert_id string, run_id bigint").option("pathGlobFilter", "*.json").json(self._own)
        left = files.groupBy("run_id").agg(F.count(F.lit(1)).alias("alerts"))
        kept = F.col("alerts").isNotNull()
        return own.join(left, "run_id", "left").select("run_id", "report_date", kept.alias("kept"), "alerts", F.when(kept, F.col("path")).alias("path"))
