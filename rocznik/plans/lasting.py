"""A lasting warehouse: scheduled loads that build on each other.

::

    <folder>/loads/<load>/<attempt>/   one load's tables and step results
    <folder>/published/                the commit log, one record for each published load

The newest record of the log names the tables that readers see and the next
load starts from.  A load writes to a folder of its own and is published by
appending its record, after its checks passed; a load that fails or dies before
that leaves the log, and so the warehouse, as it was.  Started again, a load
that died carries on from its last finished step, and a published one is not
loaded again.  Loads are meant to run one at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.operators.staging import stage_run
from rocznik.plans.refresh import CheckFailed, Warehouse, published_warehouse, refresh
from rocznik.plans.steps import CommitLog, path_exists, write_manifest
from rocznik.tables import Catalog

RECORD = ("load_no INT, run_id INT, staged_rows BIGINT, dropped_rows BIGINT, quarantined_rows BIGINT, batch_rows BIGINT, "
          "fact_rows BIGINT, skipped ARRAY<STRING>, load_dir STRING")
HISTORY = ["load_no", "run_id", "staged_rows", "dropped_rows", "quarantined_rows", "batch_rows", "fact_rows", "skipped"]


class LastingWarehouse:
    """The warehouse kept in ``folder``; ``first`` holds the tables that the first load starts from."""

    def __init__(self, spark: SparkSession, folder: str, first: Warehouse):
        self.spark, self.folder, self.first = spark, folder, first
        self.log = CommitLog(spark, os.path.join(folder, "published"), RECORD)

    def history(self) -> DataFrame:
        """One row for each published load."""
        return self.log.read().select(HISTORY)

    def last(self):
        """The record of the load that readers see now, or None."""
        return self.log.read().orderBy(F.col("load_no").desc()).first()

    def current(self) -> Warehouse:
        """The published tables."""
        last = self.last()
        return published_warehouse(self.spark, last.load_dir) if last else self.first

    def load(self, run_id: int, staged: DataFrame, registry: DataFrame, catalog: Catalog, until: str | None = None) -> bool:
        """Load one fetch run on top of the published tables; False when it, or a later run, is published already.

        ``until`` stops the load after a step, as a lost driver would.
        """
        last = self.last()
        if last and run_id <= last.run_id:
            return False
        load_no = last.load_no + 1 if last else 1
        start = published_warehouse(self.spark, last.load_dir) if last else self.first
        attempts = os.path.join(self.folder, "loads", f"{load_no:05d}-run-{run_id}")
        attempt = 1
        while path_exists(self.spark, os.path.join(attempts, str(attempt), "_failed")):
            attempt += 1  # what failed its checks is kept for a look, and never carried on
        load_dir = os.path.join(attempts, str(attempt))
        try:
            result = refresh(self.spark, staged, registry, start, catalog, load_dir, until=until)
        except CheckFailed as failure:
            write_manifest(self.spark, load_dir, "_failed", {"problem": str(failure)})
            raise
        if result is None:
            return False
        report = result.report
        self.log.append({
            "load_no": load_no, "run_id": run_id, "staged_rows": report["staged_rows"],
            "dropped_rows": sum(report["dropped"].values()), "quarantined_rows": sum(report["quarantined"].values()),
            "batch_rows": report["batch_rows"], "fact_rows": report["fact_rows"], "skipped": report["skipped"],
            "load_dir": load_dir,
        })
        return True

    def load_pending(self, observations: DataFrame, registry: DataFrame, catalog: Catalog) -> DataFrame:
        """Load every landed run that is newer than the last published one, in order; returns the history."""
        last = self.last()
        runs = observations.select("run_id").distinct()
        for (run_id,) in (runs.where(F.col("run_id") > last.run_id) if last else runs).orderBy("run_id").collect():
            self.load(run_id, stage_run(observations, catalog, run_id), registry, catalog)
        return self.history()
