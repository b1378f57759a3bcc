"""Loading fetch runs one after another, as scheduled loads would have.

Each run's catalogued rows are the staging of one full load whose stored
tables are the previous load's output.  Applied runs are recorded in an
append-only log (one folder per run, written after the load is published),
so a restarted replay skips runs already loaded and repeats none.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.plans.refresh import Warehouse, published_warehouse
from rocznik.plans.runs import load_runs
from rocznik.tables import Catalog


class RunLoader:
    """Applies runs in ascending order on top of a warehouse, recording each in ``out_dir``.

    Several runs that are all ready are applied in one set-based pass
    (``load_runs``), with the same result as applying them one by one.
    """

    def __init__(self, spark: SparkSession, catalog: Catalog, registry: DataFrame, stored: Warehouse, out_dir: str):
        self.spark = spark
        self.catalog = catalog
        self.registry = registry
        self.stored = stored
        self.out_dir = out_dir
        self.applied_dir = os.path.join(out_dir, "applied")

    def _applied(self) -> list:
        try:
            return self.spark.read.schema("load_dir STRING, run_id INT").option("basePath", self.applied_dir).parquet(
                os.path.join(self.applied_dir, "load=*")).select("load_dir", "run_id").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return []

    def applied_runs(self) -> list[int]:
        return sorted({r.run_id for r in self._applied()})

    def last_run(self) -> int | None:
        runs = self.applied_runs()
        return runs[-1] if runs else None

    def current(self) -> Warehouse:
        rows = self._applied()
        if not rows:
            return self.stored
        latest = max(rows, key=lambda r: r.run_id)
        return published_warehouse(self.spark, latest.load_dir)

    def apply(self, run_ids: list[int], observations: DataFrame) -> Warehouse:
        """Load the given runs (rows in ``observations``); runs already applied are skipped."""
        last = self.last_run()
        todo = sorted(r for r in set(run_ids) if last is None or r > last)
        if not todo:
            return self.current()
        load_dir = os.path.join(self.out_dir, "loads", f"runs={todo[0]}-{todo[-1]}")
        result = load_runs(self.spark, observations.where(F.col("run_id").isin(todo)), self.catalog, self.registry,
                           self.current(), todo, load_dir)
        self.spark.createDataFrame([(load_dir, r) for r in todo], "load_dir STRING, run_id INT").coalesce(1).write.mode(
            "overwrite").parquet(os.path.join(self.applied_dir, f"load=runs-{todo[0]}-{todo[-1]}"))
        return result

    def with_open_runs(self, run_ids: list[int], observations: DataFrame) -> Warehouse:
        """The tables as they would be if the given runs were complete; nothing is recorded, so their missing rows can still come."""
        if not run_ids:
            return self.current()
        return load_runs(self.spark, observations, self.catalog, self.registry, self.current(), run_ids,
                         os.path.join(self.out_dir, "open_runs", uuid.uuid4().hex))


def replay(spark: SparkSession, observations: DataFrame, catalog: Catalog, registry: DataFrame,
           stored: Warehouse, out_dir: str) -> Warehouse:
    """Load every landed run in ascending order; returns the warehouse after the last.

    Tables as of each run are written beside the final ones; the applied log
    records the last run loaded.
    """
    loader = RunLoader(spark, catalog, registry, stored, out_dir)
    runs = sorted(r.run_id for r in observations.select("run_id").distinct().collect())
    return loader.apply(runs, observations)
