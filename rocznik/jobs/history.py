"""Jobs on a warehouse that lasts: scheduled loads, loads of landed files, and the history of the fact."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rocznik.operators import history
from rocznik.plans.landed import load_files
from rocznik.plans.lasting import LastingWarehouse
from rocznik.plans.refresh import stored_warehouse_in
from rocznik.plans.runs import as_of, load_runs
from rocznik.session import new_run_dir
from rocznik.tables import load_catalog, read_table


def refresh_history(spark: SparkSession, base: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed run not yet loaded into the warehouse in ``warehouse_dir``; returns one row per published load.

    Called again, on the same tables or on later ones, it adds to the same
    warehouse.  The first load starts from the stored tables.
    """
    warehouse = LastingWarehouse(spark, warehouse_dir or new_run_dir(spark, "refresh_history"), stored_warehouse_in(spark, base))
    return warehouse.load_pending(read_table(spark, base, "observations"), read_table(spark, base, "registry"), load_catalog(spark, base))


def landed_files_refresh(spark: SparkSession, base: str, landing_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load the measure datasets that earlier fetches left in ``landing_dir``; returns the published fact."""
    return load_files(spark, landing_dir, load_catalog(spark, base), read_table(spark, base, "registry"),
                      stored_warehouse_in(spark, base), run_dir or new_run_dir(spark, "landed_files_refresh")).warehouse.fact


def _replayed(spark: SparkSession, base: str, out_dir: str) -> list[int]:
    """Load all landed runs in one pass into ``out_dir``; returns their ids."""
    observations = read_table(spark, base, "observations")
    runs = sorted(r.run_id for r in observations.select("run_id").distinct().collect())
    load_runs(spark, observations, load_catalog(spark, base), read_table(spark, base, "registry"),
              stored_warehouse_in(spark, base), runs, out_dir)
    return runs


def fact_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every state of every fact row with the runs it stood for, written under ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "fact_history")
    _replayed(spark, base, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "fact_states"))


def fact_after(spark: SparkSession, out_dir: str, run_id: str | int) -> DataFrame:
    """The fact as it stood after the load of ``run_id``, from a history that ``fact_history`` wrote to ``out_dir``."""
    return as_of(spark, out_dir, int(run_id)).fact


def erased_measures_repair(spark: SparkSession, base: str) -> DataFrame:
    """The latest fact with erased measures restored, written to a folder of its own beside the damaged one."""
    out = new_run_dir(spark, "erased_measures_repair")
    history.repaired_fact(fact_history(spark, base, out)).write.parquet(os.path.join(out, "repaired_fact"))
    return spark.read.parquet(os.path.join(out, "repaired_fact"))


def forecast_revisions(spark: SparkSession, base: str, until: int = 2030) -> DataFrame:
    """How each load moved the readership forecast for the year ``until``."""
    out = new_run_dir(spark, "forecast_revisions")
    runs = _replayed(spark, base, out)
    return history.forecast_revisions(spark.read.parquet(os.path.join(out, "fact_states")), runs, until)
