"""Jobs on the history of landed observations: audits, latest values, revisions and the measure sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.operators import landing, staging
from rocznik.plans import extract as ex
from rocznik.session import new_run_dir, with_small_tasks, work_root
from rocznik.tables import load_catalog, read_table


def _obs(spark: SparkSession, base: str):
    return load_catalog(spark, base), read_table(spark, base, "observations")


def landing_file_audit(spark: SparkSession, base: str) -> DataFrame:
    return landing.file_audit(*reversed(_obs(spark, base)))


def observation_latest(spark: SparkSession, base: str) -> DataFrame:
    catalog, obs = _obs(spark, base)
    return landing.latest_values(obs, catalog)


def value_revisions(spark: SparkSession, base: str) -> DataFrame:
    catalog, obs = _obs(spark, base)
    return landing.revisions(landing.key_run_values(obs, catalog))


def run_diff(spark: SparkSession, base: str, old_run: int | None = None, new_run: int | None = None) -> DataFrame:
    """Keys added, removed or changed between two runs; by default the two latest."""
    catalog, obs = _obs(spark, base)
    if old_run is None or new_run is None:
        latest = [r.run_id for r in obs.select("run_id").distinct().orderBy(F.col("run_id").desc()).limit(2).collect()]
        new_run = latest[0] if new_run is None else new_run
        old_run = (latest[1] if len(latest) > 1 else latest[0]) if old_run is None else old_run
    return landing.run_pair_diff(landing.key_run_values(obs, catalog), old_run, new_run)


def revision_summary(spark: SparkSession, base: str) -> DataFrame:
    catalog, obs = _obs(spark, base)
    return landing.revision_summary(landing.key_run_values(obs, catalog))


def landing_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Write the landing without repeated rows and return it."""
    out = new_run_dir(spark, "landing_dedup")
    landing.dedup(read_table(with_small_tasks(spark), base, "observations")).write.parquet(out)
    return spark.read.parquet(out)


def landing_hot_keys(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return landing.hot_keys(read_table(spark, base, "observations"), k)


def approx_unit_counts(spark: SparkSession, base: str) -> DataFrame:
    catalog, obs = _obs(spark, base)
    return landing.approx_units(obs, catalog)


def refresh_source_report(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogued variable: the run a full load stages, its rows and units, loaded or skipped."""
    catalog, obs = _obs(spark, base)
    runs = staging.latest_runs(obs, catalog)
    counts = obs.where(staging.run_filter(runs)).groupBy("variable_id", "run_id").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_distinct("unit_id").alias("units"))
    return catalog.frame(spark).join(counts, "variable_id", "left").select(
        "variable_id", "source", "run_id",
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.when(F.coalesce(F.col("staged_rows"), F.lit(0)) > 0, F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
    )


def measure_sink(spark: SparkSession, base: str, landing_dir: str | None = None) -> DataFrame:
    """Write each measure's latest run as its own dataset (replacing only those) and read them back."""
    catalog, obs = _obs(spark, base)
    runs = staging.latest_runs(obs, catalog)
    anchor = catalog.anchor.variable_id
    rows = obs.where(staging.run_filter(runs)).select(
        ex.stem_of(catalog).alias("file_stem"), "unit_id", "unit_name", "year", "value",
        F.when(F.col("variable_id") == anchor, F.col("area_code")).alias("area_code"),
    )
    landing_dir = landing_dir or os.path.join(work_root(spark), "measures")
    written = sorted(catalog.by_variable(v).file_stem for v in runs)
    ex.replace_datasets(rows, landing_dir, written)
    if not written:
        return rows.limit(0)
    paths = [ex.dataset_path(landing_dir, s) for s in written]
    back = spark.read.schema(
        "unit_id STRING, unit_name STRING, year STRING, value STRING, area_code STRING, file_stem STRING"
    ).option("basePath", landing_dir).parquet(*paths)
    return back.select("file_stem", "unit_id", "unit_name", "year", "value", "area_code")
