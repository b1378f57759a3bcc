"""Loads that build on each other, loads of landed files, and tables that are replaced as a whole."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from rocznik.jobs import history, warehouse
from rocznik.plans.extract import replace_datasets
from rocznik.plans.steps import VersionedTable
from rocznik.tables import load_catalog, read_table
from tests.support import TABLES, data_dir, spark_rows


def some_runs(spark, scale: str, folder: str, runs: list[int]) -> str:
    """The tables of a scale with the observations of a few runs only."""
    os.makedirs(folder)
    for name in TABLES:
        if name != "observations":
            shutil.copy(os.path.join(data_dir(scale), f"{name}.parquet"), folder)
    rows = read_table(spark, data_dir(scale), "observations").where(F.col("run_id").isin(runs)).toArrow()
    import pyarrow.parquet as pq
    pq.write_table(rows, os.path.join(folder, "observations.parquet"))
    return folder


def test_staging_is_replaced_as_a_whole_and_names_skipped_sources(spark, tmp_path):
    base, place = data_dir("sf0.001"), str(tmp_path / "staging")
    warehouse.staging_load(spark, base, place)
    table = VersionedTable(spark, place)
    assert table.report()["skipped"] == []
    only = load_catalog(spark, base).measures[0]
    fewer = str(tmp_path / "fewer")
    shutil.copytree(base, fewer, ignore=shutil.ignore_patterns("observations.parquet"))
    os.chmod(fewer, 0o755)  # the copy takes over the mode of a folder that may be read-only
    read_table(spark, base, "observations").where(F.col("variable_id") == only.variable_id).write.parquet(f"{fewer}/observations.parquet")
    rows = warehouse.staging_load(spark, fewer, place)
    assert spark_rows(table.read()) == spark_rows(rows) and {r.source for r in table.read().select("source").distinct().collect()} == {only.source}
    assert len(table.report()["skipped"]) == 5 and only.source not in table.report()["skipped"]


def test_a_large_measure_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 300_000, 1, 8).select(F.col("id"), F.when(F.col("id") < 9, "small").otherwise("large").alias("file_stem"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        replace_datasets(rows, str(tmp_path), ["small", "large"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {stem: sum(n.endswith(".parquet") for n in os.listdir(tmp_path / f"file_stem={stem}")) for stem in ("small", "large")}
    assert files["small"] == 1 and files["large"] > 1
    assert spark.read.parquet(str(tmp_path)).count() == 300_000


def test_history_answers_for_any_run(spark, tmp_path):
    base = some_runs(spark, "sf0.001", str(tmp_path / "tables"), [3, 4])
    out = str(tmp_path / "history")
    states = history.fact_history(spark, base, out)
    assert spark_rows(history.fact_after(spark, out, 4)) == spark_rows(states.where("until_run IS NULL").drop("since_run", "until_run"))
    overlaps = states.alias("a").join(states.alias("b"), ["area_code", "year"]).where(
        "coalesce(a.since_run, 0) < coalesce(b.since_run, 0) AND (a.until_run IS NULL OR a.until_run > b.since_run)")
    assert overlaps.count() == 0
