"""Warehouse load jobs: staging, unit map, dimensions, pivot, upsert and checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.functions import codes
from rocznik.functions.cleaning import clean_count, clean_decimal
from rocznik.operators import fact as fact_ops
from rocznik.operators import keys, quality, register, staging
from rocznik.plans.refresh import refresh, stored_warehouse_in
from rocznik.plans.steps import VersionedTable, materialise
from rocznik.session import new_run_dir, work_root
from rocznik.tables import FACT_SCHEMA, load_catalog, read_table


def _tables(spark: SparkSession, base: str):
    return load_catalog(spark, base), read_table(spark, base, "observations")


def _staged(spark: SparkSession, base: str):
    catalog, obs = _tables(spark, base)
    return catalog, staging.stage_latest(obs, catalog)


def _backfilled(spark: SparkSession, base: str):
    """Staged rows with codes from the grown unit map, written once: gate, pivot and checks read them several times."""
    catalog, staged = _staged(spark, base)
    run = new_run_dir(spark, "backfill")
    unit_map = materialise(spark, run, "unit_map", lambda: keys.grow_unit_map(
        read_table(spark, base, "stored_unit_map"), staged, catalog.anchor.source), resume=False)
    return catalog, staged, materialise(spark, run, "backfilled", lambda: keys.backfill_codes(staged, unit_map), resume=False)


def _dim_area(spark: SparkSession, base: str, backfilled: DataFrame) -> DataFrame:
    return materialise(spark, new_run_dir(spark, "dim_area"), "dim_area", lambda: keys.grow_area_dimension(
        read_table(spark, base, "stored_area"), read_table(spark, base, "registry"), backfilled), resume=False)


def current_batch(spark: SparkSession, base: str) -> DataFrame:
    """The current landing resolved, gated, cleaned and pivoted: one row per code and year."""
    return _batch(spark, base)


def _batch(spark: SparkSession, base: str) -> DataFrame:
    catalog, _, backfilled = _backfilled(spark, base)
    return fact_ops.pivot_batch(fact_ops.kept_rows(backfilled, _dim_area(spark, base, backfilled)), catalog)


# -- staging -----------------------------------------------------------------

def staging_load(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Replace the staging table with the latest run of every catalogued measure.

    The table's report gives the rows of each source and names those skipped.
    """
    catalog, staged = _staged(spark, base)

    def report(written: DataFrame) -> dict:
        rows = {r["source"]: r["count"] for r in written.groupBy("source").count().collect()}
        return {"rows": rows, "skipped": sorted(m.source for m in catalog.measures if m.source not in rows)}

    return VersionedTable(spark, table_dir or os.path.join(work_root(spark), "staging_table")).replace(staged, report)


def measure_union(spark: SparkSession, base: str) -> DataFrame:
    """Each measure's latest landed rows conformed on their own, then stacked."""
    catalog, obs = _tables(spark, base)
    return staging.stage_by_measure(obs, catalog, staging.latest_runs(obs, catalog))


def key_present_filter(spark: SparkSession, base: str) -> DataFrame:
    catalog, staged = _staged(spark, base)
    return keys.anchor_rows_with_code(staged, catalog.anchor.source).select(
        "unit_id", "unit_name", "year", "value", "area_code")


def unit_key_map(spark: SparkSession, base: str) -> DataFrame:
    catalog, staged = _staged(spark, base)
    return keys.new_unit_pairs(staged, catalog.anchor.source)


def unit_map_refresh(spark: SparkSession, base: str) -> DataFrame:
    catalog, staged = _staged(spark, base)
    grown = keys.grow_unit_map(read_table(spark, base, "stored_unit_map"), staged, catalog.anchor.source)
    out = new_run_dir(spark, "unit_map_refresh")
    grown.write.parquet(out)
    return spark.read.parquet(out)


def key_backfill(spark: SparkSession, base: str) -> DataFrame:
    return _backfilled(spark, base)[2]


def observed_keys(spark: SparkSession, base: str) -> DataFrame:
    return keys.observed_codes(_backfilled(spark, base)[2])


def registry_semi_join(spark: SparkSession, base: str) -> DataFrame:
    backfilled = _backfilled(spark, base)[2]
    return keys.registered_observed_codes(read_table(spark, base, "registry"), backfilled)


def area_dimension_refresh(spark: SparkSession, base: str) -> DataFrame:
    return _dim_area(spark, base, _backfilled(spark, base)[2])


def year_dimension(spark: SparkSession, base: str) -> DataFrame:
    return keys.staged_years(_staged(spark, base)[1])


def year_dimension_refresh(spark: SparkSession, base: str) -> DataFrame:
    grown = keys.grow_year_dimension(read_table(spark, base, "stored_year"), _staged(spark, base)[1])
    out = new_run_dir(spark, "year_dimension_refresh")
    grown.coalesce(1).write.parquet(out)
    return spark.read.parquet(out).orderBy("year")


def registry_row_filter(spark: SparkSession, base: str) -> DataFrame:
    return keys.usable_register_rows(read_table(spark, base, "registry"))


def code_from_parts(spark: SparkSession, base: str) -> DataFrame:
    return keys.register_codes(read_table(spark, base, "registry")).select(
        "woj", "pow", "gmi", "rodz", "nazwa", "area_code")


def code_from_unit_id(spark: SparkSession, base: str) -> DataFrame:
    catalog, obs = _tables(spark, base)
    ids = obs.where(F.col("variable_id") == catalog.anchor.variable_id).select("unit_id").distinct()
    return ids.select("unit_id", codes.code_from_unit_id(F.col("unit_id")).alias("area_code"),
                      codes.unit_id_well_formed(F.col("unit_id")).alias("well_formed"))


# -- cleaning ----------------------------------------------------------------

def _kind_rows(spark: SparkSession, base: str, count: bool) -> DataFrame:
    catalog, obs = _tables(spark, base)
    ids = [m.variable_id for m in catalog.measures if m.is_count == count]
    return obs.where(F.col("variable_id").isin(ids)).select("run_id", "variable_id", "unit_id", "year", "value")


def clean_decimal_job(spark: SparkSession, base: str) -> DataFrame:
    rows = _kind_rows(spark, base, count=False)
    return rows.withColumn("number", clean_decimal(F.col("value"))).withColumn("readable", F.col("number").isNotNull())


def clean_count_job(spark: SparkSession, base: str) -> DataFrame:
    rows = _kind_rows(spark, base, count=True)
    return rows.withColumn("number", clean_count(F.col("value"))).withColumn("readable", F.col("number").isNotNull())


# -- gate, pivot, upsert -------------------------------------------------------

def fact_key_gate(spark: SparkSession, base: str) -> DataFrame:
    backfilled = _backfilled(spark, base)[2]
    flagged = fact_ops.gate_flags(backfilled, _dim_area(spark, base, backfilled))
    return flagged.select("unit_id", "year", "source", "value", "area_code", "kept")


def fact_pivot(spark: SparkSession, base: str) -> DataFrame:
    return _batch(spark, base)


def fact_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the current batch into the stored fact.

    The batch is written once and read back, since the merge reads it twice
    (its rows and its key set) and it is the costliest part of the plan.
    """
    run = new_run_dir(spark, "fact_upsert")
    batch = materialise(spark, run, "batch", lambda: _batch(spark, base), resume=False)
    merged = fact_ops.upsert(read_table(spark, base, "stored_fact"), batch)
    out = os.path.join(run, "fact")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def value_quarantine(spark: SparkSession, base: str) -> DataFrame:
    catalog, _, backfilled = _backfilled(spark, base)
    kept = fact_ops.kept_rows(backfilled, _dim_area(spark, base, backfilled))
    out = new_run_dir(spark, "value_quarantine")
    fact_ops.value_quarantine(kept, catalog).write.parquet(out)
    return spark.read.parquet(out)


def refresh_dropped_rows(spark: SparkSession, base: str) -> DataFrame:
    backfilled = _backfilled(spark, base)[2]
    return fact_ops.dropped_rows(backfilled, _dim_area(spark, base, backfilled)).select(
        "unit_id", "unit_name", "year", "source", "value", "area_code", "reason")


def dropped_unit_matches(spark: SparkSession, base: str) -> DataFrame:
    """Units whose rows never reach the fact, with the registered municipalities of their name."""
    return register.match_dropped_units(refresh_dropped_rows(spark, base), read_table(spark, base, "registry"))


def warehouse_refresh(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Full load into a new folder; returns the published fact.

    Given the ``run_dir`` of a load that stopped, carries on from its last finished step.
    """
    catalog, staged = _staged(spark, base)
    result = refresh(
        spark, staged, read_table(spark, base, "registry"), stored_warehouse_in(spark, base), catalog,
        run_dir or new_run_dir(spark, "warehouse_refresh"),
    )
    return result.warehouse.fact


# -- checks ------------------------------------------------------------------

def key_check(spark: SparkSession, base: str) -> DataFrame:
    from functools import reduce
    parts = [
        quality.key_violations(read_table(spark, base, "stored_unit_map"), "stored_unit_map", ["unit_id"]),
        quality.key_violations(read_table(spark, base, "stored_area"), "stored_area", ["area_code"], "area_code"),
        quality.key_violations(read_table(spark, base, "stored_year"), "stored_year", ["year"]),
        quality.key_violations(read_table(spark, base, "stored_fact"), "stored_fact", ["area_code", "year"], "area_code"),
    ]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.foreign_key_violations(
        read_table(spark, base, "stored_fact"), read_table(spark, base, "stored_area"), read_table(spark, base, "stored_year"))


def null_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_counts(read_table(spark, base, "stored_fact"))


def spot_check(spark: SparkSession, base: str, codes: str | None = None) -> DataFrame:
    """Agreement of the stored fact with the current landing; ``codes`` limits it to some areas, comma-separated."""
    return quality.spot_check(read_table(spark, base, "stored_fact"), _batch(spark, base), codes.split(",") if codes else None)


def unit_map_conflicts(spark: SparkSession, base: str) -> DataFrame:
    catalog, staged = _staged(spark, base)
    return quality.unit_map_conflicts(read_table(spark, base, "stored_unit_map"),
                                      keys.new_unit_pairs(staged, catalog.anchor.source))


def code_collisions(spark: SparkSession, base: str) -> DataFrame:
    return quality.code_collisions(_backfilled(spark, base)[2])


def upsert_change_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.upsert_changes(read_table(spark, base, "stored_fact"), _batch(spark, base))


def warehouse_tables(spark: SparkSession, base: str) -> DataFrame:
    """The stored fact with the fixed schema (empty when absent)."""
    return stored_warehouse_in(spark, base).fact.select([f.name for f in FACT_SCHEMA.fields])


def run_replay_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed run in order on top of the stored tables; returns the last fact."""
    from rocznik.plans.replay import replay
    catalog, obs = _tables(spark, base)
    out_dir = out_dir or new_run_dir(spark, "run_replay_refresh")
    return replay(spark, obs, catalog, read_table(spark, base, "registry"), stored_warehouse_in(spark, base), out_dir).fact


def refresh_restart(spark: SparkSession, base: str, run_dir: str | None = None, stopped_after: str = "dim_area") -> DataFrame:
    """A full load stopped after ``stopped_after`` and started again in the same folder.

    The second start reuses the steps the first completed and ends with the
    tables an uninterrupted load gives.
    """
    catalog, staged = _staged(spark, base)
    run_dir = run_dir or new_run_dir(spark, "refresh_restart")
    registry = read_table(spark, base, "registry")
    refresh(spark, staged, registry, stored_warehouse_in(spark, base), catalog, run_dir, until=stopped_after)
    _, staged_again = _staged(spark, base)
    result = refresh(spark, staged_again, registry, stored_warehouse_in(spark, base), catalog, run_dir)
    return result.warehouse.fact


def warehouse_export(spark: SparkSession, base: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Full load, exported to a database; returns the fact as read back from it.

    Without ``url`` the export goes to an embedded in-memory Derby database,
    which only this Spark process can see; outside local sessions a ``url`` is needed.
    """
    import uuid

    from rocznik.sources import jdbc
    if url is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("warehouse_export needs the database's url: executors cannot share an in-memory database")
    catalog, staged = _staged(spark, base)
    result = refresh(spark, staged, read_table(spark, base, "registry"), stored_warehouse_in(spark, base), catalog,
                     new_run_dir(spark, "warehouse_export"))
    url = url or f"jdbc:derby:memory:rocznik{uuid.uuid4().hex[:12]};create=true"
    jdbc.export_warehouse(spark, result.warehouse, url, properties)
    back = jdbc.read_table(spark, url, "fact", properties)
    return back.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])
