"""Many fetch runs loaded at once, with the result of loading them one by one.

Loading runs r1 < r2 < ... one after another only ever grows the unit map
and the dimensions, and replaces whole fact rows for the keys a run's batch
touches.  So the state after run r can be stated without a loop:

* a unit id absent from the stored map is mapped from the first run whose
  anchor rows give it a code (the smallest code of that run), and from then on;
* a row's NULL code is filled only by a mapping that exists by its own run;
* a row reaches its run's batch when its code is a stored area or a register
  code (its own run then puts that code in the area dimension);
* each run's batch is its kept rows pivoted per (code, year), and the fact
  row of a key is the batch row of the latest run that touched it, else the
  stored row.

One pass over all runs' rows gives the final tables and their history: map,
areas and years with the run that brought each row, and every state of every
fact row with the runs it stood for.  ``as_of`` reads the tables as they stood
after any run from these.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rocznik.operators import fact as fact_ops
from rocznik.operators.joins import lookup_join
from rocznik.operators.keys import code_present, register_codes
from rocznik.functions.cleaning import year_int
from rocznik.operators.staging import source_tag
from rocznik.operators.quality import violation_counts
from rocznik.plans.refresh import CheckFailed, Warehouse, published_warehouse
from rocznik.plans.steps import materialise, path_exists, read_manifest, together, write_manifest
from rocznik.tables import FACT_KEYS, MEASURES, Catalog


def load_runs(spark: SparkSession, observations: DataFrame, catalog: Catalog, registry: DataFrame,
              stored: Warehouse, runs: list[int], out_dir: str, resume: bool = True) -> Warehouse:
    """Apply ``runs`` in ascending order on top of ``stored``; writes final tables and their history to ``out_dir``.

    The final tables are checked and the folder is published with a manifest;
    a folder already published is read back instead of loaded again.
    """
    runs = sorted(runs)
    if resume and read_manifest(spark, out_dir, "_manifest") is not None:
        return published_warehouse(spark, out_dir)
    resume = resume and path_exists(spark, out_dir)
    staged = materialise(
        spark, out_dir, "staging", lambda: conform_with_runs(observations.where(F.col("run_id").isin(runs)), catalog),
        resume,
    )
    anchor = catalog.anchor.source

    # Unit ids new to the map, with the run that first maps them.
    firsts = (
        staged.where((F.col("source") == anchor) & code_present())
        .groupBy("unit_id").agg(F.min(F.struct("run_id", "area_code")).alias("_f"))
        .select("unit_id", F.col("_f.run_id").alias("since"), F.col("_f.area_code").alias("area_code"))
        .join(stored.unit_map.select("unit_id"), "unit_id", "left_anti")
    )
    mapping = materialise(
        spark, out_dir, "mapping",
        lambda: stored.unit_map.select("unit_id", "area_code", F.lit(None).cast("int").alias("since"))
        .unionByName(firsts),
        resume,
    )
    mapped = mapping.select("unit_id", F.col("area_code").alias("_mapped"), F.col("since").alias("_since"))
    backfilled = materialise(
        spark, out_dir, "backfilled",
        lambda: lookup_join(staged, mapped, ["unit_id"], "left").select(
            "run_id", "unit_id", "year", "value", "source",
            F.coalesce(
                F.col("area_code"),
                F.when(F.col("_since").isNull() | (F.col("_since") <= F.col("run_id")), F.col("_mapped")),
            ).alias("area_code"),
        ),
        resume,
    )

    # Area codes and staged years with the run that first brought them; NULL for those stored before.
    registered = register_codes(registry).select("area_code").distinct()
    observed = backfilled.where(F.col("area_code").isNotNull()).groupBy("area_code").agg(F.min("run_id").alias("since"))
    new_years = staged.where(F.col("year").isNotNull()).groupBy("year").agg(F.min("run_id").alias("since"))
    areas, years = together(
        spark,
        lambda: materialise(spark, out_dir, "areas", lambda: _with_since(
            stored.dim_area, observed.join(registered, "area_code", "left_semi"), "area_code"), resume),
        lambda: materialise(spark, out_dir, "years", lambda: _with_since(stored.dim_year, new_years, "year"), resume),
    )
    kept = lookup_join(backfilled.where(code_present()), areas.select("area_code"), ["area_code"], "left_semi")
    batches = materialise(
        spark, out_dir, "batches",
        lambda: fact_ops.pivot_batch(kept.withColumnRenamed("run_id", "_run"), catalog, ["_run"])
        .withColumnRenamed("_run", "run_id"),
        resume,
    )
    states = materialise(spark, out_dir, "fact_states", lambda: fact_states(stored.fact, batches), resume)

    final = Warehouse(*together(
        spark,
        lambda: materialise(spark, out_dir, "unit_map", lambda: mapping.select("unit_id", "area_code"), resume),
        lambda: materialise(spark, out_dir, "dim_area", lambda: areas.select("area_code"), resume),
        lambda: materialise(spark, out_dir, "dim_year", lambda: years.select("year").orderBy("year"), resume),
        lambda: materialise(spark, out_dir, "fact", lambda: states.where("until_run IS NULL").select(FACT_KEYS + MEASURES),
                            resume, ["year", "area_code"]),
    ))
    figures = check_figures(final)
    if figures.get("key_violations") or figures.get("foreign_key_violations"):
        raise CheckFailed(f"load of runs {runs} in {out_dir}: {figures}")
    write_manifest(spark, out_dir, "_manifest", {"runs": runs, **figures})
    return final


def _with_since(stored: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Stored keys with a NULL ``since``, and the found ones that are not stored."""
    return stored.select(key, F.lit(None).cast("int").alias("since")).unionByName(
        found.select(key, "since").join(stored.select(key), key, "left_anti"))


def as_of(spark: SparkSession, out_dir: str, run_id: int | None) -> Warehouse:
    """The tables in ``out_dir`` as they stood after the load of ``run_id``; None means before the first load."""
    table = lambda name: spark.read.parquet(os.path.join(out_dir, name))
    there = lambda since: F.col(since).isNull() if run_id is None else F.col(since).isNull() | (F.col(since) <= run_id)
    states = table("fact_states").where(there("since_run"))
    stands = F.col("until_run").isNull() | (F.lit(True) if run_id is None else F.col("until_run") > run_id)
    return Warehouse(
        table("mapping").where(there("since")).select("unit_id", "area_code"),
        table("areas").where(there("since")).select("area_code"),
        table("years").where(there("since")).select("year"),
        states.where(stands).select(FACT_KEYS + MEASURES),
    )


def conform_with_runs(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Catalogued rows in the staging schema, with their run_id."""
    anchor = catalog.anchor.variable_id
    return rows.where(F.col("variable_id").isin(catalog.variable_ids)).select(
        F.col("run_id").cast("int").alias("run_id"),
        F.col("unit_id").cast("string").alias("unit_id"),
        F.col("unit_name").cast("string").alias("unit_name"),
        year_int(F.col("year")).alias("year"),
        F.col("value").cast("string").alias("value"),
        F.when(F.col("variable_id") == anchor, F.col("area_code").cast("string")).alias("area_code"),
        source_tag(catalog).alias("source"),
    )


def fact_states(stored_fact: DataFrame, batches: DataFrame) -> DataFrame:
    """Every state of every fact row, with the run that brought it and the run that replaced it.

    A row stored before the first run has a NULL ``since_run``; a state that
    still stands has a NULL ``until_run``.  A run that leaves all measures of a
    key as they were starts no new state.  A key has at most one row for each
    run, so no window holds more rows than there are runs.
    """
    rows = stored_fact.select(*FACT_KEYS, F.lit(None).cast("int").alias("since_run"), *MEASURES).unionByName(
        batches.select(*FACT_KEYS, F.col("run_id").alias("since_run"), *MEASURES))
    in_time = Window.partitionBy(*FACT_KEYS).orderBy(F.col("since_run").asc_nulls_first())
    measures = F.struct(*MEASURES)
    starts = rows.withColumn("_before", F.lag(measures).over(in_time)).where(~measures.eqNullSafe(F.col("_before")))
    return starts.withColumn("until_run", F.lead("since_run").over(in_time)).select(
        *FACT_KEYS, "since_run", "until_run", *MEASURES)


def check_figures(w: Warehouse) -> dict:
    """Fact rows and key and foreign key violations of a warehouse, in one job."""
    rows = w.fact.groupBy(F.lit("fact_rows").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    return {r.name: r.n for r in rows.unionByName(violation_counts(w.unit_map, w.dim_area, w.dim_year, w.fact)).collect()}
