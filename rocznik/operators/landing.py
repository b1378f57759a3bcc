"""The history of landed observations across fetch runs.

Every run re-fetches the whole history, so the same key (variable, unit,
year) recurs run after run; a few values are revised.  These operators
reduce a key's rows within a run to one value first (a map-side combined
aggregation, so a unit id holding many rows never lands whole in one task),
and only then compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rocznik.functions.cleaning import clean_by_kind, year_int
from rocznik.tables import Catalog

KEY = ["variable_id", "unit_id", "year"]
# Counts landed as floats for a whole run, such as 120.0.
FLOAT_COUNT = r"^[0-9]+\.0+$"


def catalogued(observations: DataFrame, catalog: Catalog) -> DataFrame:
    return observations.where(F.col("variable_id").isin(catalog.variable_ids))


def is_count(catalog: Catalog) -> Column:
    return F.col("variable_id").isin([m.variable_id for m in catalog.measures if m.is_count])


def cleaned_rows(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Catalogued rows with the integer year and the value cleaned by kind, DECIMAL(38,2)."""
    return catalogued(observations, catalog).select(
        "run_id", "variable_id", "unit_id", year_int(F.col("year")).alias("year"),
        clean_by_kind(F.col("value"), is_count(catalog)).alias("number"),
    )


def key_run_values(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per key and run carrying it: the largest cleaned value there (NULL if none readable)."""
    return cleaned_rows(observations, catalog).groupBy(*KEY, "run_id").agg(F.max("number").alias("value"))


def latest_values(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Per key: the latest run carrying it and that run's largest cleaned value.

    ``max(struct(run_id, number))`` orders by run first; within the run a
    readable value beats NULL.  One combinable aggregation, one shuffle.
    """
    rows = cleaned_rows(observations, catalog)
    best = rows.groupBy(*KEY).agg(F.max(F.struct("run_id", "number")).alias("_b"))
    return best.select(*KEY, F.col("_b.run_id").alias("run_id"), F.col("_b.number").alias("value"))


def revisions(key_runs: DataFrame) -> DataFrame:
    """Each key and run whose value differs (NULL-safely) from the key's previous run."""
    w = Window.partitionBy(*KEY).orderBy("run_id")
    prev = key_runs.withColumn("prev_run_id", F.lag("run_id").over(w)).withColumn("prev_value", F.lag("value").over(w))
    return prev.where(F.col("prev_run_id").isNotNull() & ~F.col("value").eqNullSafe(F.col("prev_value"))).select(
        *KEY, "prev_run_id", "run_id", "prev_value", "value"
    )


def run_pair_diff(key_runs: DataFrame, old_run: int, new_run: int) -> DataFrame:
    """Keys added, removed or changed from ``old_run`` to ``new_run``, in one aggregation."""
    pair = key_runs.where(F.col("run_id").isin(old_run, new_run))
    agg = pair.groupBy(*KEY).agg(
        F.max(F.when(F.col("run_id") == old_run, F.lit(True))).alias("_in_old"),
        F.max(F.when(F.col("run_id") == new_run, F.lit(True))).alias("_in_new"),
        F.max(F.when(F.col("run_id") == old_run, F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("run_id") == new_run, F.col("value"))).alias("new_value"),
    )
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed"))
    )
    return agg.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *KEY, "status", "old_value", "new_value"
    )


def revision_summary(key_runs: DataFrame) -> DataFrame:
    """Per run and variable: keys, keys new to the history, keys dropped since the variable's previous run, revisions."""
    runs = key_runs.select("variable_id", "run_id").distinct()
    wv = Window.partitionBy("variable_id").orderBy("run_id")
    var_runs = runs.withColumn("var_next_run", F.lead("run_id").over(wv))

    wk = Window.partitionBy(*KEY).orderBy("run_id")
    per_key = (
        key_runs.withColumn("_first", F.row_number().over(wk) == 1)
        .withColumn("_key_next", F.lead("run_id").over(wk))
        .withColumn("_prev_value", F.lag("value").over(wk))
        .withColumn("_has_prev", F.lag("run_id").over(wk).isNotNull())
        .join(var_runs, ["variable_id", "run_id"], "left")
    )
    here = per_key.groupBy("variable_id", "run_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_first")).alias("new_keys"),
        F.count_if(F.col("_has_prev") & ~F.col("value").eqNullSafe(F.col("_prev_value"))).alias("changed"),
    )
    dropped = per_key.where(
        F.col("var_next_run").isNotNull() & ~F.col("_key_next").eqNullSafe(F.col("var_next_run"))
    ).groupBy("variable_id", F.col("var_next_run").alias("run_id")).agg(F.count(F.lit(1)).alias("dropped_keys"))
    return here.join(dropped, ["variable_id", "run_id"], "left").select(
        "run_id", "variable_id", F.col("keys").cast("bigint").alias("keys"),
        F.col("new_keys").cast("bigint").alias("new_keys"),
        F.coalesce(F.col("dropped_keys"), F.lit(0)).cast("bigint").alias("dropped_keys"),
        F.col("changed").cast("bigint").alias("changed"),
    )


def file_audit(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Per landed run and catalogued variable: rows, units, years, float-written counts, unreadable values, fetch times.

    A catalogued variable missing from a run still gets a row, with 0 rows.
    """
    rows = catalogued(observations, catalog)
    agg = rows.groupBy("run_id", "variable_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unit_id").alias("units"),
        F.min(year_int(F.col("year"))).alias("min_year"),
        F.max(year_int(F.col("year"))).alias("max_year"),
        F.count_if(F.coalesce(F.col("value").rlike(FLOAT_COUNT), F.lit(False))).alias("float_counts"),
        F.count_if(F.col("value").isNull() | ~F.col("value").rlike("[0-9]")).alias("unreadable"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    grid = observations.select("run_id").distinct().select(
        "run_id", F.explode(F.array(*[F.lit(v) for v in catalog.variable_ids])).alias("variable_id")
    )
    return grid.join(agg, ["run_id", "variable_id"], "left").select(
        "run_id", F.col("variable_id").cast("int").alias("variable_id"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        "min_year", "max_year",
        F.coalesce(F.col("float_counts"), F.lit(0)).cast("bigint").alias("float_counts"),
        F.coalesce(F.col("unreadable"), F.lit(0)).cast("bigint").alias("unreadable"),
        "first_fetch", "last_fetch",
    )


DEDUP_COLUMNS = ["run_id", "variable_id", "unit_id", "unit_name", "year", "value", "area_code"]


def dedup(observations: DataFrame) -> DataFrame:
    """One row per group of rows equal in all columns but fetched_at: earliest landing and copies."""
    return observations.groupBy(*DEDUP_COLUMNS).agg(
        F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("copies")
    )


def hot_keys(observations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` unit ids with the most rows, their share of all rows and distinct names.

    Rows are first counted per (unit id, name), so the hottest unit id sends
    one partial count per task and name through the shuffle.
    """
    per_name = observations.groupBy("unit_id", "unit_name").agg(F.count(F.lit(1)).alias("n"))
    per_unit = per_name.groupBy("unit_id").agg(F.sum("n").alias("rows"), F.count("unit_name").alias("names"))
    total = observations.count()
    top = per_unit.orderBy(F.col("rows").desc(), F.col("unit_id").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("unit_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "unit_id", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"), F.col("names").cast("bigint").alias("names"),
    )


def approx_units(observations: DataFrame, catalog: Catalog, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct unit ids per run and variable."""
    return catalogued(observations, catalog).groupBy("run_id", "variable_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("unit_id", rsd).alias("units_est")
    )
