"""From landed observations to the long staging table.

A full load stages, for each catalogued variable, the rows of its latest fetch
run: one long table of (unit_id, unit_name, year, value, area_code, source)
with values kept as landed text and codes kept on anchor rows only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rocznik.functions.cleaning import year_int
from rocznik.tables import Catalog


def latest_runs(observations: DataFrame, catalog: Catalog) -> dict[int, int]:
    """Largest run_id of each catalogued variable that has rows.

    The result has at most one row per catalogued variable, so it is read to
    the driver and turned into a filter the Parquet scan can use.
    """
    rows = (
        observations.where(F.col("variable_id").isin(catalog.variable_ids))
        .groupBy("variable_id")
        .agg(F.max("run_id").alias("run_id"))
        .collect()
    )
    return {int(r.variable_id): int(r.run_id) for r in rows}


def run_filter(runs: Mapping[int, int]) -> Column:
    """Rows of the given (variable_id -> run_id) pairs."""
    cond = F.lit(False)
    for variable_id, run_id in sorted(runs.items()):
        cond = cond | ((F.col("variable_id") == variable_id) & (F.col("run_id") == run_id))
    return cond


def source_tag(catalog: Catalog) -> Column:
    """The staging tag of each catalogued variable id."""
    expr = None
    for m in catalog.measures:
        cond = F.col("variable_id") == m.variable_id
        expr = F.when(cond, F.lit(m.source)) if expr is None else expr.when(cond, F.lit(m.source))
    return expr


def conform(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Conform catalogued observation rows to the staging schema (plus variable_id).

    Values stay text as landed; the year becomes a SMALLINT; the code is kept
    on anchor rows only.
    """
    anchor = catalog.anchor.variable_id
    return observations.where(F.col("variable_id").isin(catalog.variable_ids)).select(
        F.col("variable_id"),
        F.col("unit_id").cast("string").alias("unit_id"),
        F.col("unit_name").cast("string").alias("unit_name"),
        year_int(F.col("year")).alias("year"),
        F.col("value").cast("string").alias("value"),
        F.when(F.col("variable_id") == anchor, F.col("area_code").cast("string")).alias("area_code"),
        source_tag(catalog).alias("source"),
    )


STAGING_COLUMNS = ["unit_id", "unit_name", "year", "value", "area_code", "source"]


def stage_runs(observations: DataFrame, catalog: Catalog, runs: Mapping[int, int]) -> DataFrame:
    """Staging rows of the given run of each variable; variables without a run are skipped."""
    if not runs:
        return conform(observations.where(F.lit(False)), catalog).select(STAGING_COLUMNS)
    return conform(observations.where(run_filter(runs)), catalog).select(STAGING_COLUMNS)


def stage_latest(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Staging of a full load: each catalogued variable's rows of its latest run."""
    return stage_runs(observations, catalog, latest_runs(observations, catalog))


def stage_run(observations: DataFrame, catalog: Catalog, run_id: int) -> DataFrame:
    """Staging of one fetch run: every catalogued variable that run carries."""
    return conform(observations.where(F.col("run_id") == run_id), catalog).select(STAGING_COLUMNS)


def measure_union(frames: list[DataFrame]) -> DataFrame:
    """Stack conformed per-measure frames into one long table, keeping duplicates."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def stage_by_measure(observations: DataFrame, catalog: Catalog, runs: Mapping[int, int]) -> DataFrame:
    """Staging built as one conformed frame per measure, then stacked.

    Each measure's frame is cast on its own before the union, so a source whose
    values landed as numbers can never reformat another source's text.
    """
    frames = []
    for m in catalog.measures:
        if m.variable_id not in runs:
            continue
        rows = observations.where((F.col("variable_id") == m.variable_id) & (F.col("run_id") == runs[m.variable_id]))
        frames.append(
            rows.select(
                F.lit(m.source).alias("source"),
                F.col("unit_id").cast("string").alias("unit_id"),
                F.col("unit_name").cast("string").alias("unit_name"),
                year_int(F.col("year")).alias("year"),
                F.col("value").cast("string").alias("value"),
                (F.col("area_code").cast("string") if m.is_anchor else F.lit(None).cast("string")).alias("area_code"),
            )
        )
    if not frames:
        empty = observations.where(F.lit(False))
        return empty.select(
            F.lit(None).cast("string").alias("source"), "unit_id", "unit_name",
            year_int(F.col("year")).alias("year"), "value", F.col("area_code").cast("string"),
        )
    return measure_union(frames)
