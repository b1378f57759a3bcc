"""The load step on its own: the datasets that earlier fetches left in a folder update the warehouse.

The folder holds one dataset for each measure, ``file_stem=<stem>``, as
``replace_datasets`` writes them.  Fetches of different kinds may have written
them, so each is read with its own column types and conformed on its own.  A
measure without a dataset, or with an empty one, is skipped and reported; its
column is NULL in every fact row that the load touches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.functions.cleaning import year_int
from rocznik.operators.staging import measure_union
from rocznik.plans.extract import dataset_path
from rocznik.plans.refresh import RefreshResult, Warehouse, empty_staging, refresh
from rocznik.tables import Catalog, Measure


def _dataset(spark: SparkSession, landing_dir: str, measure: Measure) -> DataFrame | None:
    try:
        return spark.read.parquet(dataset_path(landing_dir, measure.file_stem))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None


def stage_files(spark: SparkSession, landing_dir: str, catalog: Catalog) -> tuple[DataFrame, list[str]]:
    """Every row of the measures' datasets in the staging schema, and the sources that have no dataset."""
    found = {m: _dataset(spark, landing_dir, m) for m in catalog.measures}
    frames = [
        rows.select(
            F.col("unit_id").cast("string").alias("unit_id"), F.col("unit_name").cast("string").alias("unit_name"),
            year_int(F.col("year")).alias("year"), F.col("value").cast("string").alias("value"),
            (F.col("area_code") if m.is_anchor else F.lit(None)).cast("string").alias("area_code"),
            F.lit(m.source).alias("source"),
        )
        for m, rows in found.items() if rows is not None
    ]
    absent = sorted(m.source for m, rows in found.items() if rows is None)
    return measure_union(frames) if frames else empty_staging(spark), absent


def load_files(spark: SparkSession, landing_dir: str, catalog: Catalog, registry: DataFrame, stored: Warehouse,
               run_dir: str) -> RefreshResult:
    """Load the folder's datasets on top of the stored tables, into ``run_dir``.

    The report gives the rows of every source, names those skipped, and tells
    absent datasets from empty ones.
    """
    staged, absent = stage_files(spark, landing_dir, catalog)
    return refresh(spark, staged, registry, stored, catalog, run_dir, extra_report={"absent": absent})
