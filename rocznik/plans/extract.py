"""The extract: landed pages of complete crawls become per-measure datasets.

The links between pages (without bodies) are walked to a verdict per crawl, and
all pages of the complete crawls of catalogued variables are flattened.  Each
measure's rows are written as its own dataset under the landing folder (a
``file_stem=<stem>`` partition), replacing only the measures written in this run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rocznik.operators.chains import chain_audit
from rocznik.operators.joins import fits_broadcast, lookup_join
from rocznik.plans.steps import materialise
from rocznik.sources import pages as page_src
from rocznik.tables import Catalog

EXTRACT_COLUMNS = ["variable_id", "unit_id", "unit_name", "year", "value", "area_code"]
LANDED_SCHEMA = T.StructType([
    T.StructField("variable_id", T.IntegerType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("unit_name", T.StringType()),
    T.StructField("year", T.ShortType()),
    T.StructField("value", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("file_stem", T.StringType()),
])


def page_links(parsed: DataFrame) -> DataFrame:
    """One row per (crawl, url) with the link metadata the walk needs; no bodies."""
    return page_src.distinct_urls(parsed).select(
        "crawl", "url", "page_id", "variable_id", "page_no", "readable", "next_url"
    )


def crawl_walk(spark: SparkSession, api_pages: DataFrame, run_dir: str, resume: bool = True):
    """Parsed pages, the per-crawl audit and the walk positions, materialised in ``run_dir``."""
    parsed = page_src.parse_pages(api_pages)
    links = materialise(spark, run_dir, "page_links", lambda: page_links(parsed), resume)
    audit, positions = chain_audit(links)
    audit = materialise(spark, run_dir, "crawl_audit", lambda: audit, resume)
    positions = materialise(spark, run_dir, "page_positions", lambda: positions, resume)
    return parsed, links, audit, positions


def extract(spark: SparkSession, api_pages: DataFrame, catalog: Catalog, run_dir: str,
            first_year: int = 1999, resume: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rows of complete crawls of catalogued variables, and the crawl audit.

    The rows are materialised in ``run_dir``; unreadable pages are written
    beside them as a quarantine.
    """
    _, links, audit, _ = crawl_walk(spark, api_pages, run_dir, resume)
    materialise(spark, run_dir, "unreadable_pages", lambda: page_src.unreadable(api_pages), resume)
    complete = audit.where((F.col("verdict") == "complete") & F.col("variable_id").isin(catalog.variable_ids))
    # Pages are chosen by id before they are parsed, so no parsed document is shuffled.
    chosen = links.join(F.broadcast(complete.select("crawl")) if fits_broadcast(complete) else complete.select("crawl"),
                        "crawl", "left_semi").select("page_id")

    def rows() -> DataFrame:
        flat = page_src.flatten(page_src.parse_pages(lookup_join(api_pages, chosen, ["page_id"], "left_semi")), ["variable_id"])
        scoped = page_src.in_scope(flat, catalog.variable_ids, first_year)
        return page_src.with_anchor_codes(scoped, catalog.anchor.variable_id).select(EXTRACT_COLUMNS)

    return materialise(spark, run_dir, "extracted", rows, resume), audit


def stem_of(catalog: Catalog) -> Column:
    """The dataset name of each catalogued variable id."""
    stems = F.create_map(*[x for m in catalog.measures for x in (F.lit(m.variable_id), F.lit(m.file_stem))])
    return stems[F.col("variable_id")]


def replace_datasets(rows: DataFrame, landing_dir: str, stems: list[str]) -> None:
    """Replace the datasets named in ``stems`` by the rows of their ``file_stem``; other datasets stay.

    A dataset without rows becomes an empty one.  Rows are dealt out by
    measure, and Spark splits a large measure over as many tasks as its size
    asks for, so no task writes more than one portion.
    """
    (rows.hint("rebalance", "file_stem").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_stem").parquet(landing_dir))
    filled = {r.file_stem for r in rows.select("file_stem").distinct().collect()}
    for stem in sorted(set(stems) - filled):
        rows.drop("file_stem").limit(0).coalesce(1).write.mode("overwrite").parquet(dataset_path(landing_dir, stem))


def dataset_path(landing_dir: str, stem: str) -> str:
    return os.path.join(landing_dir, f"file_stem={stem}")


def write_landing(rows: DataFrame, audit: DataFrame, catalog: Catalog, landing_dir: str) -> list[str]:
    """Write the dataset of every measure with a complete crawl, also where it has no row in scope; returns their names."""
    complete = audit.where("verdict = 'complete'").select("variable_id").distinct().where(F.col("variable_id").isin(catalog.variable_ids))
    stems = sorted(catalog.by_variable(r.variable_id).file_stem for r in complete.collect())
    replace_datasets(rows.withColumn("file_stem", stem_of(catalog)), landing_dir, stems)
    return stems


def read_landing(spark: SparkSession, landing_dir: str, stems: list[str]) -> DataFrame:
    """The landed datasets of the given measures, with their ``file_stem``."""
    if not stems:
        return spark.createDataFrame([], LANDED_SCHEMA)
    paths = [dataset_path(landing_dir, s) for s in stems]
    return spark.read.schema(LANDED_SCHEMA).option("basePath", landing_dir).parquet(*paths)


def staging_from_landing(landed: DataFrame, catalog: Catalog) -> DataFrame:
    """Landed extract rows in the staging schema: source tag, code on anchor rows only."""
    tags = F.create_map(*[x for m in catalog.measures for x in (F.lit(m.variable_id), F.lit(m.source))])
    anchor = catalog.anchor.variable_id
    return landed.where(F.col("variable_id").isin(catalog.variable_ids)).select(
        "unit_id", "unit_name", F.col("year").cast("smallint").alias("year"), "value",
        F.when(F.col("variable_id") == anchor, F.col("area_code")).alias("area_code"),
        tags[F.col("variable_id")].alias("source"),
    )
