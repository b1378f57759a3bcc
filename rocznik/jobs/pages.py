"""Jobs on landed API pages: scan, flatten, chain audit, extract and the whole run."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.operators.chains import chain_audit
from rocznik.plans import extract as ex
from rocznik.plans.refresh import refresh, stored_warehouse_in
from rocznik.session import new_run_dir, work_root
from rocznik.sources import pages as page_src
from rocznik.tables import load_catalog, read_table


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_pages")


def page_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every landed page with its readability and body counts; unreadable pages are quarantined."""
    pages = _pages(spark, base)
    page_src.unreadable(pages).write.parquet(os.path.join(new_run_dir(spark, "page_scan"), "unreadable_pages"))
    return page_src.scan(pages)


def page_flatten(spark: SparkSession, base: str) -> DataFrame:
    return page_src.flatten(page_src.parse_pages(_pages(spark, base)))


def extract_scope(spark: SparkSession, base: str, first_year: int = 1999) -> DataFrame:
    catalog = load_catalog(spark, base)
    return page_src.in_scope(page_flatten(spark, base), catalog.variable_ids, first_year)


def page_chain_audit(spark: SparkSession, base: str) -> DataFrame:
    run_dir = new_run_dir(spark, "page_chain_audit")
    return ex.crawl_walk(spark, _pages(spark, base), run_dir)[2]


def page_chain_order(spark: SparkSession, base: str) -> DataFrame:
    run_dir = new_run_dir(spark, "page_chain_order")
    _, links, _, positions = ex.crawl_walk(spark, _pages(spark, base), run_dir)
    reached = positions.groupBy("crawl").agg(F.count(F.lit(1)).alias("reached"))
    return links.join(positions, ["crawl", "url"], "left").join(reached, "crawl", "left").select(
        "crawl", "url", "page_id", "page_no", "position",
        F.coalesce(F.col("reached"), F.lit(0)).cast("int").alias("reached"),
    )


def landing_extract(spark: SparkSession, base: str, landing_dir: str | None = None) -> DataFrame:
    """Extract complete crawls into one landed dataset per measure; returns the rows written."""
    catalog = load_catalog(spark, base)
    run_dir = new_run_dir(spark, "landing_extract")
    rows, audit = ex.extract(spark, _pages(spark, base), catalog, run_dir)
    landing_dir = landing_dir or os.path.join(work_root(spark), "landing")
    stems = ex.write_landing(rows, audit, catalog, landing_dir)
    return ex.read_landing(spark, landing_dir, stems).select(ex.EXTRACT_COLUMNS)


def trial_extract(spark: SparkSession, base: str, max_pages: int = 3, first_year: int = 1999) -> DataFrame:
    """The first ``max_pages`` pages of every catalogued crawl, whatever its verdict."""
    catalog = load_catalog(spark, base)
    pages = _pages(spark, base)
    page_src.unreadable(pages).write.parquet(os.path.join(new_run_dir(spark, "trial_extract"), "unreadable_pages"))
    parsed = page_src.parse_pages(pages.where(F.col("page_no").between(1, max_pages)))
    flat = page_src.flatten(page_src.distinct_urls(parsed), ["variable_id"])
    scoped = page_src.in_scope(flat, catalog.variable_ids, first_year)
    return page_src.with_anchor_codes(scoped, catalog.anchor.variable_id).select(ex.EXTRACT_COLUMNS)


def pages_to_warehouse(spark: SparkSession, base: str, landing_dir: str | None = None) -> DataFrame:
    """Extract, then load the warehouse from the landed datasets; the load waits for the whole extract."""
    catalog = load_catalog(spark, base)
    run_dir = new_run_dir(spark, "pages_to_warehouse")
    started = time.time()
    rows, audit = ex.extract(spark, _pages(spark, base), catalog, os.path.join(run_dir, "extract"))
    landing_dir = landing_dir or os.path.join(run_dir, "landing")
    stems = ex.write_landing(rows, audit, catalog, landing_dir)
    extract_seconds = time.time() - started
    staged = ex.staging_from_landing(ex.read_landing(spark, landing_dir, stems), catalog)
    loaded = time.time()
    result = refresh(
        spark, staged, read_table(spark, base, "registry"), stored_warehouse_in(spark, base), catalog,
        os.path.join(run_dir, "load"),
        extra_report={"extract_seconds": round(extract_seconds, 3), "landed_measures": stems},
    )
    result.report["load_seconds"] = round(time.time() - loaded, 3)
    return result.warehouse.fact
