"""Streaming jobs: each reads a landing table as a stream until caught up and returns its result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rocznik.plans.refresh import stored_warehouse_in
from rocznik.plans.replay import RunLoader
from rocznik.session import new_run_dir, with_small_tasks
from rocznik.streaming import landing as stream_landing
from rocznik.streaming import pages as stream_pages
from rocznik.streaming.logs import table_stream
from rocznik.tables import load_catalog, read_table


def stream_landing_dedup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_landing_dedup")
    stream_landing.dedup_stream(table_stream(with_small_tasks(spark), base, "observations"), out_dir)
    from rocznik.operators.landing import dedup
    return stream_landing.dedup_view(spark, out_dir, dedup(read_table(spark, base, "observations")).schema)


def stream_observation_latest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_observation_latest")
    stream_landing.latest_stream(table_stream(spark, base, "observations"), load_catalog(spark, base), out_dir)
    return stream_landing.latest_view(spark, out_dir)


def landing_stream_file_audit(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "landing_stream_file_audit")
    catalog = load_catalog(spark, base)
    stream_landing.audit_stream(table_stream(spark, base, "observations"), catalog, out_dir)
    return stream_landing.audit_view(spark, out_dir, catalog)


def stream_value_revisions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_value_revisions")
    stream_landing.revisions_stream(table_stream(with_small_tasks(spark), base, "observations"), load_catalog(spark, base), out_dir)
    return stream_landing.revisions_view(spark, out_dir)


def page_stream_flatten(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "page_stream_flatten")
    stream_pages.flatten_stream(table_stream(spark, base, "api_pages"), out_dir)
    return stream_pages.flatten_view(spark, out_dir)


def stream_crawl_completion(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_crawl_completion")
    stream_pages.crawl_completion_stream(table_stream(spark, base, "api_pages"), out_dir)
    return stream_pages.crawl_completion_view(spark, out_dir)


def landing_stream_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "landing_stream_refresh")
    loader = RunLoader(spark, load_catalog(spark, base), read_table(spark, base, "registry"),
                       stored_warehouse_in(spark, base), out_dir)
    return stream_landing.refresh_stream(table_stream(spark, base, "observations"), loader, os.path.join(out_dir, "stream")).fact
