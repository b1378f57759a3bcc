"""Streaming jobs fed file by file, out of order and with late repeats, end where the batch jobs end."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from rocznik.operators import landing
from rocznik.operators.chains import chain_audit
from rocznik.plans.extract import page_links
from rocznik.session import work_root
from rocznik.sources import pages as page_src
from rocznik.streaming import landing as stream_landing
from rocznik.streaming import pages as stream_pages
from rocznik.tables import load_catalog, read_table
from tests.support import data_dir, spark_rows


def _dir(spark, name):
    return os.path.join(work_root(spark), name, uuid.uuid4().hex)


def _land_in_order(spark, parts, folder):
    """Write each part as its own file, in arrival order."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture(scope="module")
def landed(spark):
    """Observations landed run by run, runs out of order, plus late copies of earlier rows."""
    base = data_dir("sf0.001")
    obs = read_table(spark, base, "observations")
    order = [3, 1, 2, 5, 4, 6, 9, 7, 8] + list(range(10, 25))
    parts = [obs.where(F.col("run_id") == r) for r in order]
    parts.append(obs.where(F.col("run_id") == 1).limit(50))
    parts.append(obs.where(F.col("run_id") == 3).limit(20))
    folder = _land_in_order(spark, parts, _dir(spark, "landed"))
    whole = spark.read.schema(obs.schema).option("recursiveFileLookup", "true").parquet(folder)
    return base, obs.schema, folder, whole


def test_stream_dedup_latest_revisions_audit(spark, landed):
    base, schema, folder, whole = landed
    catalog = load_catalog(spark, base)
    out = _dir(spark, "s_dedup")
    stream_landing.dedup_stream(_stream(spark, folder, schema), out)
    assert spark_rows(stream_landing.dedup_view(spark, out, landing.dedup(whole).schema)) == spark_rows(landing.dedup(whole))
    distinct = spark.read.parquet(os.path.join(out, "distinct_rows"))
    assert distinct.count() == landing.dedup(whole).count()

    out = _dir(spark, "s_latest")
    stream_landing.latest_stream(_stream(spark, folder, schema), catalog, out)
    assert spark_rows(stream_landing.latest_view(spark, out)) == spark_rows(landing.latest_values(whole, catalog))

    out = _dir(spark, "s_revisions")
    stream_landing.revisions_stream(_stream(spark, folder, schema), catalog, out)
    want = spark_rows(landing.revisions(landing.key_run_values(whole, catalog)))
    assert spark_rows(stream_landing.revisions_view(spark, out)) == want

    out = _dir(spark, "s_audit")
    stream_landing.audit_stream(_stream(spark, folder, schema), catalog, out)
    batch = landing.file_audit(whole, catalog).where(F.col("rows") > 0).drop("min_year", "max_year", "float_counts")
    assert spark_rows(stream_landing.audit_view(spark, out, catalog)) == spark_rows(batch)


def test_page_streams(spark):
    base = data_dir("sf0.001")
    pages = read_table(spark, base, "api_pages")
    # pages arrive in reverse order, every page twice, the second copy landed earlier
    earlier = pages.withColumn("page_id", F.col("page_id") + 100000).withColumn(
        "fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY"))
    parts = [pages.where(F.col("page_no") == n) for n in range(20, 0, -1)] + [earlier]
    folder = _land_in_order(spark, parts, _dir(spark, "pages_landed"))
    out = _dir(spark, "s_flatten")
    stream_pages.flatten_stream(_stream(spark, folder, pages.schema), out)
    whole = spark.read.schema(pages.schema).option("recursiveFileLookup", "true").parquet(folder)
    first = whole.groupBy("url").agg(F.min(F.struct("fetched_at", "page_id")).alias("f")).select(
        "url", F.col("f.page_id").alias("page_id"))
    want = page_src.flatten(page_src.parse_pages(whole.join(first, ["url", "page_id"], "left_semi")),
                            ["page_id", "variable_id"])
    assert spark_rows(stream_pages.flatten_view(spark, out)) == spark_rows(want)

    out = _dir(spark, "s_crawl")
    stream_pages.crawl_completion_stream(_stream(spark, folder, pages.schema), out)
    audit, _ = chain_audit(page_links(page_src.parse_pages(whole)))
    assert spark_rows(stream_pages.crawl_completion_view(spark, out)) == spark_rows(audit)
