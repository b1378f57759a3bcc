"""Landing jobs keep no more in memory or in a stream's state as the landing grows, and still end with the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rocznik import session
from rocznik.jobs import landing as landing_jobs
from rocznik.operators import landing
from rocznik.streaming import landing as stream_landing
from rocznik.tables import load_catalog
from tests import panel
from tests.support import data_dir, spark_rows


def _start_after_each(spark, folder, parts, start):
    """Land the parts one after another and start the stream anew after each."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
        start(spark.readStream.schema(part.schema).option("recursiveFileLookup", "true").parquet(folder))
    return spark.read.schema(parts[0].schema).option("recursiveFileLookup", "true").parquet(folder)


def _parts(spark):
    """Two runs, then a late repeat, a late value and a row without a year (all made up for the test)."""
    first = panel.observations(spark, panel.FIRST_LOAD)
    second = panel.observations(spark, panel.FIRST_LOAD[:9] + panel.SECOND_LOAD, run_id=3)
    late = panel.observations(spark, panel.SECOND_LOAD + [("B", 2022, "readers", "300")], run_id=2)
    no_year = [first.limit(1).withColumn("year", F.lit(None).cast("string")).withColumn("run_id", F.lit(r)).withColumn("value", F.lit(str(r)))
               for r in (1, 3)]
    return [first.unionByName(no_year[0]), second, late.unionByName(first.limit(5)).unionByName(no_year[1]), no_year[1]]


def test_streamed_dedup_needs_no_state(spark, tmp_path):
    out = str(tmp_path / "out")
    whole = _start_after_each(spark, str(tmp_path / "landed"), _parts(spark), lambda s: stream_landing.dedup_stream(s, out))
    want = landing.dedup(whole)
    assert spark_rows(stream_landing.dedup_view(spark, out, want.schema)) == spark_rows(want)
    appended = spark.read.parquet(f"{out}/distinct_rows").select(landing.DEDUP_COLUMNS)
    assert spark_rows(appended) == spark_rows(want.select(landing.DEDUP_COLUMNS))
    assert not [d for d, _, _ in os.walk(out) if os.path.basename(d) == "state"]


def test_streamed_revisions_need_no_state(spark, tmp_path):
    out, catalog = str(tmp_path / "out"), load_catalog(spark, data_dir("sf0.001"))
    whole = _start_after_each(spark, str(tmp_path / "landed"), _parts(spark), lambda s: stream_landing.revisions_stream(s, catalog, out))
    want = spark_rows(landing.revisions(landing.key_run_values(whole, catalog)))
    assert want and spark_rows(stream_landing.revisions_view(spark, out)) == want
    alerts = spark_rows(spark.read.parquet(f"{out}/alerts").drop("batch_id"))
    columns = stream_landing.REVISION_SCHEMA.names
    assert len(alerts) == len(set(alerts)) and set(spark_rows(landing.revisions(landing.key_run_values(whole, catalog)).select(columns))) <= set(alerts)
    assert not [d for d, _, _ in os.walk(out) if os.path.basename(d) == "state"]


def test_revisions_deal_a_longer_log_to_more_tasks_and_sort_it_once(spark, monkeypatch):
    monkeypatch.setattr(stream_landing, "TASK_VALUES", 3)
    rows = [(1, "A", 2020, 1, "5"), (1, "A", 2020, 2, None), (1, "A", 2020, 2, "7"), (1, "A", 2020, 2, "7"), (1, "A", 2020, 3, None),
            (1, None, None, 1, None), (1, None, None, 2, "4"), (1, "B", 2020, None, "1"), (1, "B", 2020, 2, "2")]
    values = spark.createDataFrame(rows, "variable_id INT, unit_id STRING, year SHORT, run_id INT, value STRING").withColumn(
        "value", F.col("value").cast("decimal(38,2)"))
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert stream_landing._by_key(values, len(rows)).rdd.getNumPartitions() == least
    dealt = stream_landing._by_key(values, 3 * (least + 5))
    assert dealt.rdd.getNumPartitions() == least + 5
    assert dealt.where("unit_id = 'A'").select(F.spark_partition_id()).distinct().count() == 1
    largest = stream_landing._largest(dealt)
    assert spark_rows(largest) == spark_rows(values.groupBy(*landing.KEY, "run_id").agg(F.max("value").alias("value")))
    revised = landing.revisions(largest)
    plan = revised._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("- Sort ") == 1
    assert spark_rows(revised.select("unit_id", "prev_run_id", "run_id", F.col("value").cast("int"))) == [
        ("A", 1, 2, 7), ("A", 2, 3, None), (None, 1, 2, 4)]


def test_dedup_deals_rows_to_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "SMALL_TASKS", session.SMALL_TASKS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    before = spark.conf.getAll
    assert len(landing_jobs.landing_dedup(spark, data_dir("sf0.001")).inputFiles()) > 1
    assert spark.conf.getAll == before
