"""Physical plans: filters reach the Parquet scan, no Python UDF or cartesian product, one shuffle per pivot."""

from __future__ import annotations

import contextlib
import io
import os
import uuid

import pytest

from rocznik.cli import JOBS
from rocznik.operators import fact as fact_ops
from rocznik.operators.staging import stage_latest
from rocznik.session import work_root
from rocznik.tables import load_catalog, read_table
from tests.support import data_dir

BATCH_JOBS = [
    "fact_pivot", "key_backfill", "fact_key_gate", "refresh_dropped_rows", "observation_latest", "value_revisions",
    "revision_summary", "landing_file_audit", "code_collisions", "regional_benchmark", "indicator_top_k",
    "rate_percentiles_approx", "year_over_year_change", "trend_rmse", "page_flatten", "area_labels",
    "upsert_change_report", "landing_hot_keys", "absolute_indicators",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_no_python_udf_or_cartesian_product(spark, job):
    plan = plan_of(JOBS[job](spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{job} plans {node}"


def test_staging_filters_reach_the_scan(spark):
    base = data_dir("sf0.001")
    plan = plan_of(stage_latest(read_table(spark, base, "observations"), load_catalog(spark, base)))
    scan = plan.split("(1) Scan parquet")[1].split("\n\n")[0]
    pushed = scan.split("PushedFilters:")[1].split("\n")[0]
    assert "run_id" in pushed and "variable_id" in pushed
    assert "fetched_at" not in scan.split("ReadSchema:")[1].split("\n")[0]


def test_pivot_shuffles_once(spark):
    base = data_dir("sf0.001")
    catalog = load_catalog(spark, base)
    path = os.path.join(work_root(spark), "plan_check", uuid.uuid4().hex)
    stage_latest(read_table(spark, base, "observations"), catalog).where("area_code IS NOT NULL").write.parquet(path)
    plan = plan_of(fact_ops.pivot_batch(spark.read.parquet(path), catalog))
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange (") == 1
    assert tree.count("HashAggregate (") == 2 and "hashpartitioning(area_code" in plan


def test_quarantine_reads_counts_once_for_each_column_type(spark):
    base = data_dir("sf0.001")
    catalog = load_catalog(spark, base)
    plan = plan_of(fact_ops.value_quarantine(stage_latest(read_table(spark, base, "observations"), catalog), catalog))
    assert plan.count("regexp_replace(") == len({m.fact_type for m in catalog.measures if m.is_count})


@pytest.mark.parametrize("job", ["fact_pivot", "fact_key_gate", "spot_check", "refresh_dropped_rows"])
def test_jobs_after_the_backfill_do_not_scan_the_landing_again(spark, job):
    plan = plan_of(JOBS[job](spark, data_dir("sf0.001")))
    assert "observations.parquet" not in plan and "backfilled" in plan
