"""Materialised steps of a job, so a stopped job can resume.

Each step writes its output to its own folder of the run.  Spark commits a
folder with a ``_SUCCESS`` marker only when every task finished, so a step
whose marker exists is complete and is read back instead of recomputed; a
step without it is written again from scratch, replacing any partial output.
Writing and re-reading also cuts the lineage between steps.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def step_done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def materialise(
    spark: SparkSession,
    run_dir: str,
    name: str,
    build: Callable[[], DataFrame],
    resume: bool = True,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Write ``build()`` to ``run_dir/name`` unless already complete, then read it back."""
    path = os.path.join(run_dir, name)
    if resume and step_done(spark, path):
        return spark.read.parquet(path)
    df = build()
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_manifest(spark: SparkSession, run_dir: str, name: str, record: dict) -> None:
    """Write a one-line JSON record (``_manifest`` marks a published run)."""
    _one_line(spark, record).write.mode("overwrite").text(os.path.join(run_dir, name))


def _one_line(spark: SparkSession, record: dict) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(F.lit(json.dumps(record, sort_keys=True, default=str)).alias("value"))


def read_manifest(spark: SparkSession, run_dir: str, name: str) -> dict | None:
    path = os.path.join(run_dir, name)
    if not step_done(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return json.loads(rows[0].value) if rows else None


def together(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that do not depend on each other at the same time, so a small one never waits for a large one."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


class CommitLog:
    """An append-only log of JSON records under one folder.

    Each record is a file of its own, which the file system shows whole or not
    at all, so appending a record is the one atomic act that publishes what it
    names.  An attempt that dies before leaves the log as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def append(self, record: dict) -> None:
        _one_line(self.spark, record).write.mode("append").text(self.folder)

    def read(self) -> DataFrame:
        """All records; empty when nothing was ever published."""
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).json(self.folder)


class VersionedTable:
    """A named table that is replaced as a whole: readers see the old version or the new one, never a part of either."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.log = CommitLog(spark, os.path.join(folder, "published"), "version INT, path STRING, report STRING")

    def _last(self):
        return self.log.read().orderBy(F.col("version").desc()).first()

    def replace(self, rows: DataFrame, report: Callable[[DataFrame], dict] = lambda written: {}) -> DataFrame:
        """Write ``rows`` as the next version and publish it with what ``report`` makes of the written rows."""
        last = self._last()
        path = os.path.join(self.folder, uuid.uuid4().hex)
        rows.write.parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path)
        self.log.append({"version": last.version + 1 if last else 1, "path": path, "report": json.dumps(report(written))})
        return written

    def read(self) -> DataFrame | None:
        last = self._last()
        return self.spark.read.parquet(last.path) if last else None

    def report(self) -> dict | None:
        """What the latest replacement reported."""
        last = self._last()
        return json.loads(last.report) if last else None
