"""Intermediate results in the session's shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import rocznik

from rocznik.session import new_run_dir, work_root


def find_package(spark: SparkSession) -> SparkSession:
    """Let Python workers look for this package where the calling program found it.

    Enough for local sessions and shared installations; elsewhere pass the package with --py-files.
    """
    here = os.path.dirname(os.path.dirname(os.path.abspath(rocznik.__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if here not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([here, *filter(None, paths)])
    return spark


def saved(frame: DataFrame) -> DataFrame:
    """The frame, checkpointed: for narrow results that later steps read again."""
    work_root(frame.sparkSession)  # names the folder where a local session has none
    return frame.checkpoint()


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """The frame, written as compressed Parquet and read again: for results as large as the corpus."""
    path = new_run_dir(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    back = spark.read.schema(frame.schema).parquet(path)
    back.written_to = path
    return back


def discard(frame: DataFrame) -> None:
    """Removes what `written` wrote for this frame, once no later result is computed from it."""
    path = frame.sparkSession._jvm.org.apache.hadoop.fs.Path(frame.written_to)
    path.getFileSystem(frame.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
