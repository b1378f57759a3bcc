"""Session settings and the shared work folder.

Jobs write intermediate and published tables under the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage; only a local session without it gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and ANSI casts (bad casts raise unless try_cast is used).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rocznik",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and small runs; the UI stays off.

    Without ``checkpoint_dir`` the session gets a fresh private work folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="rocznik-"))
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Tasks of aggregations over raw landed rows keep most of what they read in memory.  Landed files are
# packed so tightly that a task of the usual size would hold tens of millions of rows.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


# Rows handed to Python at once where each comes back many times larger, as texts do with all their ids.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def _beside(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    beside = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if beside.conf.isModifiable(key):
            beside.conf.set(key, value)
    return beside


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` with the same settings, but for smaller tasks; ``spark`` itself stays as it is."""
    return _beside(spark, SMALL_TASKS)


def with_small_batches(spark: SparkSession) -> SparkSession:
    """As ``with_small_tasks``, for fewer rows in Python at once."""
    return _beside(spark, SMALL_BATCHES)


# Private work folders of local sessions started without spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, set on the
    session so later calls agree.  A cluster session without it is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="rocznik-")
            spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "_rdd_checkpoints"))
        root = _LOCAL_ROOTS[app]
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, unique under the work root."""
    return os.path.join(work_root(spark), job, uuid.uuid4().hex)
