"""Streaming sources and per-batch logs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rocznik.tables import table_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder in whatever file system Spark finds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(found).isDirectory()


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` as a stream, whether it is a folder of files or one file."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a stream with an available-now trigger and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class BatchLog:
    """A table written one partition per micro-batch (``batch_id=<n>``).

    Writing a batch replaces only its own partition, so a batch replayed
    after a failure leaves the same rows as its first attempt.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select([f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            os.path.join(self.path, f"batch_id={batch_id}")
        )

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            df = spark.read.schema(full).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return spark.createDataFrame([], full)
        return df if before is None else df.where(F.col("batch_id") < before)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
