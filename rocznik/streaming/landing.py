"""Streaming jobs over landed observations: dedup, latest values, file audit, revisions."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rocznik.operators import landing
from rocznik.operators.landing import DEDUP_COLUMNS, KEY
from rocznik.plans.refresh import Warehouse
from rocznik.session import with_small_tasks
from rocznik.streaming.logs import BatchLog, latest_per_key, run_until_caught_up
from rocznik.tables import Catalog


def _ck(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "_checkpoints", name)


def _log_schema(df: DataFrame) -> T.StructType:
    return df.schema


def _same(columns: list[str], prefix: str) -> Column:
    """Each column equals the one with the prefix, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in columns])


# -- repeated rows --------------------------------------------------------------

def _dedup_logs(out_dir: str, schema: T.StructType) -> tuple[BatchLog, BatchLog]:
    return BatchLog(os.path.join(out_dir, "distinct_rows"), schema), BatchLog(os.path.join(out_dir, "repeats"), schema)


def dedup_stream(stream: DataFrame, out_dir: str) -> None:
    """Append each new distinct landed row once to ``distinct_rows``, and what repeats an earlier batch to ``repeats``.

    A batch is reduced to its own distinct rows, which are then looked up among
    those of all earlier batches, so a repeat arriving however late produces no
    second row and no row is ever dropped for lateness.  Repeats share their
    run, so only rows of the batch's runs are read again.
    """
    distinct, repeats = _dedup_logs(out_dir, landing.dedup(stream).schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = landing.dedup(batch)
        if batch_id == 0:
            distinct.write(found, batch_id)
            return
        found = found.persist()
        first, last = found.agg(F.min("run_id"), F.max("run_id")).first()
        earlier = distinct.read(batch.sparkSession, before=batch_id).where(
            F.col("run_id").isNull() | F.col("run_id").between(first, last)
        ).select([F.col(c).alias(f"_e_{c}") for c in DEDUP_COLUMNS])
        distinct.write(found.join(earlier, _same(DEDUP_COLUMNS, "_e_"), "left_anti"), batch_id)
        repeats.write(found.join(earlier, _same(DEDUP_COLUMNS, "_e_"), "left_semi"), batch_id)
        found.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(merge), _ck(out_dir, "distinct_rows"))


def dedup_view(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """One row per group of repeats, with its earliest landing and its copies in all batches."""
    distinct, repeats = [log.read(spark).drop("batch_id") for log in _dedup_logs(out_dir, schema)]
    if repeats.isEmpty():
        return distinct
    return distinct.unionByName(repeats).groupBy(*DEDUP_COLUMNS).agg(
        F.min("fetched_at").alias("fetched_at"), F.sum("copies").alias("copies"))


# -- latest value per key -----------------------------------------------------------

LATEST_SCHEMA = T.StructType([
    T.StructField("variable_id", T.IntegerType()), T.StructField("unit_id", T.StringType()),
    T.StructField("year", T.ShortType()), T.StructField("run_id", T.IntegerType()),
    T.StructField("value", T.DecimalType(38, 2)),
])


def latest_stream(stream: DataFrame, catalog: Catalog, out_dir: str) -> None:
    """Keep the latest run's largest value per key; an older run never replaces a newer one.

    The state store holds ``max(struct(run_id, value))`` per key; each batch
    writes the keys it changed.
    """
    best = landing.latest_values(stream, catalog)
    log = BatchLog(os.path.join(out_dir, "latest"), LATEST_SCHEMA)
    run_until_caught_up(best.writeStream.outputMode("update").foreachBatch(log.write), _ck(out_dir, "latest"))


def latest_view(spark: SparkSession, out_dir: str) -> DataFrame:
    log = BatchLog(os.path.join(out_dir, "latest"), LATEST_SCHEMA).read(spark)
    best = log.groupBy(*KEY).agg(F.max(F.struct("run_id", "value")).alias("_b"))
    return best.select(*KEY, F.col("_b.run_id").alias("run_id"), F.col("_b.value").alias("value"))


# -- file audit ---------------------------------------------------------------

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.IntegerType()), T.StructField("variable_id", T.IntegerType()),
    T.StructField("rows", T.LongType()), T.StructField("unreadable", T.LongType()),
    T.StructField("first_fetch", T.TimestampType()), T.StructField("last_fetch", T.TimestampType()),
])


def audit_stream(stream: DataFrame, catalog: Catalog, out_dir: str) -> None:
    """Rows, unreadable values and fetch times per run and variable, plus each distinct unit once."""
    rows = landing.catalogued(stream, catalog)
    units = rows.select("run_id", "variable_id", "unit_id").dropDuplicates()
    run_until_caught_up(
        units.writeStream.format("parquet").option("path", os.path.join(out_dir, "units")), _ck(out_dir, "units")
    )
    agg = rows.groupBy("run_id", "variable_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull() | ~F.col("value").rlike("[0-9]")).alias("unreadable"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
    )
    log = BatchLog(os.path.join(out_dir, "audit"), AUDIT_SCHEMA)
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(log.write), _ck(out_dir, "audit"))


def audit_view(spark: SparkSession, out_dir: str, catalog: Catalog) -> DataFrame:
    """Figures per run and variable; catalogued variables missing from a seen run are written beside."""
    figures = latest_per_key(BatchLog(os.path.join(out_dir, "audit"), AUDIT_SCHEMA).read(spark), ["run_id", "variable_id"])
    units = spark.read.schema("run_id INT, variable_id INT, unit_id STRING").parquet(os.path.join(out_dir, "units"))
    counts = units.groupBy("run_id", "variable_id").agg(F.count(F.lit(1)).alias("units"))
    view = figures.join(counts, ["run_id", "variable_id"], "left").select(
        "run_id", "variable_id", "rows", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        "unreadable", "first_fetch", "last_fetch",
    )
    grid = view.select("run_id").distinct().select(
        "run_id", F.explode(F.array(*[F.lit(v) for v in catalog.variable_ids])).alias("variable_id"))
    grid.join(view, ["run_id", "variable_id"], "left_anti").write.mode("overwrite").parquet(
        os.path.join(out_dir, "missing_variables"))
    return view


# -- revisions ------------------------------------------------------------------

KEY_RUN_SCHEMA = T.StructType([
    T.StructField("variable_id", T.IntegerType()), T.StructField("unit_id", T.StringType()),
    T.StructField("year", T.ShortType()), T.StructField("run_id", T.IntegerType()),
    T.StructField("value", T.DecimalType(38, 2)),
])
REVISION_SCHEMA = T.StructType([
    T.StructField("variable_id", T.IntegerType()), T.StructField("unit_id", T.StringType()),
    T.StructField("year", T.ShortType()), T.StructField("prev_run_id", T.IntegerType()),
    T.StructField("run_id", T.IntegerType()), T.StructField("prev_value", T.DecimalType(38, 2)),
    T.StructField("value", T.DecimalType(38, 2)),
])
# Logged values that a task compares at once; a longer log is dealt to more tasks, not to larger ones.
TASK_VALUES = 250_000


def revisions_stream(stream: DataFrame, catalog: Catalog, out_dir: str) -> None:
    """Emit each revision as the newer run lands; late rows correct the runs they belong to.

    Every batch logs the largest value that it has for each key and run.  The
    revisions of the keys it touched are then recomputed over everything logged
    so far, and those not emitted before are emitted.
    """
    values_log = BatchLog(os.path.join(out_dir, "key_runs"), KEY_RUN_SCHEMA)
    alerts_log = BatchLog(os.path.join(out_dir, "alerts"), REVISION_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        values_log.write(landing.key_run_values(batch, catalog), batch_id)
        values = values_log.read(spark, before=batch_id + 1)
        if batch_id == 0:
            alerts_log.write(landing.revisions(_by_key(values, values.count())), batch_id)
            return
        touched = values.where(F.col("batch_id") == batch_id).select([F.col(c).alias(f"_t_{c}") for c in KEY]).distinct()
        revs = landing.revisions(_largest(_by_key(values.join(touched, _same(KEY, "_t_"), "left_semi"), values.count())))
        emitted = latest_per_key(alerts_log.read(spark, before=batch_id), KEY + ["run_id"])
        cols = [*KEY, "run_id", "prev_run_id", "prev_value", "value"]
        e = emitted.select([F.col(c).alias(f"_e_{c}") for c in cols])
        alerts_log.write(revs.join(e, _same(cols, "_e_"), "left_anti"), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), _ck(out_dir, "key_runs"))


def _by_key(values: DataFrame, most: int) -> DataFrame:
    """Logged values, ``most`` at most, with all those of a key in one task.

    What compares the values of a key afterwards needs no further shuffle.  A
    key has one value for each run and batch, so no key fills a task.  There are
    never fewer tasks than the session's shuffle partitions.
    """
    least = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return values.repartition(max(least, -(-most // TASK_VALUES)), *KEY)


def _largest(values: DataFrame) -> DataFrame:
    """One row per key and run: the largest value that any batch had for it.

    Runs are ranked in the order in which they are compared next, so the values are sorted once.
    """
    rank = F.row_number().over(Window.partitionBy(*KEY, "run_id").orderBy(F.desc("value")))
    return values.withColumn("_rank", rank).where("_rank = 1").select(*KEY, "run_id", "value")


def revisions_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revisions over everything logged, found in small tasks and written to a folder of their own beside the logs."""
    values = BatchLog(os.path.join(out_dir, "key_runs"), KEY_RUN_SCHEMA).read(with_small_tasks(spark))
    path = os.path.join(out_dir, "revisions", uuid.uuid4().hex)
    landing.revisions(_largest(_by_key(values, values.count()))).write.parquet(path)
    return spark.read.schema(REVISION_SCHEMA).parquet(path)


# -- warehouse load per completed run ------------------------------------------------

def refresh_stream(stream: DataFrame, loader, out_dir: str) -> Warehouse:
    """Load each fetch run once all its rows have arrived, in run order, exactly once; returns the tables.

    Runs land one after another, so a run counts as complete once rows of a
    later run arrive.  Runs that become complete in the same batch are loaded
    together in one set-based pass.  Rows are buffered per batch until their
    run is loaded; rows that arrive for a run already loaded are logged as late
    and ignored.  The newest run stays open when the input is exhausted: the
    tables returned include what has landed of it, but it is recorded as loaded
    only when a later start finds rows of the next run, so none of its rows is
    lost if they land in parts.
    """
    buffer = BatchLog(os.path.join(out_dir, "buffer"), stream.schema)
    late = BatchLog(os.path.join(out_dir, "late_rows"), stream.schema)

    def pending_runs(spark: SparkSession, upto: int | None) -> list[int]:
        last = loader.last_run()
        rows = buffer.read(spark).select("run_id").distinct().collect()
        return sorted(r.run_id for r in rows
                      if (last is None or r.run_id > last) and (upto is None or r.run_id < upto))

    def rows_of(spark: SparkSession, runs: list[int]) -> DataFrame:
        return buffer.read(spark).where(F.col("run_id").isin(runs)).drop("batch_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = loader.last_run()
        is_late = F.lit(False) if last is None else F.col("run_id") <= last
        late.write(batch.where(is_late), batch_id)
        buffer.write(batch.where(~is_late), batch_id)
        newest = buffer.read(spark).agg(F.max("run_id")).first()[0]
        ready = pending_runs(spark, newest) if newest is not None else []
        if ready:
            loader.apply(ready, rows_of(spark, ready))

    run_until_caught_up(stream.writeStream.foreachBatch(on_batch), _ck(out_dir, "observations"))
    still_open = pending_runs(stream.sparkSession, None)
    return loader.with_open_runs(still_open, rows_of(stream.sparkSession, still_open))
