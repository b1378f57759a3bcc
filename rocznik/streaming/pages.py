"""Streaming jobs over landed API pages: flattening each url once, and crawl verdicts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rocznik.operators.chains import chain_audit
from rocznik.plans.extract import page_links
from rocznik.sources import pages as page_src
from rocznik.streaming.logs import BatchLog, latest_per_key, run_until_caught_up

TAKEN_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
])
ROW_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("variable_id", T.IntegerType()), T.StructField("unit_id", T.StringType()),
    T.StructField("unit_name", T.StringType()), T.StructField("year", T.ShortType()),
    T.StructField("value", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("body", T.StringType()),
])


def _ck(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "_checkpoints", name)


def flatten_stream(stream: DataFrame, out_dir: str) -> None:
    """Flatten each url once, from its first landing by fetched_at (ties: smaller page_id).

    The taken log records the landing chosen for each url.  A landing that
    arrives later but was fetched earlier replaces the choice, and the view
    keeps only rows of each url's final choice.
    """
    taken = BatchLog(os.path.join(out_dir, "taken_urls"), TAKEN_SCHEMA)
    rows = BatchLog(os.path.join(out_dir, "rows"), ROW_SCHEMA)
    quarantine = BatchLog(os.path.join(out_dir, "unreadable_pages"), QUARANTINE_SCHEMA)

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy("url").agg(F.min(F.struct("fetched_at", "page_id")).alias("_f"))
        best = batch.join(first.select("url", F.col("_f.page_id").alias("page_id")), ["url", "page_id"], "left_semi")
        before = taken.read(spark, before=batch_id).groupBy("url").agg(
            F.min(F.struct("fetched_at", "page_id")).alias("_t"))
        better = best.join(before, "url", "left").where(
            F.col("_t").isNull() | (F.struct("fetched_at", "page_id") < F.col("_t"))
        ).drop("_t")
        taken.write(better.select("url", "fetched_at", "page_id"), batch_id)
        parsed = page_src.parse_pages(better)
        quarantine.write(parsed.where(~F.col("readable")).select("page_id", "url", "body"), batch_id)
        rows.write(page_src.flatten(parsed, ["url", "page_id", "variable_id"]), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(take), _ck(out_dir, "pages"))


def flatten_view(spark: SparkSession, out_dir: str) -> DataFrame:
    taken = BatchLog(os.path.join(out_dir, "taken_urls"), TAKEN_SCHEMA).read(spark)
    final = taken.groupBy("url").agg(F.min(F.struct("fetched_at", "page_id")).alias("_t")).select(
        "url", F.col("_t.page_id").alias("page_id"))
    rows = BatchLog(os.path.join(out_dir, "rows"), ROW_SCHEMA).read(spark)
    return rows.join(final, ["url", "page_id"], "left_semi").select(
        "page_id", "variable_id", "unit_id", "unit_name", "year", "value")


LINK_SCHEMA = T.StructType([
    T.StructField("crawl", T.LongType()), T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("variable_id", T.IntegerType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("readable", T.BooleanType()), T.StructField("next_url", T.StringType()),
])
VERDICT_SCHEMA = T.StructType([
    T.StructField("crawl", T.LongType()), T.StructField("variable_id", T.IntegerType()),
    T.StructField("pages", T.IntegerType()), T.StructField("walked", T.IntegerType()),
    T.StructField("verdict", T.StringType()),
])


def crawl_completion_stream(stream: DataFrame, out_dir: str) -> None:
    """Keep each crawl's chain verdict current as pages arrive, in any order and twice.

    A batch logs its pages' link metadata, walks again only the crawls it
    touched over all their pages so far, logs verdicts that changed, and
    signals crawls that became complete.
    """
    links = BatchLog(os.path.join(out_dir, "links"), LINK_SCHEMA)
    verdicts = BatchLog(os.path.join(out_dir, "verdicts"), VERDICT_SCHEMA)
    signals = BatchLog(os.path.join(out_dir, "completed"), T.StructType([T.StructField("crawl", T.LongType())]))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        links.write(page_links(page_src.parse_pages(batch)), batch_id)
        touched = links.read(spark).where(F.col("batch_id") == batch_id).select("crawl").distinct()
        so_far = links.read(spark).where(F.col("batch_id") <= batch_id).join(touched, "crawl", "left_semi")
        first = so_far.groupBy("crawl", "url").agg(F.min("page_id").alias("page_id"))
        pages = so_far.join(first, ["crawl", "url", "page_id"], "left_semi").dropDuplicates(["crawl", "url"])
        audit, _ = chain_audit(pages.drop("batch_id"))
        audit = audit.checkpoint(eager=True)
        previous = latest_per_key(verdicts.read(spark, before=batch_id), ["crawl"])
        changed = audit.join(previous, ["crawl", "variable_id", "pages", "walked", "verdict"], "left_anti")
        verdicts.write(changed, batch_id)
        was_complete = previous.where(F.col("verdict") == "complete").select("crawl")
        signals.write(changed.where(F.col("verdict") == "complete").join(was_complete, "crawl", "left_anti")
                      .select("crawl"), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(update), _ck(out_dir, "pages"))


def crawl_completion_view(spark: SparkSession, out_dir: str) -> DataFrame:
    log = BatchLog(os.path.join(out_dir, "verdicts"), VERDICT_SCHEMA).read(spark)
    return latest_per_key(log, ["crawl"]).select("crawl", "variable_id", "pages", "walked", "verdict")
