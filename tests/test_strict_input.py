"""Input that looks nearly right: numbers, long counts, page bodies, and table folders off the local disk."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rocznik.functions.cleaning import clean_value
from rocznik.functions.codes import code_from_parts, part_is_finite
from rocznik.operators import fact
from rocznik.operators.joins import lookup_join
from rocznik.sources.pages import parse_pages
from rocznik.streaming.logs import run_until_caught_up, table_stream
from rocznik.tables import load_catalog
from tests.support import data_dir, spark_rows


def test_register_numbers_are_plain_decimals(spark):
    parts = spark.createDataFrame([(p,) for p in ("02", "2.0", "2.9", "2d", "0x1p3", "NaN", "xx", "", None)], "p STRING")
    assert [r[0] for r in parts.select(part_is_finite(F.col("p"))).collect()] == [True] * 3 + [False] * 6


@pytest.mark.parametrize("part, code", [("NaN", "0200011"), ("", "0200011"), (None, "0200011"), ("7.9", "0207011"), ("2d", None), ("nan", None), (" ", None)])
def test_only_missing_parts_count_as_zero(spark, part, code):
    row = spark.createDataFrame([("2", part, "1", "1")], "w STRING, p STRING, g STRING, r STRING")
    made = row.select(code_from_parts(*map(F.col, "wpgr")))
    if code:
        assert made.first()[0] == code
    else:
        with pytest.raises(Exception, match="not a number"):
            made.collect()


def test_long_counts_are_decimals(spark):
    rows = spark.createDataFrame([("1" * 20,), ("9" * 50,), ("-",)], "v STRING").select(clean_value(F.col("v"), True))
    assert [r[0] and int(r[0]) for r in rows.collect()] == [int("1" * 20), None, None]


def test_a_page_body_is_one_document(spark):
    bodies = ['{"links": {"next": "u"}}', "{}", " {} ", "{} x", "{}{}", "{},{}", "", "x", None]
    pages = spark.createDataFrame([(b, "http://host/?crawl=1") for b in bodies], "body STRING, url STRING")
    found = [(r.readable, r.next_url) for r in parse_pages(pages).select("readable", "next_url").collect()]
    assert found == [(True, "u"), (True, None), (True, None)] + [(False, None)] * 6


@pytest.mark.parametrize("scheme", ["", "file://"])
@pytest.mark.parametrize("one_file", [False, True])
def test_streams_read_folders_and_files_by_any_path(spark, tmp_path, scheme, one_file):
    spark.range(50).coalesce(1).write.parquet(str(tmp_path / "made"))
    part = next(f for f in (tmp_path / "made").iterdir() if f.suffix == ".parquet")
    (tmp_path / "base").mkdir()
    os.symlink(part if one_file else tmp_path / "made", tmp_path / "base" / "numbers.parquet")
    stream = table_stream(spark, f"{scheme}{tmp_path}/base", "numbers")
    out = str(tmp_path / "out")
    run_until_caught_up(stream.writeStream.format("parquet").option("path", out), str(tmp_path / "log"))
    assert spark.read.parquet(out).count() == 50


def test_counts_too_long_for_their_column_are_set_aside(spark):
    """Figures are made up for the test."""
    catalog = load_catalog(spark, data_dir("sf0.001"))
    source = {m.fact_column: m.source for m in catalog.measures}
    texts = [("readers", "9" * 20), ("readers", "7"), ("branches", "9" * 12), ("population", "1" * 20), ("loans", "9" * 18)]
    kept = spark.createDataFrame([("0201011", 2020, source[m], "u", v) for m, v in texts], "area_code STRING, year SMALLINT, source STRING, unit_id STRING, value STRING")
    aside = {r.value: r.reason for r in fact.value_quarantine(kept, catalog).collect()}
    assert aside == {"9" * 20: "unreadable", "9" * 12: "unreadable", "1" * 20: "unreadable"}
    row = fact.pivot_batch(kept, catalog).first()
    assert (row.readers, row.branches, row.population, row.loans) == (7, None, None, int("9" * 18))


def test_lookup_joins_beyond_the_broadcast_limit_give_the_same_rows(spark):
    big = spark.range(4000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    small = spark.createDataFrame([("hot", 1), ("7", 2), ("none", 3)], "k STRING, v INT")
    for how in ("left", "inner", "left_semi", "left_anti"):
        other = small if how in ("left", "inner") else small.select("k")
        salted, sent = (lookup_join(big, other, ["k"], how, max_broadcast_rows=limit) for limit in (1, 10))
        assert salted.columns == sent.columns and spark_rows(salted) == spark_rows(sent)
