"""Territorial codes through time: renumbered, merged and split municipalities.

The unit list of each fetch run tells which code a unit carried in which year.
Stretches of years with one code show when a unit was renumbered; codes that
one unit carried belong together, and all codes connected this way make one
area whose figures can be compared over the years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rocznik.functions import codes
from rocznik.operators.joins import lookup_join
from rocznik.operators.keys import code_present
from rocznik.session import work_root
from rocznik.tables import MEASURES


def code_history(unit_codes: DataFrame) -> DataFrame:
    """Stretches of consecutive years in which a unit had a code, each with the runs that list exactly this stretch."""
    years = unit_codes.where(code_present()).select("run_id", "unit_id", "area_code", "year").distinct()
    in_years = Window.partitionBy("run_id", "unit_id", "area_code").orderBy("year")
    # Years that follow each other keep the same distance to their rank.
    stretches = years.withColumn("_island", F.col("year") - F.row_number().over(in_years)).groupBy(
        "run_id", "unit_id", "area_code", "_island").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return stretches.groupBy("unit_id", "area_code", "first_year", "last_year").agg(
        F.sort_array(F.collect_set("run_id")).alias("runs"))


def code_links(unit_codes: DataFrame) -> DataFrame:
    """(a, b): each code a unit has in the latest unit list, with the smallest code of that unit."""
    latest = unit_codes.agg(F.max("run_id")).first()[0]
    carried = unit_codes.where((F.col("run_id") == latest) & code_present()).select("unit_id", "area_code").distinct()
    smallest = carried.groupBy("unit_id").agg(F.min("area_code").alias("b"))
    return carried.join(smallest, "unit_id").select(F.col("area_code").alias("a"), "b").where("a <> b").distinct()


def connected_codes(links: DataFrame) -> DataFrame:
    """(area_code, area) for every linked code: ``area`` is the smallest code that it reaches over links.

    Every round hangs the neighbours of each code on the smallest one, first
    those above the code and then those below it, so chains shorten
    geometrically.  Rounds are checkpointed; no group is ever gathered.
    """
    work_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        either = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        top = either.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("top"))
        above = either.where("b > a").join(top, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        top = above.groupBy("a").agg(F.min("b").alias("top"))
        below = above.join(top, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).where("a <> b")
        links = below.unionByName(top.select("a", F.col("top").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("area_code")).distinct().withColumn("area", F.col("area_code"))
    return links.select(F.col("a").alias("area_code"), F.col("b").alias("area")).unionByName(roots)


def comparable_series(fact: DataFrame, unit_codes: DataFrame) -> DataFrame:
    """Exact sums of every measure per comparable area and year, over whole municipalities."""
    rows = fact.where(codes.is_whole_municipality(F.col("area_code")))
    grouped = lookup_join(rows, connected_codes(code_links(unit_codes)), ["area_code"], "left")
    return grouped.groupBy(F.coalesce("area", "area_code").alias("area"), "year").agg(
        F.count(F.lit(1)).alias("codes"), *[F.sum(m).alias(m) for m in MEASURES])
