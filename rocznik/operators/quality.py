"""Integrity and agreement checks, returned as rows of violations or rates.

Parquet tables cannot enforce keys, so these queries stand in for primary
key, NOT NULL, CHAR(7) and foreign key constraints.  An empty result means
no violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.tables import FACT_KEYS, MEASURES

CHECK_COLUMNS = ["table_name", "problem", "key_value", "rows"]


def _key_text(keys: list[str]):
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if len(keys) > 1 else F.col(keys[0]).cast("string")


def key_violations(df: DataFrame, table: str, keys: list[str], code_column: str | None = None) -> DataFrame:
    """Repeated keys, NULL key columns and, optionally, codes that are not 7 characters."""
    parts = []
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    parts.append(
        df.where(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit("duplicate").alias("problem"),
                _key_text(keys).alias("key_value"), "rows")
    )
    null_counts = df.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    for k in keys:
        parts.append(
            null_counts.where(F.col(k) > 0).select(
                F.lit(table).alias("table_name"), F.lit("null").alias("problem"),
                F.lit(None).cast("string").alias("key_value"), F.col(k).cast("bigint").alias("rows"))
        )
    if code_column is not None:
        parts.append(
            df.where(F.col(code_column).isNotNull() & (F.length(code_column) != 7))
            .groupBy(code_column).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit("length").alias("problem"),
                    F.col(code_column).alias("key_value"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def warehouse_key_check(unit_map: DataFrame, dim_area: DataFrame, dim_year: DataFrame, fact: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        key_violations(unit_map, "unit_map", ["unit_id"]),
        key_violations(dim_area, "area", ["area_code"], "area_code"),
        key_violations(dim_year, "year", ["year"]),
        key_violations(fact, "fact", FACT_KEYS, "area_code"),
    ])


def foreign_key_violations(fact: DataFrame, dim_area: DataFrame, dim_year: DataFrame) -> DataFrame:
    """Fact rows whose code or year is missing from its dimension; one row per missing link."""
    keys = fact.select("area_code", "year")
    no_area = keys.join(dim_area.select("area_code").distinct(), "area_code", "left_anti").withColumn("missing", F.lit("area"))
    no_year = keys.join(dim_year.select("year").distinct(), "year", "left_anti").withColumn("missing", F.lit("year"))
    return no_area.select("area_code", "year", "missing").unionByName(no_year.select("area_code", "year", "missing"))


def violation_counts(unit_map: DataFrame, dim_area: DataFrame, dim_year: DataFrame, fact: DataFrame) -> DataFrame:
    """(name, n) with the number of bad keys and of missing foreign keys: the quick check before tables are published."""
    def bad_keys(df: DataFrame, keys: list[str], code: str | None = None) -> DataFrame:
        bad = reduce(lambda a, b: a | b, [F.col("_n") > 1, *[F.col(k).isNull() for k in keys]])
        if code is not None:
            bad = bad | (F.length(code) != 7)
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(bad).alias("n"))

    tables = [bad_keys(unit_map, ["unit_id"]), bad_keys(dim_area, ["area_code"], "area_code"),
              bad_keys(dim_year, ["year"]), bad_keys(fact, FACT_KEYS, "area_code")]
    missing = foreign_key_violations(fact, dim_area, dim_year).agg(F.count(F.lit(1)).alias("n"))
    total = reduce(DataFrame.unionByName, tables).agg(F.sum("n").alias("n"))
    return total.select(F.lit("key_violations").alias("name"), "n").unionByName(
        missing.select(F.lit("foreign_key_violations").alias("name"), "n"))


def null_counts(fact: DataFrame) -> DataFrame:
    """Per year and measure: rows, NULL measures and their share."""
    per_year = fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES]
    )
    stack = "stack({n}, {pairs}) as (measure, nulls)".format(
        n=len(MEASURES), pairs=", ".join(f"'{m}', `{m}`" for m in MEASURES)
    )
    return per_year.selectExpr("year", "rows", stack).select(
        "year", "measure", "rows", F.col("nulls").cast("bigint").alias("nulls"),
        (F.col("nulls") / F.col("rows")).cast("double").alias("null_share"),
    )


def spot_check(stored_fact: DataFrame, source_fact: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Per measure: keys in both tables, keys whose values agree (NULL = NULL), and the rate."""
    old = stored_fact.select(FACT_KEYS + [F.col(m).alias(f"old_{m}") for m in MEASURES])
    new = source_fact.select(FACT_KEYS + [F.col(m).alias(f"new_{m}") for m in MEASURES])
    if codes is not None:
        old = old.where(F.col("area_code").isin(codes))
        new = new.where(F.col("area_code").isin(codes))
    both = old.join(new, FACT_KEYS, "inner")
    sums = both.agg(
        F.count(F.lit(1)).alias("compared"),
        *[F.count_if(F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}"))).alias(m) for m in MEASURES],
    )
    stack = "stack({n}, {pairs}) as (measure, matched)".format(
        n=len(MEASURES), pairs=", ".join(f"'{m}', `{m}`" for m in MEASURES)
    )
    return sums.selectExpr("compared", stack).select(
        "measure", F.col("compared").cast("bigint").alias("compared"), F.col("matched").cast("bigint").alias("matched"),
        F.when(F.col("compared") > 0, F.col("matched") / F.col("compared")).cast("double").alias("match_rate"),
    )


def unit_map_conflicts(stored_map: DataFrame, current_pairs: DataFrame) -> DataFrame:
    """Stored unit ids whose current anchor code differs from the stored one."""
    return (
        stored_map.select("unit_id", F.col("area_code").alias("stored_code"))
        .join(current_pairs.select("unit_id", F.col("area_code").alias("current_code")), "unit_id", "inner")
        .where(F.col("stored_code") != F.col("current_code"))
    )


def code_collisions(backfilled: DataFrame) -> DataFrame:
    """Codes held by rows of two or more unit ids, with the ids and the row count.

    Rows are first reduced to one per (code, unit id) with a map-side count,
    so a code with millions of rows ships only its distinct ids.
    """
    per_unit = (
        backfilled.where(F.col("area_code").isNotNull() & (F.col("area_code") != ""))
        .groupBy("area_code", "unit_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_unit.groupBy("area_code")
        .agg(F.count(F.lit(1)).alias("units"), F.sort_array(F.collect_list("unit_id")).alias("unit_ids"),
             F.sum("n").alias("rows"))
        .where(F.col("units") >= 2)
        .select("area_code", "units", "unit_ids", F.col("rows").cast("bigint").alias("rows"))
    )


def upsert_changes(stored_fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Per key of either table: new, kept, changed or unchanged, with measures erased."""
    old = stored_fact.select(FACT_KEYS + [F.col(m).alias(f"old_{m}") for m in MEASURES]).withColumn("_old", F.lit(True))
    new = batch.select(FACT_KEYS + [F.col(m).alias(f"new_{m}") for m in MEASURES]).withColumn("_new", F.lit(True))
    j = old.join(new, FACT_KEYS, "full_outer")
    differs = reduce(lambda a, b: a | b, [~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in MEASURES])
    erased = reduce(lambda a, b: a + b, [
        (F.col(f"old_{m}").isNotNull() & F.col(f"new_{m}").isNull()).cast("int") for m in MEASURES
    ])
    status = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("kept"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    return j.select("area_code", "year", status.alias("status"),
                    F.when(both, erased).otherwise(F.lit(0)).cast("int").alias("erased"))
