"""Gate, clean, pivot and upsert: staged rows become the wide fact table.

Only rows whose code is a known area reach the fact.  Duplicates of a
(area_code, year, measure) resolve to the numeric maximum of the cleaned
values, in a single hash aggregation with one conditional maximum per measure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rocznik.functions.cleaning import clean_count, clean_decimal
from rocznik.operators.joins import lookup_join
from rocznik.operators.keys import code_present
from rocznik.tables import FACT_KEYS, FACT_SCHEMA, Catalog, Measure


def gate_flags(backfilled: DataFrame, dim_area: DataFrame) -> DataFrame:
    """Every staged row with ``kept``: its code is non-empty and in the area dimension."""
    areas = dim_area.select("area_code").withColumn("_known", F.lit(True))
    joined = lookup_join(backfilled, areas, ["area_code"], "left")
    return joined.withColumn("kept", code_present() & F.coalesce(F.col("_known"), F.lit(False))).drop("_known")


def kept_rows(backfilled: DataFrame, dim_area: DataFrame) -> DataFrame:
    """Staged rows that reach the pivot; the area dimension holds each code once."""
    areas = dim_area.select("area_code")
    return lookup_join(backfilled.where(code_present()), areas, ["area_code"], "left_semi")


def dropped_rows(backfilled: DataFrame, dim_area: DataFrame) -> DataFrame:
    """Staged rows that never reach the fact, with 'unmapped' or 'unregistered'."""
    areas = dim_area.select("area_code")
    unmapped = backfilled.where(~code_present()).withColumn("reason", F.lit("unmapped"))
    unregistered = lookup_join(backfilled.where(code_present()), areas, ["area_code"], "left_anti").withColumn(
        "reason", F.lit("unregistered")
    )
    return unmapped.unionByName(unregistered)


def measure_value(measure: Measure) -> Column:
    """The landed text as the measure's fact column holds it; NULL when it is no number or does not fit."""
    text = F.col("value")
    return (clean_count(text) if measure.is_count else clean_decimal(text, 38, 2)).try_cast(measure.fact_type)


def pivot_batch(kept: DataFrame, catalog: Catalog, by: list[str] | None = None) -> DataFrame:
    """Long to wide: one row per (area_code, year), each measure the maximum cleaned value.

    A measure with no readable row is NULL.  ``by`` adds leading grouping
    columns, such as the run of each row.
    """
    by_column = {m.fact_column: m for m in catalog.measures}
    aggs = []
    for field in FACT_SCHEMA.fields[2:]:
        m = by_column.get(field.name)
        if m is None:
            aggs.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        aggs.append(F.max(F.when(F.col("source") == m.source, measure_value(m))).cast(field.dataType).alias(field.name))
    return kept.groupBy(*(by or []), *FACT_KEYS).agg(*aggs)


def upsert(stored_fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows, plus stored rows whose key the batch lacks; matched keys are wholly replaced."""
    cols = [f.name for f in FACT_SCHEMA.fields]
    kept_old = stored_fact.select(cols).join(batch.select(FACT_KEYS), FACT_KEYS, "left_anti")
    return batch.select(cols).unionByName(kept_old)


def _no_number(catalog: Catalog) -> Column:
    """True where the landed text is no number that fits its measure's column.

    Measures of one type share one reading, which keeps the compiled filter small.
    """
    alike: dict[tuple, list[Measure]] = {}
    for m in catalog.measures:
        alike.setdefault((m.is_count, m.fact_type), []).append(m)
    return reduce(lambda a, b: a | b, [
        F.col("source").isin([m.source for m in ms]) & measure_value(ms[0]).isNull() for ms in alike.values()])


def value_quarantine(kept: DataFrame, catalog: Catalog) -> DataFrame:
    """Kept rows whose value cannot be read as a number that fits its column, with 'null' or 'unreadable'."""
    return kept.where(_no_number(catalog)).select(
        "area_code", "year", "source", "unit_id", "value",
        F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("unreadable")).alias("reason"),
    )
