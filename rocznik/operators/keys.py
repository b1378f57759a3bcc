"""Unit map, code backfill and the two dimensions.

The anchor measure is the only one landed with territorial codes.  Its rows
grow a unit map (unit_id -> area_code) in which stored mappings always win;
rows of every other measure then take their code from that map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.functions import codes
from rocznik.operators.joins import lookup_join


def code_present(col: str = "area_code"):
    """The code is neither NULL nor the empty string (blanks and short codes count)."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def anchor_rows_with_code(staged: DataFrame, anchor_source: str) -> DataFrame:
    """Staged anchor rows whose code is usable: the only source of new mappings."""
    return staged.where((F.col("source") == anchor_source) & code_present())


def new_unit_pairs(staged: DataFrame, anchor_source: str) -> DataFrame:
    """One (unit_id, area_code) per unit id of the anchor rows: the smallest code it has.

    The aggregation is combined map-side, so a unit id with many rows sends
    one partial minimum per task through the shuffle.
    """
    return (
        anchor_rows_with_code(staged, anchor_source)
        .groupBy("unit_id")
        .agg(F.min("area_code").alias("area_code"))
    )


def insert_if_absent(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows unchanged, plus new rows whose key is not stored.

    ``new`` must already hold one row per key.
    """
    return stored.unionByName(new.join(stored.select(keys), keys, "left_anti"))


def grow_unit_map(stored_map: DataFrame, staged: DataFrame, anchor_source: str) -> DataFrame:
    return insert_if_absent(stored_map.select("unit_id", "area_code"), new_unit_pairs(staged, anchor_source), ["unit_id"])


def backfill_codes(staged: DataFrame, unit_map: DataFrame) -> DataFrame:
    """Fill NULL codes from the unit map by unit id; existing codes, even empty ones, stay.

    The row count is unchanged: the map holds one row per unit id.
    """
    mapped = unit_map.select("unit_id", F.col("area_code").alias("_mapped_code"))
    joined = lookup_join(staged, mapped, ["unit_id"], "left")
    return joined.select(
        *[F.coalesce(F.col("area_code"), F.col("_mapped_code")).alias("area_code") if c == "area_code" else F.col(c)
          for c in staged.columns]
    )


def observed_codes(backfilled: DataFrame) -> DataFrame:
    """Distinct non-NULL codes of staging after the backfill; the empty string counts."""
    return backfilled.where(F.col("area_code").isNotNull()).select("area_code").distinct()


def usable_register_rows(registry: DataFrame) -> DataFrame:
    """Register rows whose province and kind read as finite numbers."""
    return registry.where(codes.register_row_usable(F.col("woj"), F.col("rodz")))


def register_codes(registry: DataFrame) -> DataFrame:
    """Usable register rows with the code built from their parts."""
    return usable_register_rows(registry).withColumn(
        "area_code", codes.code_from_parts(F.col("woj"), F.col("pow"), F.col("gmi"), F.col("rodz"))
    )


def registered_observed_codes(registry: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Distinct register codes that staging uses: the candidates for the area dimension."""
    reg = register_codes(registry).select("area_code").distinct()
    return reg.join(observed_codes(backfilled), "area_code", "left_semi")


def grow_area_dimension(stored_area: DataFrame, registry: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Stored codes plus register codes seen in this load; codes never leave."""
    return insert_if_absent(
        stored_area.select("area_code"), registered_observed_codes(registry, backfilled), ["area_code"]
    )


def staged_years(staged: DataFrame) -> DataFrame:
    """Distinct years of all staged rows, whatever their code or value."""
    return staged.where(F.col("year").isNotNull()).select("year").distinct()


def grow_year_dimension(stored_year: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored years plus staged years, ascending."""
    return insert_if_absent(stored_year.select("year"), staged_years(staged), ["year"]).orderBy("year")
