"""The integrity checks report violations that small tables hold on purpose."""

from __future__ import annotations

from rocznik.operators.quality import foreign_key_violations, key_violations, unit_map_conflicts
from tests.support import spark_rows


def test_key_violations_finds_repeated_missing_and_short_keys(spark):
    fact = spark.createDataFrame(
        [("0201011", 2020), ("0201011", 2020), ("0201011", 2021), (None, 2020), ("0201011", None), ("02010", 2020)],
        "area_code string, year int")
    found = key_violations(fact, "fact", ["area_code", "year"], "area_code").collect()
    assert {tuple(row) for row in found} == {
        ("fact", "duplicate", "0201011|2020", 2),
        ("fact", "length", "02010", 1),
        ("fact", "null", None, 1),
    }
    assert len(found) == 4  # one missing code and one missing year


def test_foreign_key_violations_names_each_missing_link(spark):
    fact = spark.createDataFrame([("0201011", 2020), ("0201011", 1990), ("9999999", 2020), ("9999999", 1990)], "area_code string, year int")
    areas = spark.createDataFrame([("0201011",)], "area_code string")
    years = spark.createDataFrame([(2020,)], "year int")
    assert spark_rows(foreign_key_violations(fact, areas, years)) == [
        ("0201011", 1990, "year"), ("9999999", 1990, "area"), ("9999999", 1990, "year"), ("9999999", 2020, "area")]


def test_unit_map_conflicts_are_units_with_another_code(spark):
    stored = spark.createDataFrame([("a", "0201011"), ("b", "0201022"), ("c", "0201033")], "unit_id string, area_code string")
    current = spark.createDataFrame([("a", "0201011"), ("b", "0209022"), ("d", "0201044")], "unit_id string, area_code string")
    assert spark_rows(unit_map_conflicts(stored, current)) == [("b", "0201022", "0209022")]
