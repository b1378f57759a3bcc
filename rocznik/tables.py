"""Table names, fixed schemas and the measure catalogue.

The warehouse has a fixed schema: a unit map, an area and a year dimension, a
staging table and one wide fact table keyed by (area_code, year).  Which
measures the fact holds comes from the measure catalogue, passed as data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

UNIT_MAP_SCHEMA = T.StructType([
    T.StructField("unit_id", T.StringType()),
    T.StructField("area_code", T.StringType()),
])
AREA_SCHEMA = T.StructType([T.StructField("area_code", T.StringType())])
YEAR_SCHEMA = T.StructType([T.StructField("year", T.ShortType())])
STAGING_SCHEMA = T.StructType([
    T.StructField("unit_id", T.StringType()),
    T.StructField("unit_name", T.StringType()),
    T.StructField("year", T.ShortType()),
    T.StructField("value", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("source", T.StringType()),
])

# Fact columns in their fixed order, with their Spark types.
FACT_MEASURE_TYPES = {
    "population": T.DecimalType(18, 2),
    "readers": T.LongType(),
    "loans": T.LongType(),
    "holdings": T.LongType(),
    "branches": T.IntegerType(),
    "spending": T.DecimalType(18, 2),
}
FACT_KEYS = ["area_code", "year"]
FACT_SCHEMA = T.StructType(
    [T.StructField("area_code", T.StringType()), T.StructField("year", T.ShortType())]
    + [T.StructField(name, dtype) for name, dtype in FACT_MEASURE_TYPES.items()]
)
MEASURES = list(FACT_MEASURE_TYPES)

OBSERVATION_COLUMNS = ["run_id", "variable_id", "unit_id", "unit_name", "year", "value", "area_code", "fetched_at"]


@dataclass(frozen=True)
class Measure:
    """One catalogued API variable and where its values go."""

    variable_id: int
    source: str
    file_stem: str
    fact_column: str
    value_kind: str
    is_anchor: bool

    @property
    def is_count(self) -> bool:
        return self.value_kind == "count"

    @property
    def fact_type(self) -> T.DataType:
        default = T.LongType() if self.is_count else T.DecimalType(18, 2)
        return FACT_MEASURE_TYPES.get(self.fact_column, default)


@dataclass(frozen=True)
class Catalog:
    """The measure catalogue; exactly one measure is the anchor."""

    measures: tuple[Measure, ...]

    @property
    def anchor(self) -> Measure:
        anchors = [m for m in self.measures if m.is_anchor]
        if len(anchors) != 1:
            raise ValueError(f"the catalogue needs exactly one anchor measure, found {len(anchors)}")
        return anchors[0]

    @property
    def variable_ids(self) -> list[int]:
        return [m.variable_id for m in self.measures]

    def by_variable(self, variable_id: int) -> Measure:
        return next(m for m in self.measures if m.variable_id == variable_id)

    def frame(self, spark: SparkSession) -> DataFrame:
        """The catalogue as a small DataFrame, for joins."""
        rows = [(m.variable_id, m.source, m.file_stem, m.fact_column, m.value_kind, m.is_anchor) for m in self.measures]
        return spark.createDataFrame(
            rows,
            "variable_id INT, source STRING, file_stem STRING, fact_column STRING, value_kind STRING, is_anchor BOOLEAN",
        )


def table_path(base: str, name: str) -> str:
    """Path of a named table under a folder of ``<name>.parquet`` datasets."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_catalog(df: DataFrame) -> Catalog:
    """Read the catalogue table to the driver: it is configuration, one row for each measure."""
    rows = df.collect()
    return Catalog(tuple(
        Measure(int(r.variable_id), r.source, r.file_stem, r.fact_column, r.value_kind, bool(r.is_anchor))
        for r in sorted(rows, key=lambda r: r.variable_id)
    ))


def load_catalog(spark: SparkSession, base: str) -> Catalog:
    return read_catalog(read_table(spark, base, "measure_catalog"))


def read_or_empty(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """A stored table with the fixed schema, or an empty one when it does not exist."""
    if path is not None:
        try:
            df = spark.read.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        else:
            return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.createDataFrame([], schema)
