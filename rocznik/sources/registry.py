"""The territorial register as exported: a semicolon-separated text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTER_COLUMNS = ["woj", "pow", "gmi", "rodz", "nazwa", "nazwa_dod", "stan_na"]
REQUIRED = ["woj", "pow", "gmi", "rodz"]


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text under lower-case names; empty fields are NULL; no type is inferred.

    A UTF-8 byte-order mark before the header is not part of the first name.
    Columns beyond the register's seven are ignored; the four code columns
    are required.  A missing file raises.
    """
    raw = spark.read.option("header", "true").option("sep", ";").option("encoding", "UTF-8").option(
        "inferSchema", "false").csv(path)
    names = {c.lstrip("\ufeff").strip().lower(): c for c in raw.columns}
    missing = [c for c in REQUIRED if c not in names]
    if missing:
        raise ValueError(f"register file {path} lacks columns {missing}")
    return raw.select([
        (F.col(f"`{names[c]}`") if c in names else F.lit(None)).cast("string").alias(c) for c in REGISTER_COLUMNS
    ])
