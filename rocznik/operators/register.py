"""The territorial register: its current state and the labels reports use.

The register is exported with repeated rows and older states of the same
unit.  Its current state keeps one row per municipality code, from the
latest register date, with names trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rocznik.functions import codes
from rocznik.operators.indicators import ratio
from rocznik.operators.joins import lookup_join
from rocznik.operators.keys import register_codes
from rocznik.tables import MEASURES

WHITE_SPACE = r"^[\s\u00A0]+|[\s\u00A0]+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, the no-break space included."""
    return F.regexp_replace(col, WHITE_SPACE, "")


def latest_first(date: Column, *names: Column) -> Column:
    """Ordering key: latest date first, then the smallest names."""
    newest = F.coalesce(-F.unix_date(date), F.lit(2**31 - 1))
    return F.struct(newest.alias("d"), *[n.alias(f"n{i}") for i, n in enumerate(names)])


def registry_latest(registry: DataFrame) -> DataFrame:
    """One row per 7-character municipality code: latest name, type, date and copies."""
    rows = register_codes(registry).where(F.length("area_code") == 7).select(
        "area_code", strip(F.col("nazwa")).alias("nazwa"), strip(F.col("nazwa_dod")).alias("nazwa_dod"),
        F.try_to_date(F.col("stan_na"), "yyyy-MM-dd").alias("stan_na"),
    )
    best = F.min_by(F.struct("nazwa", "nazwa_dod", "stan_na"), latest_first(F.col("stan_na"), F.col("nazwa"), F.col("nazwa_dod")))
    agg = rows.groupBy("area_code").agg(best.alias("_b"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "area_code", codes.province(F.col("area_code")).alias("province"), codes.kind(F.col("area_code")).alias("kind"),
        F.col("_b.nazwa").alias("nazwa"), F.col("_b.nazwa_dod").alias("nazwa_dod"), F.col("_b.stan_na").alias("stan_na"),
        "copies",
    )


def _blank(col: Column) -> Column:
    return col.isNull() | (col == "")


def province_names(registry: DataFrame) -> DataFrame:
    """Name of each province from its latest register row without county, municipality or kind."""
    woj = F.trim(F.col("woj")).try_cast("double")
    rows = registry.where(
        _blank(F.col("pow")) & _blank(F.col("gmi")) & _blank(F.col("rodz"))
        & woj.isNotNull() & ~F.isnan(woj) & (F.abs(woj) != F.lit(float("inf")))
    ).select(
        F.format_string("%02d", woj.cast("int")).alias("province"),
        strip(F.col("nazwa")).alias("nazwa"),
        F.try_to_date(F.col("stan_na"), "yyyy-MM-dd").alias("stan_na"),
    )
    return rows.groupBy("province").agg(
        F.min_by(F.col("nazwa"), latest_first(F.col("stan_na"), F.col("nazwa"))).alias("province_name")
    )


def area_labels(areas: DataFrame, registry: DataFrame,
                kind_labels: Mapping[str, str] = codes.KIND_LABELS) -> DataFrame:
    """Name, kind label and province name of every area code, from the register's current state."""
    latest = registry_latest(registry).select("area_code", "nazwa", F.lit(True).alias("registered"))
    provinces = province_names(registry)
    base = areas.select("area_code").distinct().withColumn("province", codes.province(F.col("area_code")))
    return base.join(latest, "area_code", "left").join(provinces, "province", "left").select(
        "area_code", "nazwa", codes.kind(F.col("area_code")).alias("kind"),
        codes.label_of(codes.kind(F.col("area_code")), kind_labels).alias("kind_label"),
        "province", "province_name", F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


def report_view(fact: DataFrame, labels: DataFrame, kind_labels: Mapping[str, str] = codes.KIND_LABELS) -> DataFrame:
    """Fact rows with names, kinds and per-resident indicators: the table the report reads."""
    lab = labels.select("area_code", "nazwa", "province_name")
    return fact.join(lab, "area_code", "left").select(
        "area_code", "year", codes.province(F.col("area_code")).alias("province"), "province_name", "nazwa",
        codes.kind(F.col("area_code")).alias("kind"),
        codes.label_of(codes.kind(F.col("area_code")), kind_labels).alias("kind_label"),
        "population", "readers", "loans", "holdings", "branches", "spending",
        ratio(F.col("readers"), F.col("population"), 1000.0).alias("readers_per_1000"),
        ratio(F.col("loans"), F.col("population"), 1.0).alias("loans_per_resident"),
    )


def measure_coverage(fact: DataFrame, years: DataFrame, registry: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Per year and measure, how many registered municipalities have a value in the fact, and their share."""
    municipalities = registry_latest(registry).where(codes.is_whole_municipality(F.col("area_code"))).select("area_code")
    registered = municipalities.count()
    covered = lookup_join(fact, municipalities, ["area_code"], "left_semi").groupBy("year").agg(*[F.count(m).alias(m) for m in measures])
    counts = years.select("year").join(covered, "year", "left").select("year", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures])
    share = F.col("covered") / F.lit(float(registered)) if registered else F.lit(None).cast("double")
    return counts.unpivot("year", measures, "measure", "covered").select(
        "year", "measure", F.lit(registered).cast("bigint").alias("registered"), "covered", share.alias("share"))


def plain_name(name: Column) -> Column:
    """A municipality's name without its kind: the text before the first ' - ' or ' (', in lower case."""
    return F.lower(strip(F.regexp_extract(strip(name), r"(?s)^(.*?)( - | \(|$)", 1)))


def match_dropped_units(dropped: DataFrame, registry: DataFrame) -> DataFrame:
    """Each unit of rows that never reached the fact, with the codes of its province that carry its name."""
    rows = dropped.groupBy("unit_id", "unit_name").agg(F.count(F.lit(1)).alias("n"))
    units = rows.groupBy("unit_id").agg(F.sum("n").alias("dropped_rows"))
    names = rows.select("unit_id", F.substring("unit_id", 3, 2).alias("province"), plain_name(F.col("unit_name")).alias("_name"))
    known = registry_latest(registry).select("province", plain_name(F.col("nazwa")).alias("_name"), "area_code").where("_name <> ''")
    found = names.distinct().join(known, ["province", "_name"]).groupBy("unit_id").agg(
        F.sort_array(F.collect_set("area_code")).alias("candidates"))
    return units.join(found, "unit_id", "left").select(
        "unit_id", "dropped_rows", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"))
