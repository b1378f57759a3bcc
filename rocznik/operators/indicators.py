"""Indicators on the fact table: totals, per-resident ratios, benchmarks, rankings.

Municipality kinds 4 and 5 are parts of urban-rural municipalities, so
roll-ups count only kinds 1-3 to avoid counting people twice.  Ratios of a
region are ratios of sums over rows with a numerator and a positive
denominator; plain means of the row ratios are offered beside them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rocznik.functions import codes
from rocznik.operators.joins import lookup_join
from rocznik.tables import MEASURES


def ratio(numerator: Column, denominator: Column, per: float = 1.0) -> Column:
    """``per * numerator / denominator`` as a double; NULL unless both are present and the denominator positive."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(num.isNotNull() & den.isNotNull() & (den > 0), F.lit(float(per)) * num / den)


def with_area_parts(fact: DataFrame, labels: Mapping[str, str] = codes.MUNICIPALITY_TYPES) -> DataFrame:
    """Add province, kind and municipality type read from the code."""
    return fact.withColumn("province", codes.province(F.col("area_code"))).withColumn(
        "kind", codes.kind(F.col("area_code"))
    ).withColumn("municipality_type", codes.municipality_type(F.col("area_code"), labels))


def counted_rows(fact: DataFrame, numerator: str = "readers", denominator: str = "population") -> DataFrame:
    """Whole municipalities with a numerator and a positive denominator."""
    return fact.where(
        codes.is_whole_municipality(F.col("area_code"))
        & F.col(numerator).isNotNull()
        & F.col(denominator).isNotNull()
        & (F.col(denominator) > 0)
    )


def relative_indicators(fact: DataFrame, ratios: Mapping[str, tuple[str, str, float]] | None = None) -> DataFrame:
    """Per fact row, each named ratio ``(numerator, denominator, per)``."""
    ratios = ratios or {
        "readers_per_1000": ("readers", "population", 1000.0),
        "loans_per_resident": ("loans", "population", 1.0),
    }
    return fact.select(
        "area_code", "year", *[ratio(F.col(n), F.col(d), p).alias(name) for name, (n, d, p) in ratios.items()]
    )


def absolute_indicators(fact: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Exact measure totals per year for each municipality, province and the country."""
    rows = fact.where(codes.is_whole_municipality(F.col("area_code"))).withColumn(
        "province", codes.province(F.col("area_code"))
    )
    grouped = rows.groupingSets(
        [["year", "area_code"], ["year", "province"], ["year"]], "year", "province", "area_code"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("units"),
        *[F.sum(m).alias(m) for m in measures],
    )
    gid = F.col("_gid")
    # grouping_id bits follow the grouping columns: year, province, area_code
    level = F.when(gid == 2, F.lit("municipality")).when(gid == 1, F.lit("province")).otherwise(F.lit("country"))
    area = F.when(gid == 2, F.col("area_code")).when(gid == 1, F.col("province"))
    return grouped.select(
        level.alias("level"), area.alias("area"), "year", "units",
        *[F.col(m).cast("bigint").alias(m) if m == "branches" else F.col(m) for m in measures],
    )


def regional_benchmark(fact: DataFrame, numerator: str = "readers", denominator: str = "population",
                       per: float = 1000.0) -> DataFrame:
    """Each counted municipality's rate beside its province's and the country's, with gaps.

    Province and country figures are aggregated first (a few rows per year)
    and joined back, so no task ever holds a whole province or year.
    """
    rows = counted_rows(fact, numerator, denominator).select(
        "area_code", "year", codes.province(F.col("area_code")).alias("province"),
        F.col(numerator).alias("_num"), F.col(denominator).alias("_den"),
        ratio(F.col(numerator), F.col(denominator), per).alias("rate"),
    )

    def level(keys: list[str], prefix: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            ratio(F.sum("_num"), F.sum("_den"), per).alias(f"{prefix}_rate"),
            F.avg("rate").alias(f"{prefix}_mean"),
        )

    out = lookup_join(rows, level(["province", "year"], "province"), ["province", "year"], "left")
    out = lookup_join(out, level(["year"], "country"), ["year"], "left")
    return out.select(
        "area_code", "year", "province", "rate", "province_rate", "country_rate", "province_mean", "country_mean",
        (F.col("rate") - F.col("province_rate")).alias("gap_province"),
        (F.col("rate") - F.col("country_rate")).alias("gap_country"),
    )


def rate_by_province(fact: DataFrame) -> DataFrame:
    """Readers per 1,000 residents per province and year over counted rows, from exact sums."""
    rows = counted_rows(fact).withColumn("province", codes.province(F.col("area_code")))
    return rows.groupBy("province", "year").agg(
        F.count(F.lit(1)).alias("units"), F.sum("readers").alias("readers"), F.sum("population").alias("population"),
    ).withColumn("readers_per_1000", ratio(F.col("readers"), F.col("population"), 1000.0))


def top_k_by_rate(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest readership rates per province and year (ties by code).

    The rank filter lets Spark cut each group to ``k`` rows inside every task
    before the shuffle, so a large province ships only its leaders.
    """
    rows = counted_rows(fact).select(
        codes.province(F.col("area_code")).alias("province"), "year", "area_code",
        ratio(F.col("readers"), F.col("population"), 1000.0).alias("rate"),
    )
    w = Window.partitionBy("province", "year").orderBy(F.col("rate").desc(), F.col("area_code").asc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "province", "year", "rank", "area_code", "rate"
    )


def rate_percentiles(fact: DataFrame, probabilities=(0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the municipal rate per year, from mergeable sketches."""
    rows = counted_rows(fact).select("year", ratio(F.col("readers"), F.col("population"), 1000.0).alias("rate"))
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("units"),
        F.percentile_approx("rate", list(probabilities), accuracy).alias("_p"),
    )
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return agg.select("year", "units", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def year_over_year(fact: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Change of each measure against the same area's previous year, where both are present."""
    long = fact.select(
        "area_code", "year",
        *[F.col(m).cast("decimal(20,2)").alias(m) for m in measures],
    ).unpivot(["area_code", "year"], measures, "measure", "value").where(F.col("value").isNotNull())
    w = Window.partitionBy("area_code", "measure").orderBy("year")
    prev = long.withColumn("_prev_year", F.lag("year").over(w)).withColumn("prev_value", F.lag("value").over(w))
    out = prev.where(F.col("_prev_year") == F.col("year") - 1)
    change = (F.col("value") - F.col("prev_value")).cast("decimal(21,2)")
    return out.select(
        "area_code", "year", "measure", "value", "prev_value", change.alias("change"),
        F.when(F.col("prev_value") != 0, F.lit(100.0) * change.cast("double") / F.col("prev_value").cast("double"))
        .alias("pct_change"),
    )


def gap_fill(fact: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Each area's measures for every year between known values; years without one lie on the line between their neighbours."""
    known = fact.select("area_code", "year", *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        ["area_code", "year"], measures, "measure", "value").where(F.col("value").isNotNull())
    w = Window.partitionBy("area_code", "measure").orderBy("year")
    year = F.col("year").cast("int")
    spans = known.select("area_code", "measure", year.alias("_from"), "value",
                         F.lead(year).over(w).alias("_to"), F.lead("value").over(w).alias("_next"))
    years = F.explode(F.sequence("_from", F.coalesce(F.col("_to") - 1, F.col("_from")))).alias("_year")
    estimated = F.col("_year") > F.col("_from")
    on_line = F.col("value") + (F.col("_next") - F.col("value")) * (F.col("_year") - F.col("_from")) / (F.col("_to") - F.col("_from"))
    return spans.select("*", years).select(
        "area_code", "measure", F.col("_year").cast("smallint").alias("year"),
        F.when(estimated, on_line).otherwise(F.col("value")).alias("value"), estimated.alias("estimated"))
