"""Readership trend per municipality type: yearly series, least-squares lines, forecasts, fit error.

The series is small (types x years), but it is derived from the whole fact
table with one aggregation, and each line comes from Spark's built-in
regression aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rocznik.functions import codes
from rocznik.operators.indicators import counted_rows, ratio


def rate_series(fact: DataFrame, labels: Mapping[str, str] = codes.MUNICIPALITY_TYPES,
                country: str = "country") -> DataFrame:
    """Rate (1000 * sum readers / sum population) per municipality type and year, and for the country."""
    rows = counted_rows(fact).withColumn("_type", codes.municipality_type(F.col("area_code"), labels))
    grouped = rows.groupingSets([["_type", "year"], ["year"]], "_type", "year").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("units"),
        F.sum("readers").alias("_r"), F.sum("population").alias("_p"),
    )
    return grouped.select(
        F.when(F.col("_gid") == 0, F.col("_type")).otherwise(F.lit(country)).alias("grp"),
        "year", "units", ratio(F.col("_r"), F.col("_p"), 1000.0).alias("rate"),
    )


def fit_lines(series: DataFrame, x: str = "year", y: str = "rate", by: str | list[str] = "grp") -> DataFrame:
    """Ordinary least-squares line of ``y`` on ``x`` per group; NULL with fewer than two distinct x."""
    by = [by] if isinstance(by, str) else by
    pts = series.where(F.col(y).isNotNull())
    agg = pts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(x).alias("_xs"),
        F.min(x).alias("first_year"), F.max(x).alias("last_year"),
        F.regr_slope(F.col(y), F.col(x).cast("double")).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x).cast("double")).alias("_intercept"),
    )
    has_line = F.col("_xs") >= 2
    return agg.select(
        *by, "points", "first_year", "last_year",
        F.when(has_line, F.col("_slope")).alias("slope"), F.when(has_line, F.col("_intercept")).alias("intercept"),
    )


def forecast(lines: DataFrame, until: int = 2030, by: str = "grp") -> DataFrame:
    """One row per year after each line's last year up to ``until``: intercept + slope * year."""
    with_line = lines.where(F.col("slope").isNotNull() & (F.col("last_year") < until))
    years = with_line.select(by, "slope", "intercept",
                             F.explode(F.sequence(F.col("last_year").cast("int") + 1, F.lit(until))).alias("year"))
    return years.select(by, F.col("year").cast("smallint").alias("year"),
                        (F.col("intercept") + F.col("slope") * F.col("year").cast("double")).alias("forecast"))


def fit_error(series: DataFrame, lines: DataFrame, x: str = "year", y: str = "rate", by: str = "grp") -> DataFrame:
    """Root mean squared in-sample error of each group's line; NULL without a line."""
    joined = series.where(F.col(y).isNotNull()).join(lines.select(by, "slope", "intercept"), by, "inner")
    resid = F.col(y) - (F.col("intercept") + F.col("slope") * F.col(x).cast("double"))
    err = joined.groupBy(by).agg(F.sqrt(F.avg(F.pow(resid, 2))).alias("rmse"))
    return lines.select(by, "points").join(err, by, "left").select(
        by, "points", F.when(F.col("points").isNotNull(), F.col("rmse")).alias("rmse")
    )


def readership_model(fact: DataFrame, until: int = 2030) -> DataFrame:
    """The fitted model per group: line, fit error and the forecast for ``until``."""
    series = rate_series(fact)
    lines = fit_lines(series)
    err = fit_error(series, lines).select("grp", "rmse")
    return lines.join(err, "grp", "left").select(
        "grp", "points", "first_year", "last_year", "slope", "intercept", "rmse",
        F.lit(until).cast("smallint").alias("horizon"),
        (F.col("intercept") + F.col("slope") * F.lit(float(until))).alias("forecast_at_horizon"),
    )


def province_lines(fact: DataFrame, until: int = 2030, whole: str = "all") -> DataFrame:
    """Trend line of each province, as a whole and per municipality type, with its forecast for ``until``."""
    rows = counted_rows(fact).select(
        codes.province(F.col("area_code")).alias("province"), codes.municipality_type(F.col("area_code")).alias("_type"),
        "year", "readers", "population")
    sums = rows.groupingSets([["province", "_type", "year"], ["province", "year"]], "province", "_type", "year").agg(
        F.grouping_id().alias("_gid"), ratio(F.sum("readers"), F.sum("population"), 1000.0).alias("rate"))
    series = sums.withColumn("grp", F.when(F.col("_gid") == 0, F.col("_type")).otherwise(F.lit(whole)))
    return fit_lines(series, by=["province", "grp"]).withColumn(
        "forecast", F.col("intercept") + F.col("slope") * F.lit(float(until)))


def backtest(series: DataFrame, min_points: int = 10, x: str = "year", y: str = "rate", by: str = "grp") -> DataFrame:
    """Forecast error by number of years ahead, over every cut of the series with ``min_points`` or more points.

    The line of each cut is fitted on the points up to it: a running regression
    over the ordered series, which reads each point once instead of fitting
    every cut anew.  It then predicts every later point of its group.
    """
    points = series.where(F.col(y).isNotNull()).select(by, F.col(x).cast("int").alias(x), y)
    so_far = Window.partitionBy(by).orderBy(x).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = points.select(
        by, F.col(x).alias("_cut"), F.count(F.lit(1)).over(so_far).alias("_n"),
        F.regr_slope(F.col(y), F.col(x).cast("double")).over(so_far).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x).cast("double")).over(so_far).alias("_intercept"),
    ).where((F.col("_n") >= min_points) & F.col("_slope").isNotNull())
    error = F.col("_intercept") + F.col("_slope") * F.col(x) - F.col(y)
    return cuts.join(points, by).where(F.col(x) > F.col("_cut")).groupBy(by, (F.col(x) - F.col("_cut")).alias("horizon")).agg(
        F.count(F.lit(1)).alias("predictions"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("mean_error"))
