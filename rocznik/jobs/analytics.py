"""Report jobs on the fact table: indicators, benchmarks, rankings, trends and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.functions import codes
from rocznik.jobs.warehouse import current_batch
from rocznik.operators import indicators, register, territory, trend
from rocznik.session import new_run_dir
from rocznik.tables import read_table


def _fact(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_fact")


def area_classification(spark: SparkSession, base: str) -> DataFrame:
    return indicators.with_area_parts(_fact(spark, base)).select(
        "area_code", "year", "province", "kind", "municipality_type")


def absolute_indicators(spark: SparkSession, base: str) -> DataFrame:
    return indicators.absolute_indicators(_fact(spark, base))


def relative_indicators(spark: SparkSession, base: str) -> DataFrame:
    return indicators.relative_indicators(_fact(spark, base))


def regional_benchmark(spark: SparkSession, base: str) -> DataFrame:
    return indicators.regional_benchmark(_fact(spark, base))


def readership_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Province rates built straight from the current landing's pivoted batch."""
    return indicators.rate_by_province(current_batch(spark, base)).select(
        "province", "year", "units", "readers", "population", "readers_per_1000")


def indicator_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return indicators.top_k_by_rate(_fact(spark, base), k)


def rate_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return indicators.rate_percentiles(_fact(spark, base))


def year_over_year_change(spark: SparkSession, base: str) -> DataFrame:
    return indicators.year_over_year(_fact(spark, base))


def rate_series_by_type(spark: SparkSession, base: str) -> DataFrame:
    return trend.rate_series(_fact(spark, base))


def trend_fit(spark: SparkSession, base: str) -> DataFrame:
    return trend.fit_lines(trend.rate_series(_fact(spark, base)))


def trend_forecast(spark: SparkSession, base: str, until: int = 2030) -> DataFrame:
    return trend.forecast(trend.fit_lines(trend.rate_series(_fact(spark, base))), until)


def trend_rmse(spark: SparkSession, base: str) -> DataFrame:
    series = trend.rate_series(_fact(spark, base))
    return trend.fit_error(series, trend.fit_lines(series))


def readership_forecast_model(spark: SparkSession, base: str) -> DataFrame:
    return trend.readership_model(_fact(spark, base))


def registry_latest(spark: SparkSession, base: str) -> DataFrame:
    return register.registry_latest(read_table(spark, base, "registry"))


def area_labels(spark: SparkSession, base: str) -> DataFrame:
    return register.area_labels(read_table(spark, base, "stored_area"), read_table(spark, base, "registry"))


def report_fact_view(spark: SparkSession, base: str) -> DataFrame:
    """Write the report's wide dataset and return it as written."""
    labels = register.area_labels(read_table(spark, base, "stored_area"), read_table(spark, base, "registry"))
    view = register.report_view(_fact(spark, base), labels)
    out = new_run_dir(spark, "report_fact_view")
    view.sortWithinPartitions("year", "area_code").write.parquet(out)
    return spark.read.parquet(out)


def province_trend_fit(spark: SparkSession, base: str, until: int = 2030) -> DataFrame:
    """Trend line of each province, as a whole and per municipality type, with its forecast."""
    return trend.province_lines(_fact(spark, base), until)


def forecast_backtest(spark: SparkSession, base: str, min_points: int = 10) -> DataFrame:
    """How far the trend lines miss years they have not seen, by number of years ahead."""
    return trend.backtest(trend.rate_series(_fact(spark, base)), min_points)


def measure_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of registered municipalities with a value, per measure and year."""
    return register.measure_coverage(_fact(spark, base), read_table(spark, base, "stored_year"), read_table(spark, base, "registry"))


def fact_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Yearly series with missing values estimated between known years."""
    return indicators.gap_fill(_fact(spark, base))


def comparable_series(spark: SparkSession, base: str) -> DataFrame:
    """Sums per comparable area and year, across splits, mergers and renumberings."""
    return territory.comparable_series(_fact(spark, base), read_table(spark, base, "unit_codes"))


def unit_code_history(spark: SparkSession, base: str) -> DataFrame:
    """Which codes every unit carried in which years, and which unit lists say so."""
    return territory.code_history(read_table(spark, base, "unit_codes"))
