"""The forecast model and the approximate figures, against exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rocznik.jobs import analytics, landing
from rocznik.operators.indicators import counted_rows
from rocznik.tables import read_table
from tests.support import data_dir, spark_rows


def test_the_model_table_carries_line_error_and_forecast(spark):
    base = data_dir("sf0.01")
    model = {r.grp: r for r in analytics.readership_forecast_model(spark, base).collect()}
    lines = {r.grp: r for r in analytics.trend_fit(spark, base).collect()}
    errors = {r.grp: r.rmse for r in analytics.trend_rmse(spark, base).collect()}
    ahead = {r.grp: r.forecast for r in analytics.trend_forecast(spark, base).where("year = 2030").collect()}
    assert model.keys() == lines.keys() and len(model) > 1
    for grp, r in model.items():
        assert (r.points, r.first_year, r.last_year) == (lines[grp].points, lines[grp].first_year, lines[grp].last_year)
        assert [r.slope, r.intercept, r.rmse, r.forecast_at_horizon] == pytest.approx([lines[grp].slope, lines[grp].intercept, errors[grp], ahead[grp]])


def test_approximate_counts_and_percentiles_are_close(spark):
    base = data_dir("sf0.01")
    exact = landing.landing_file_audit(spark, base).where("rows > 0").select("run_id", "variable_id", "rows", "units")
    both = landing.approx_unit_counts(spark, base).join(exact.withColumnRenamed("rows", "n"), ["run_id", "variable_id"])
    assert both.count() == exact.count()
    assert both.where("rows <> n OR abs(units_est - units) > greatest(1, 0.05 * units)").count() == 0

    rates = counted_rows(read_table(spark, base, "stored_fact")).select("year", (1000.0 * F.col("readers") / F.col("population").cast("double")).alias("rate"))
    exact = rates.groupBy("year").agg(F.count("*").alias("units"), *[F.percentile_approx("rate", p, 1_000_000).alias(n) for n, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))])
    assert spark_rows(analytics.rate_percentiles_approx(spark, base)) == spark_rows(exact)
