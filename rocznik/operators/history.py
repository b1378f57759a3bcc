"""Questions to the history of the fact: every state of a row, with the runs that brought and replaced it.

``states`` is the table that ``plans.runs.fact_states`` makes: ``since_run`` is
NULL for rows stored before the first run, ``until_run`` for states that stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rocznik.functions import codes
from rocznik.operators.indicators import counted_rows, ratio
from rocznik.tables import FACT_KEYS, MEASURES


def repaired_fact(states: DataFrame) -> DataFrame:
    """The latest fact, with every missing measure taken from the last state that had it; ``restored`` names those.

    One aggregation by key: the last state gives the row, and for each measure
    the last state in which it is not NULL gives its last known value.
    """
    order = F.coalesce("since_run", F.lit(-(2**31)))
    latest = states.groupBy(*FACT_KEYS).agg(
        F.max_by(F.struct(*MEASURES), order).alias("_now"),
        *[F.max_by(m, F.when(F.col(m).isNotNull(), order)).alias(m) for m in MEASURES],
    )
    filled = [F.when(F.col(f"_now.{m}").isNull() & F.col(m).isNotNull(), F.lit(m)) for m in sorted(MEASURES)]
    return latest.select(*FACT_KEYS, *MEASURES, F.array_compact(F.array(*filled)).alias("restored"))


def forecast_revisions(states: DataFrame, runs: list[int], until: int = 2030, country: str = "country") -> DataFrame:
    """Readership trend line and forecast per municipality type and for the country, after every one of ``runs``.

    A state adds its readers and residents to its year's sums when it comes and
    takes them away when it goes.  Running totals of these changes give the
    sums after each run, so the fact is read once, not once for each run.
    """
    start = min(runs, default=0) - 1  # stands for the fact before the first run
    rows = counted_rows(states).withColumn("_type", codes.municipality_type(F.col("area_code")))
    change = lambda run, sign: [run.alias("run_id"), *[(F.col(m) * sign).alias(m) for m in ("readers", "population")], F.lit(sign).alias("n")]
    changes = rows.select("_type", "year", *change(F.coalesce("since_run", F.lit(start)), 1)).unionByName(
        rows.where("until_run IS NOT NULL").select("_type", "year", *change(F.col("until_run"), -1)))
    sums = changes.groupingSets([["_type", "year", "run_id"], ["year", "run_id"]], "_type", "year", "run_id").agg(
        F.grouping_id().alias("_gid"), *[F.sum(c).alias(c) for c in ("readers", "population", "n")])
    sums = sums.withColumn("grp", F.when(F.col("_gid") == 0, F.col("_type")).otherwise(F.lit(country))).drop("_type", "_gid")

    every_run = F.explode(F.array(*[F.lit(r) for r in [start, *sorted(runs)]])).alias("run_id")
    grid = sums.select("grp", "year").distinct().select("grp", "year", every_run)
    so_far = Window.partitionBy("grp", "year").orderBy("run_id")
    stands = grid.join(sums, ["grp", "year", "run_id"], "left").select(
        "grp", "year", "run_id", ratio(F.sum("readers").over(so_far), F.sum("population").over(so_far), 1000.0).alias("rate"))
    x = F.when(F.col("rate").isNotNull(), F.col("year").cast("double"))
    lines = stands.groupBy("grp", "run_id").agg(
        F.count("rate").alias("points"), F.regr_slope("rate", x).alias("slope"), F.regr_intercept("rate", x).alias("_intercept"))
    has_line = F.col("points") >= 2
    forecast = F.when(has_line, F.col("_intercept") + F.col("slope") * F.lit(float(until)))
    return lines.select(
        "run_id", "grp", "points", F.when(has_line, F.col("slope")).alias("slope"), forecast.alias("forecast"),
    ).withColumn("previous", F.lag("forecast").over(Window.partitionBy("grp").orderBy("run_id"))).where(
        (F.col("run_id") > start) & (F.col("points") > 0))
