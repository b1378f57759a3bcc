"""A five-unit panel loaded twice, written out by hand (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

OBS_SCHEMA = ("run_id int, variable_id int, unit_id string, unit_name string, year string, value string, "
              "area_code string, fetched_at timestamp")
REG_SCHEMA = "woj string, pow string, gmi string, rodz string, nazwa string, nazwa_dod string, stan_na string"

VARIABLES = {"population": 1645341, "readers": 35719, "loans": 35715, "holdings": 35720,
             "branches": 35718, "spending": 76809}
UNITS = {
    "A": ("000200008021", "0208021"),
    "B": ("000200008072", "0208072"),
    "C": ("001400005043", "1405043"),
    "D": ("001400099011", "1499011"),
    "E": ("001400006012", "1406012"),
}
# unit, year, measure, landed text
FIRST_LOAD = [
    ("A", 2022, "population", "10000"), ("A", 2022, "readers", "2000"), ("A", 2022, "loans", "30 000"),
    ("A", 2022, "holdings", "50000"), ("A", 2022, "branches", "3"), ("A", 2022, "spending", "250000,50"),
    ("A", 2023, "population", "10000"), ("A", 2023, "readers", "1900"),
    ("A", 2024, "population", "10000"), ("A", 2024, "readers", "1700"),
    ("B", 2022, "population", "2000"), ("B", 2022, "readers", "200"), ("B", 2022, "readers", "99"),
    ("B", 2023, "population", "2000"), ("B", 2023, "readers", "180"),
    ("B", 2024, "population", "2000"), ("B", 2024, "readers", "160"),
    ("C", 2022, "population", "5000"), ("C", 2022, "readers", "750"),
    ("C", 2023, "population", "5000"),
    ("C", 2024, "population", "0"), ("C", 2024, "readers", "700"),
    ("D", 2022, "population", "800"), ("D", 2022, "readers", "80"),
    ("E", 2021, "readers", "50"),
]
SECOND_LOAD = [("A", 2022, "readers", "2100"), ("A", 2025, "readers", "1600")]


def observations(spark, rows, run_id=1):
    t0 = dt.datetime(2025, 1, 6, 2, 0)
    out = []
    for i, (unit, year, measure, text) in enumerate(rows):
        unit_id, code = UNITS[unit]
        anchor = measure == "population"
        out.append((run_id, VARIABLES[measure], unit_id, f"Unit {unit}", str(year), text,
                    code if anchor else None, t0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(out, OBS_SCHEMA)


def registry(spark, with_a=True):
    rows = [("14", "05", "04", "3", "C", "gmina miejsko-wiejska", "2025-01-01"),
            ("02", "08", "07", "2", "B", "gmina wiejska", "2025-01-01"),
            ("14", "06", "01", "2", "E", "gmina wiejska", "2025-01-01")]
    if with_a:
        rows += [("02", "08", "02", "1", "A", "gmina miejska", "2025-01-01")] * 2
    return spark.createDataFrame(rows, REG_SCHEMA)
