"""Texts with very many matches. All numbers and credentials are made up for the test."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from rocznik.llm.personal_data import personal_data
from rocznik.llm.secret_scan import ALPHABET, masked, secret_spans


def test_places_and_masks_in_long_lists(spark):
    text = " żó ".join(f"token={i:08d}" + ("0123456789abcdef" * 2 if i % 7 == 0 else "") for i in range(1500))
    found = secret_spans(spark.createDataFrame([(text,)], "text STRING"), table=[0.0] * len(ALPHABET) ** 2)
    row = found.select("found", masked(F.col("text"), F.col("found")).alias("masked")).first()
    assert [(s.start, s.end) for s in row.found if s.kind == "assign"] == [m.span() for m in re.finditer(r"token=\w+", text, re.ASCII)]
    assert row.masked == re.sub(r"token=\w+", "[SECRET]", text, flags=re.ASCII)


def test_time_grows_with_the_number_of_matches(spark):
    docs = spark.createDataFrame([(1, " ".join(f"10.0.{i % 256}.7 n{i}" for i in range(50_000)))], "doc_id INT, text STRING")
    started = time.monotonic()
    row = personal_data(docs).select(F.size("ip").alias("ip"), F.element_at("ip", -1)["end"].alias("end")).first()
    assert row.ip == 50_000 and time.monotonic() - started < 60
