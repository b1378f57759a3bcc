"""Landed API pages: parsing, flattening and the scope of an extract.

Each page body is a JSON object ``{"results": [{"id", "name", "values":
[{"year", "val"}]}], "links": {"next"}}``.  Bodies are parsed on the JVM into
Spark's VARIANT type, so every path is read on its own and one malformed
field never hides the rest of the page.  Numeric ``val`` tokens are quoted
before parsing, so a value keeps the exact text the API wrote (``1900.0``
stays ``1900.0``, ``12000000.50`` is not rewritten as a double).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rocznik.functions.cleaning import year_int
from rocznik.functions.codes import code_from_unit_id

# A JSON number given as the value of a "val" key, up to the next comma or brace.
VAL_NUMBER = r'([{,]\s*"val"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(\s*[,}])'


def quote_val_numbers(body: Column) -> Column:
    """Turn every numeric ``val`` into a JSON string holding the same characters."""
    return F.regexp_replace(body, VAL_NUMBER, '$1"$2"$3')


def crawl_of(url: Column) -> Column:
    """The integer of the url's ``crawl`` query parameter."""
    return F.try_parse_url(url, F.lit("QUERY"), F.lit("crawl")).try_cast("bigint")


def _results(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.results", "array<variant>")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``crawl``, ``readable``, the parsed document ``doc`` and ``next_url``.

    ``next_url`` is NULL when links.next is absent, null, empty or the body
    is not valid JSON.  Of repeated keys the last one counts.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first document.  So the body is put into an array, followed by its own hash: only when
    # the body is exactly one document does the array hold two elements, the second being the hash.
    mark = F.sha2("body", 256)
    whole = F.try_parse_json(F.concat(F.lit("["), quote_val_numbers(F.col("body")), F.lit(',"'), mark, F.lit('"]')))
    alone = (F.size(F.try_variant_get(whole, "$", "array<variant>")) == 2) & (F.try_variant_get(whole, "$[1]", "string") == mark)
    doc = F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))
    parsed = pages.withColumn("crawl", crawl_of(F.col("url"))).withColumn("doc", doc)
    nxt = F.try_variant_get(F.col("doc"), "$.links.next", "string")
    return parsed.withColumn("readable", F.col("doc").isNotNull()).withColumn(
        "next_url", F.when(nxt != "", nxt)
    )


def scan(pages: DataFrame) -> DataFrame:
    """One row per landed page: readable, result and value counts, next url."""
    parsed = parse_pages(pages)
    results = _results(F.col("doc"))
    value_sizes = F.transform(
        results, lambda r: F.coalesce(F.size(F.try_variant_get(r, "$.values", "array<variant>")), F.lit(0))
    )
    return parsed.select(
        "page_id", "variable_id", "page_no", "crawl", "readable",
        F.coalesce(F.size(results), F.lit(0)).cast("int").alias("results_count"),
        F.coalesce(F.aggregate(value_sizes, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("int").alias("value_count"),
        "next_url",
    )


def unreadable(pages: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON, with their url, for quarantine."""
    return parse_pages(pages).where(~F.col("readable")).select("page_id", "variable_id", "page_no", "url", "body", "fetched_at")


def flatten(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per value of each unit of every readable page; no deduplication.

    Absent or empty arrays give no rows.  ``value`` is the text as written.
    """
    keep = keep or ["page_id", "variable_id", "page_no"]
    units = parsed.where(F.col("readable")).select(*keep, F.explode(_results(F.col("doc"))).alias("_u"))
    values = units.select(
        *keep,
        F.try_variant_get(F.col("_u"), "$.id", "string").alias("unit_id"),
        F.try_variant_get(F.col("_u"), "$.name", "string").alias("unit_name"),
        F.explode(F.try_variant_get(F.col("_u"), "$.values", "array<variant>")).alias("_v"),
    )
    return values.select(
        *keep, "unit_id", "unit_name",
        year_int(F.try_variant_get(F.col("_v"), "$.year", "string")).alias("year"),
        F.try_variant_get(F.col("_v"), "$.val", "string").alias("value"),
    )


def in_scope(rows: DataFrame, variable_ids: list[int], first_year: int = 1999) -> DataFrame:
    """Rows of catalogued variables from ``first_year`` on (no upper bound)."""
    return rows.where(F.col("variable_id").isin(variable_ids) & (F.col("year") >= first_year))


def with_anchor_codes(rows: DataFrame, anchor_variable: int) -> DataFrame:
    """Add area_code derived from the unit id on rows of the anchor variable."""
    return rows.withColumn(
        "area_code", F.when(F.col("variable_id") == anchor_variable, code_from_unit_id(F.col("unit_id")))
    )


def distinct_urls(parsed: DataFrame) -> DataFrame:
    """One page per (crawl, url): the landing with the smallest page_id stands for repeats."""
    first = parsed.groupBy("crawl", "url").agg(F.min("page_id").alias("page_id"))
    return parsed.join(first, ["crawl", "url", "page_id"], "left_semi")
