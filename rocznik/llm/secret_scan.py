"""Credentials in texts: known formats, and strings that look random by their characters.

Two Markov models of neighbouring characters, one of random strings and one of ordinary identifiers, are trained on
labelled strings. A long token whose likelihood ratio favours the random model is reported as `random`. Everything
runs as column expressions; the trained table has one number for each pair of characters.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rocznik.llm.spans import outside, replaced, with_matches

#: Known credential formats, each with a literal that every match holds; the value of an assignment is its second group.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ""),
    "access": (r"AKIA[A-Z0-9]+", "AKIA"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}+", ""),
}
MIN_ASSIGNED, MIN_ACCESS = 8, 16
#: Tokens that the character models judge.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_TOKEN = {"random": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+", "")}
_IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}+"
#: Labelled strings are taken from at most this many texts of either kind.
SAMPLE_TEXTS = 4000
#: Least log-likelihood ratio, in nats: odds that outweigh how rare secrets are among tokens.
MIN_RATIO = 14.0


def _known(texts: DataFrame) -> DataFrame:
    """Adds `base`: credentials in a known format, by start."""
    rows = with_matches(texts, PATTERNS, value_group={"assign": 2})
    rows = rows.withColumns({"assign": F.filter("assign", lambda s: F.length(s["value"]) >= MIN_ASSIGNED),
                             "access": F.filter("access", lambda s: F.length(s["value"]) >= MIN_ACCESS)})
    order = {kind: i for i, kind in enumerate(PATTERNS)}
    rank = lambda s: F.struct(s["start"], F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), s["kind"]).alias("rank"), s.alias("span"))
    return rows.withColumn("base", F.transform(F.array_sort(F.transform(F.concat(*PATTERNS), rank)), lambda x: x["span"]))


def _pair_counts(strings: DataFrame) -> Counter:
    """How often each pair of neighbouring characters occurs in strings(value)."""
    pairs = strings.where("length(value) > 1").select(F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))).alias("pair"))
    return Counter({row.pair: row["count"] for row in pairs.groupBy("pair").count().collect()})


def _drawn(texts: DataFrame, n: int) -> DataFrame:
    """The n different texts with the lowest hashes. Only hashes are sorted, so no task gathers texts that are not drawn."""
    hashed = texts.select(F.xxhash64("text").alias("hash"), "text")
    last = hashed.select("hash").distinct().orderBy("hash").limit(n).agg(F.max("hash")).first()[0]
    return hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.first("text").alias("text"))


def labelled_strings(docs: DataFrame, text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> tuple[DataFrame, DataFrame]:
    """(random, ordinary) strings: values in a known credential format, and the other long tokens of ordinary texts."""
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    drawn = _drawn(texts, sample_texts)
    keyed = _drawn(texts.where(F.rlike("text", F.lit("AKIA[A-Z0-9]{12}|[0-9a-f]{32}"))), sample_texts)
    random = _known(keyed).select(F.explode("base").alias("s")).select("s.value")
    ordinary = drawn.where(~F.rlike("text", F.lit("(?i)AKIA|password|passwd|secret|token|api_?key|[0-9a-f]{32}")))
    return random, ordinary.select(F.explode(F.regexp_extract_all("text", F.lit(_IDENTIFIER), F.lit(0))).alias("value"))


def train(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log-likelihood ratio for each pair of ALPHABET characters, row by first character.

    The labelled secrets come in few formats, so the random model is half what they show and half an even draw.
    """
    good, bad = _pair_counts(ordinary), _pair_counts(random)
    size, table = len(ALPHABET), []
    for a in ALPHABET:
        secrets, words = (max(1, sum(c[a + b] for b in ALPHABET)) for c in (bad, good))
        table += [math.log((bad[a + b] / secrets + 1 / size) / 2) - math.log((good[a + b] + 0.1) / (words + 0.1 * size)) for b in ALPHABET]
    return table


def log_ratio(value: Column, table: list[float]) -> Column:
    """Sum of the trained ratios over the neighbouring characters of a string of ALPHABET characters."""
    ratios, letters = F.split(F.lit(",".join(f"{x:.4f}" for x in table)), ",").cast("array<double>"), F.lit(ALPHABET)
    place = lambda i: F.position(F.substring(value, i, F.lit(1)), letters)
    pair = lambda i: F.get(ratios, (place(i) - 1) * len(ALPHABET) + place(i + 1) - 1)
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda total, i: total + F.coalesce(pair(i), F.lit(0.0)))


def secret_spans(docs: DataFrame, table: list[float] | None = None, text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Every row of docs with `known` and `found`: arrays of spans (kind, start, end, value, before).

    known holds credentials in a known format; found adds tokens that the character models take for random and that touch
    none of these. Both are by start; a null text has none. Without a table the models are trained on docs. Columns of
    docs named known or found are replaced.
    """
    table = table or train(*labelled_strings(docs, text_col))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = with_matches(_known(rows), _TOKEN)
    random = F.filter(outside(F.col("random"), F.col("base")), lambda s: log_ratio(s["value"], table) >= min_ratio)
    found = F.array_sort(F.concat("base", random), lambda a, b: a["start"] - b["start"])
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("known", "found")]
    return rows.select(*kept, F.col("base").alias("known"), found.alias("found"))


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each span replaced. Spans must be by start; where they overlap, one mask stands for all."""
    return replaced(text, spans, mask)
