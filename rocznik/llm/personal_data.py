"""Personal data in texts: known formats, then identifiers found through the words that announce them.

Matches of the known formats are the seeds. The one or two words before an entity form a lexical pattern. Patterns and the
strings they announce make a graph: a pattern is worth the mean of its strings, a string the most of its patterns, and
both are scored anew in each round. Strings with a digit that stand behind a pattern of high worth are reported as
`id`, whatever their format. Everything runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rocznik.llm.spans import outside, with_matches
from rocznik.llm.storage import written

#: Known formats by kind, each with a literal that every match holds. A run of characters is only entered at its start,
#: or where the last match ended, so that long runs are read once.
PATTERNS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){12,}+", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
KINDS = [*PATTERNS, "id"]
#: Words with a digit, of which some are identifiers without a known format.
_CANDIDATE = {"id": (r"(?<![^\x20\x09-\x0D])[^0-9\x20\x09-\x0D]*+[0-9][^\x20\x09-\x0D]*+", "")}
_BYTE_PART = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, F.lit("[^0-9]"), F.lit(""))


def passes_luhn(digits: Column) -> Column:
    """Whether the checksum of card numbers holds: every second digit from the right counts double, less nine if over nine."""
    digit = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    part = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def _known(texts: DataFrame) -> DataFrame:
    """An array of spans for each kind of PATTERNS."""
    length = lambda s: F.length(_digits(s["value"]))
    card = lambda s: F.when(length(s).between(13, 19), passes_luhn(_digits(s["value"]))).otherwise(False)
    return with_matches(texts, PATTERNS, context=True).withColumns({
        "ip": F.filter("ip", lambda s: F.forall(F.split(s["value"], r"\."), lambda part: F.rlike(part, F.lit(_BYTE_PART)))),
        "card": F.filter("card", card),
        "phone": F.filter("phone", lambda s: length(s).between(9, 15))})


def _announced_by(span: Column) -> Column:
    """The last two words before a span, lower-cased and without marks, or the only one since the text's start or the last
    word with a digit or @; null where none stands there."""
    since = F.regexp_replace(F.lower(span["before"]), F.lit(r"(?s)^.*[0-9@]\S*"), F.lit(""))
    words = F.regexp_extract(since, r"(?<!\p{L})(?:\p{L}++[^\p{L}]++)?\p{L}++[^\p{L}]*+$", 0)
    return F.nullif(F.trim(F.regexp_replace(words, r"[^\p{L}]+", " ")), F.lit(""))


def trusted_patterns(mentions: DataFrame, rounds: int = 3, min_worth: float = 0.8, min_seeds: int = 5) -> DataFrame:
    """(pattern) for the lexical patterns of mentions(pattern, value, seed) that announce personal data.

    A pattern needs `min_seeds` different seeds and, after the last round, a worth of `min_worth`. One phantom string
    without worth is added to each pattern, so rare patterns stay low.
    """
    links = mentions.where("pattern is not null").groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    links = written(mentions.sparkSession, links, "announced_strings")
    scored = links.withColumn("worth", F.col("seed"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg((F.sum("worth") / (F.count("*") + 1)).alias("pattern_worth"), F.sum("seed").alias("seeds"))
        strings = links.join(patterns, "pattern").groupBy("value").agg(F.max("pattern_worth").alias("string_worth"))
        scored = links.join(strings, "value").select("pattern", "value", "seed", F.greatest("seed", "string_worth").alias("worth"))
    last = scored.groupBy("pattern").agg((F.sum("worth") / (F.count("*") + 1)).alias("pattern_worth"), F.sum("seed").alias("seeds"))
    return last.where((F.col("pattern_worth") >= min_worth) & (F.col("seeds") >= min_seeds)).select("pattern")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3) -> DataFrame:
    """(id_col, email, ip, card, phone, id) for every row of docs, each kind an array of spans (kind, start, end, value, before).

    The first four are matches of the known formats, in order; id holds what the learnt patterns announce and touches
    none of them. A null text has none. Repeated rows and rows without an id are kept apart.
    """
    texts = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = with_matches(_known(texts), _CANDIDATE, context=True, alike=True)
    rows = found.select(F.monotonically_increasing_id().alias("row"), "key", *PATTERNS, outside(F.col("id"), F.concat(*PATTERNS)).alias("id"))
    rows = written(docs.sparkSession, rows, "personal_data")

    seeds = rows.select(F.explode(F.concat(*PATTERNS)).alias("s")).select(_announced_by(F.col("s")).alias("pattern"), "s.value", F.lit(True).alias("seed"))
    others = rows.select("row", F.explode("id").alias("s")).select("row", "s", _announced_by(F.col("s")).alias("pattern"))
    trusted = trusted_patterns(seeds.unionByName(others.select("pattern", "s.value", F.lit(False).alias("seed"))), rounds)
    new = others.join(trusted, "pattern").groupBy("row").agg(F.array_sort(F.collect_list("s"), lambda a, b: a["start"] - b["start"]).alias("id"))
    kept = rows.drop("id").join(new, "row", "left")
    return kept.select(F.col("key").alias(id_col), *PATTERNS, F.coalesce("id", F.array().cast(rows.schema["id"].dataType)).alias("id"))
