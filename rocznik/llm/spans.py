"""Places of pattern matches in texts, as column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
#: Characters kept of what stands before a match.
CONTEXT_CHARS = 60
#: Long arrays are worked on in blocks of this size, so that time does not grow with the square of their length.
_BLOCK = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often, or in whatever lambda, the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(values: Column) -> Column:
    """The numbers of the blocks of an array that is not empty."""
    return F.sequence(F.lit(0), ((F.size(values) - 1) / _BLOCK).cast("int"))


def _block(values: Column, number: Column) -> Column:
    return F.slice(values, number * _BLOCK + 1, F.lit(_BLOCK))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of numbers from 0 that is not empty, step (a sum or a maximum) over all values up to it."""
    scan = lambda some, first: F.aggregate(some, F.array(first), lambda done, x: F.concat(done, F.array(step(F.element_at(done, -1), x))))
    start = lambda v: scan(F.transform(_blocks(v), lambda b: F.aggregate(_block(v, b), F.lit(0), lambda a, b: step(a, b))), F.lit(0))
    return bound(values, lambda v: bound(start(v), lambda before: F.flatten(
        F.transform(_blocks(v), lambda b: F.slice(scan(_block(v, b), F.get(before, b)), F.lit(2), F.lit(_BLOCK))))))


def with_matches(rows: DataFrame, patterns: dict[str, tuple[str, str]], text: str = "text", value_group: dict[str, int] | None = None,
                 context: bool = False, alike: bool = False) -> DataFrame:
    """Adds for each kind an array of SPAN with its leftmost non-overlapping matches, in order.

    patterns maps a kind to a regular expression, which must not match an empty string, and to a literal that every
    match holds ("" if none): texts without it are not searched. start and end count code points. `value_group` names
    the group that value holds, if not the whole match. With `context`, before is what ends the text before the match, from the
    last match at most; matches listed with commas or semicolons share what stands before the first, with `alike` only if they
    differ in nothing but digits.
    """
    value_group = value_group or {}
    for kind, (pattern, holds) in patterns.items():
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        rows = rows.withColumn(kind, F.when(F.contains(F.col(text), F.lit(holds)), found) if holds else found)
    # The stretches between matches give their places: everything before a match has a known length.
    gaps = {f"{kind}_gaps": F.when(F.size(kind) > 0, F.split(text, pattern, -1)) for kind, (pattern, _) in patterns.items()}
    values = {f"{kind}_values": F.when(F.size(kind) > 0, F.regexp_extract_all(text, F.lit(patterns[kind][0]), F.lit(group))) for kind, group in value_group.items()}
    rows = rows.withColumns(gaps | values)
    return rows.withColumns({kind: _placed(kind, kind in value_group, context, alike) for kind in patterns}).drop(*gaps, *values)


def _placed(kind: str, has_group: bool, context: bool, alike: bool) -> Column:
    lengths = F.slice(F.zip_with(kind, f"{kind}_gaps", lambda match, gap: F.length(match) + F.length(gap)), F.lit(1), F.size(kind))
    found = F.struct(F.col(kind).alias("match"), F.col(f"{kind}_values" if has_group else kind).alias("value"),
                     running(lengths, lambda a, b: a + b).alias("end"), (_contexts(kind, alike) if context else F.lit(None).cast("array<string>")).alias("before"))
    span = lambda x: lambda match, i: F.struct(
        F.lit(kind).alias("kind"), (F.get(x["end"], i) - F.length(match)).alias("start"), F.get(x["end"], i).alias("end"),
        F.get(x["value"], i).alias("value"), F.get(x["before"], i).alias("before"))
    placed = bound(found, lambda x: F.transform(x["match"], span(x)))
    return F.when(F.size(kind) > 0, placed).otherwise(F.array()).cast(f"array<{SPAN}>")


def _contexts(kind: str, alike: bool) -> Column:
    """What stands before each match, or before the first one of its list."""

    def shared(x: Column) -> Column:
        def first(match: Column, i: Column) -> Column:
            last = F.get(x["match"], i - 1)
            listed = F.rlike(F.concat(F.right(last, F.lit(1)), F.get(x["gap"], i)), F.lit(r"^.?\s*[,;]\s*$"))
            return F.when(listed & (_shape(last) == _shape(match)) if alike else listed, 0).otherwise(i)

        own = F.transform(x["match"], lambda match, i: F.right(F.concat_ws("", F.get(x["match"], i - 1), F.get(x["gap"], i)), F.lit(CONTEXT_CHARS)))
        firsts = running(F.transform(x["match"], first), F.greatest)
        return bound(own, lambda texts: F.transform(firsts, lambda i: F.get(texts, i)))

    return bound(F.struct(F.col(kind).alias("match"), F.col(f"{kind}_gaps").alias("gap")), shared)


def _shape(value: Column) -> Column:
    """The value with 0 for each number and without marks at its end."""
    return F.regexp_replace(F.regexp_replace(value, F.lit("[0-9]+"), F.lit("0")), F.lit(r"[.,;]++$"), F.lit(""))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def outside(spans: Column, taken: Column) -> Column:
    """The spans that share no character with any in `taken`."""
    block = lambda some: F.struct(some.alias("spans"), F.array_min(F.transform(some, lambda t: t["start"])).alias("start"), F.array_max(F.transform(some, lambda t: t["end"])).alias("end"))
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = lambda t: bound(F.transform(_blocks(t), lambda b: bound(_block(t, b), block)), lambda blocks: F.filter(
        spans, lambda s: ~F.exists(blocks, lambda b: meet(s, b) & F.exists(b["spans"], lambda x: meet(s, x)))))
    return bound(taken, lambda t: F.when(F.size(t) == 0, spans).otherwise(free(t)))


def replaced(text: Column, spans: Column, mask: str) -> Column:
    """The text with each span replaced by the mask. Spans must be by start; where they overlap, one mask stands for all."""

    def masked(x: Column) -> Column:
        done = lambda i: F.coalesce(F.get(x["end"], i - 1), F.lit(0))  # where the spans before i end

        def block(b: Column) -> Column:
            first, last = b * _BLOCK, F.least((b + 1) * _BLOCK, F.size(x["end"]))
            # A place in a text is found by counting from its start, so each block counts in its own part of the text.
            part = F.struct(F.substring(text, done(first) + 1, done(last) - done(first)).alias("text"), done(first).alias("at"))
            piece = lambda p: lambda i: F.when(F.get(x["start"], i) >= done(i), F.concat(
                F.substring(p["text"], done(i) - p["at"] + 1, F.get(x["start"], i) - done(i)), F.lit(mask))).otherwise("")
            return bound(part, lambda p: F.array_join(F.transform(F.sequence(first, last - 1), piece(p)), ""))

        return F.concat(F.array_join(F.transform(_blocks(x["end"]), block), ""), F.substring(text, F.element_at(x["end"], -1) + 1, F.length(text)))

    places = F.struct(F.transform(spans, lambda s: s["start"]).alias("start"), running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("end"))
    return F.when(F.size(spans) == 0, text).otherwise(bound(places, masked))
