"""Walking the chain of ``next`` links of each crawl, distributed.

A crawl is a linked list of pages that may break off (a link to a page never
landed, an unreadable page) or loop back.  Following links one page per step
would take as many Spark jobs as the longest crawl has pages, and collecting
a crawl into one task would not survive a very large crawl.  Instead the
successor of every page is doubled (``jump[i]`` skips ``2**i`` pages), and the
pages reached from page 1 are then gathered in as many joins again, keeping
for each page the smallest step count that reaches it.  A page whose walk has
ended takes no part in further joins, so the tables of jumps shrink and no end
of a walk becomes a hot key.  Doubling stops when no walk is open, or when
``2**L`` covers the largest crawl, which only loops reach.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.session import work_root

# Successor markers: the walk ends here.  They cannot collide with a url.
END = "\u0000end"          # a page whose next link is absent, null or empty
MISSING = "\u0000missing"  # a next link to a url that was not landed
BAD = "\u0000bad"          # a page whose body is not valid JSON
MARKERS = [END, MISSING, BAD]


def successors(pages: DataFrame) -> DataFrame:
    """(crawl, url, nxt): the landed successor url of each page, or an end marker.

    ``pages`` holds one row per (crawl, url) with ``readable`` and ``next_url``.
    """
    landed = pages.select("crawl", F.col("url").alias("next_url"), F.lit(True).alias("_landed"))
    linked = pages.select("crawl", "url", "readable", "next_url").join(landed, ["crawl", "next_url"], "left")
    nxt = (
        F.when(~F.col("readable"), F.lit(BAD))
        .when(F.col("next_url").isNull(), F.lit(END))
        .when(F.col("_landed").isNull(), F.lit(MISSING))
        .otherwise(F.col("next_url"))
    )
    return linked.select("crawl", "url", nxt.alias("nxt"))


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round of the walk so the plan does not grow with the rounds."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def open_jumps(succ: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of (crawl, url, nxt): in the i-th, ``nxt`` is the page 2**i links on; pages whose walk ends before are left out."""
    jumps = [_cut(succ.where(~F.col("nxt").isin(MARKERS)))]
    while len(jumps) < levels and not jumps[-1].isEmpty():
        far = jumps[-1].select("crawl", F.col("url").alias("nxt"), F.col("nxt").alias("_far"))
        jumps.append(_cut(jumps[-1].join(far, ["crawl", "nxt"]).select("crawl", "url", F.col("_far").alias("nxt"))))
    return jumps


def walk_positions(pages: DataFrame, starts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(crawl, url, position) of every page reached from each crawl's start page, and the successors.

    ``starts`` holds (crawl, url) of page 1 of each crawl; position 1 is the start.
    """
    succ = _cut(successors(pages))
    largest = pages.groupBy("crawl").count().agg(F.max("count")).first()[0] or 1
    levels = max(1, math.ceil(math.log2(largest + 1)))

    reached = _cut(starts.select("crawl", "url", F.lit(0).cast("bigint").alias("k")))
    for i, jump in reversed(list(enumerate(open_jumps(succ, levels)))):
        step = reached.join(jump, ["crawl", "url"]).select(
            "crawl", F.col("nxt").alias("url"), (F.col("k") + F.lit(2 ** i)).alias("k"))
        reached = _cut(reached.unionByName(step).groupBy("crawl", "url").agg(F.min("k").alias("k")))
    return reached.select("crawl", "url", (F.col("k") + 1).cast("int").alias("position")), succ


def chain_audit(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per crawl: pages, walked and the verdict; plus the position of every page.

    ``pages`` holds one row per (crawl, url) with ``variable_id``, ``page_no``,
    ``page_id``, ``readable`` and ``next_url``.  Verdicts: 'complete' when the
    walk from page 1 ends at a page without a next link; 'truncated' when it
    meets a link to an unlanded url or an unreadable page, or page 1 is
    missing; 'looped' when it returns to a page already visited.
    """
    first = pages.where(F.col("page_no") == 1).groupBy("crawl").agg(F.min("page_id").alias("page_id"))
    starts = pages.join(first, ["crawl", "page_id"], "left_semi").select("crawl", "url")
    positions, succ = walk_positions(pages, starts)

    last = positions.groupBy("crawl").agg(
        F.max("position").alias("walked"), F.max_by("url", "position").alias("url")
    ).join(succ, ["crawl", "url"], "left")
    verdict = (
        F.when(F.col("walked").isNull(), F.lit("truncated"))
        .when(F.col("nxt") == END, F.lit("complete"))
        .when(F.col("nxt").isin(MISSING, BAD), F.lit("truncated"))
        .otherwise(F.lit("looped"))
    )
    crawls = pages.groupBy("crawl").agg(F.min("variable_id").alias("variable_id"), F.count(F.lit(1)).alias("pages"))
    audit = crawls.join(last.select("crawl", "walked", "nxt"), "crawl", "left").select(
        "crawl", F.col("variable_id").cast("int").alias("variable_id"), F.col("pages").cast("int").alias("pages"),
        F.coalesce(F.col("walked"), F.lit(0)).cast("int").alias("walked"), verdict.alias("verdict"),
    )
    return audit, positions
