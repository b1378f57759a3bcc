"""Quality rules: fixed limits on each text, then robust multivariate outliers within its language and source.

Every text gets a vector of transformed statistics. For each language and source the minimum covariance determinant
gives a centre and a covariance that junk cannot pull: starting from medians, each step keeps the three quarters of the
rows that lie nearest and estimates both anew, over all rows. Texts far out by Mahalanobis distance are rejected.
Small groups are judged by the estimates of their whole language, and those of small languages by the estimates of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rocznik.llm.storage import saved
from rocznik.llm.text import find_words, mixed, prefix_hashes, range_hashes, text_chunks
from rocznik.operators.joins import fits_broadcast, lookup_join

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Least standard deviation of each statistic: most texts have no symbols or repeats at all. Each is under the greatest
#: value of its statistic by more than MAX_DISTANCE, so that each can reject a text alone.
_FLOORS = np.array([0.25, 0.2, 0.15, 0.12])
#: Root of the chi-square distribution's 99.9 % point, with one degree of freedom for each statistic.
MAX_DISTANCE = 4.3
_SIZE = len(_FLOORS)
#: Median of the chi-square distribution with one degree of freedom for each statistic.
_MEDIAN = _SIZE * (1 - 2 / (9 * _SIZE)) ** 3


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its text has it twice or more, and whether it is the first of its kind there."""
    _, first, group, times = np.unique(mixed(hashes + mixed(owner.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    new = np.zeros(len(hashes), bool)
    new[first] = True
    return times[group] > 1, new


def text_counts(data: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """The COUNTS of several texts that stand one after another in data, text t at at[t]:at[t + 1]."""
    texts = len(at) - 1
    words = find_words(data, at)
    begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    per_text = lambda owner, **k: np.bincount(owner, minlength=texts, **k).astype(np.int64)
    owner = np.repeat(np.arange(texts), np.diff(words.first))

    prefix = prefix_hashes(data)
    ends = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([at[:-1], ends + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.minimum(np.append(line_start[1:], len(data)), np.append(ends, len(data))[np.searchsorted(ends, line_start)])
    full = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[full], line_end[full]
    line_owner = np.searchsorted(at, line_start, side="right") - 1
    _, new_line = _repeated(range_hashes(prefix, line_start, line_end), line_owner)

    window = np.arange(max(0, len(owner) - WINDOW_WORDS + 1))
    window = window[owner[window] == owner[window + WINDOW_WORDS - 1]]
    by_word = prefix_hashes(range_hashes(prefix, words.start, words.end))
    twice, _ = _repeated(range_hashes(by_word, window, window + WINDOW_WORDS), owner[window])
    cover = np.zeros(len(owner) + 1, np.int32)
    np.add.at(cover, window[twice], 1)
    np.subtract.at(cover, window[twice] + WINDOW_WORDS, 1)

    symbols = np.flatnonzero(_SYMBOLS[data])
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(owner, weights=begun[words.end] - begun[words.start]),
        "n_symbols": per_text(np.searchsorted(at, symbols, side="right") - 1),
        "n_dup_lines": per_text(line_owner[~new_line]),
        "n_repeat_words": per_text(owner[np.cumsum(cover[:-1]) > 0]),
        "n_lines": per_text(line_owner),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, at in text_chunks(batches):
        counts = text_counts(data, at)
        yield pa.record_batch([*rows.drop_columns(["text"]).columns, *(pa.array(counts[c]) for c in COUNTS)],
                              names=[*(n for n in rows.schema.names if n != "text"), *COUNTS])


@F.pandas_udf(ArrayType(DoubleType()))
def _inverse(covariance: pd.Series) -> pd.Series:
    """Inverse of each flattened covariance, widened where a statistic hardly varies."""
    return covariance.map(lambda c: np.linalg.inv(np.reshape(c, (_SIZE, _SIZE)) + np.diag(_FLOORS**2)).ravel())


def _distance():
    """Squared Mahalanobis distance of stats from the joined centre."""
    away = [F.col("stats")[i] - F.col("centre")[i] for i in range(_SIZE)]
    return sum(away[i] * away[j] * F.col("inverse")[i * _SIZE + j] for i in range(_SIZE) for j in range(_SIZE))


def _models(rows: DataFrame, steps: int, share: float) -> DataFrame:
    """(part, centre, inverse, scale) for each language and source, by concentration steps over all its rows."""
    stat = [F.col("stats")[i] for i in range(_SIZE)]
    models = rows.groupBy("part").agg(F.array(*(F.percentile_approx(s, 0.5) for s in stat)).alias("centre"))
    models = saved(models.withColumn("inverse", F.array(*(F.lit(float(x)) for x in np.diag(_FLOORS**-2.0).ravel()))))
    few = fits_broadcast(models)  # later tables have one row for each of the same parts
    joined = lambda big, small: big.join(F.broadcast(small), "part") if few else lookup_join(big, small, ["part"], "inner")
    for _ in range(steps):
        away = joined(rows, models).withColumn("distance", _distance())
        limits = saved(away.groupBy("part").agg(F.percentile_approx("distance", share, 1000).alias("limit")))
        near = joined(away.select("part", "stats", "distance"), limits).where("distance <= limit")
        sums = near.groupBy("part").agg(F.array(*(F.avg(s) for s in stat)).alias("centre"),
                                        F.array(*(F.covar_pop(a, b) for a in stat for b in stat)).alias("covariance"))
        models = saved(sums.select("part", "centre", _inverse("covariance").alias("inverse")))
    away = joined(rows, models).withColumn("distance", _distance())
    unsure = F.count("*") / F.greatest(F.count("*") - 2 * _SIZE, F.lit(1))  # near 1 but for few rows, whose estimates are rough
    scale = away.groupBy("part").agg((F.greatest(F.percentile_approx("distance", 0.5, 1000) / _MEDIAN, F.lit(1.0)) * unsure**2).alias("scale"))
    return saved(models.join(scale, "part"))


def _pools(rows: DataFrame, min_rows: int) -> DataFrame:
    """(part, judged_by, adds_to): the pool that judges each language and source, and all pools that its rows help to estimate.

    A pool is one language and source, a language or all rows. Those that judge nothing are left out.
    """
    parts = saved(rows.groupBy("lang", "part").agg(F.count_if(~F.col("base_failed")).alias("rows")))
    langs = saved(parts.groupBy("lang").agg(F.sum("rows").alias("lang_rows"), F.min("rows").alias("least")))
    small_langs = not langs.where(F.col("lang_rows") < min_rows).isEmpty()
    own, by_lang = F.col("rows") >= min_rows, F.col("lang_rows") >= min_rows
    lang, every = F.concat(F.lit("language "), "lang"), F.lit("all")
    adds_to = F.array(F.when(own, F.col("part")), F.when(by_lang & (F.col("least") < min_rows), lang), F.when(F.lit(small_langs), every))
    return saved(lookup_join(parts, langs, ["lang"]).select(
        "part", F.when(own, F.col("part")).when(by_lang, lang).otherwise(every).alias("judged_by"), F.array_compact(adds_to).alias("adds_to")))


def quality_rules(docs: DataFrame, max_distance: float = MAX_DISTANCE, min_rows: int = 50, steps: int = 4, share: float = 0.75,
                  text_col: str = "text", lang_col: str = "lang", source_col: str = "source", carry: list[str] = ("doc_id",)) -> DataFrame:
    """The `carry` columns of every row, its COUNTS, base_failed, distance and kept.

    base_failed: under 20 words, or over 30 % of the words in repeated 8-word windows. kept is false for these and for
    texts whose robust distance from their language and source exceeds `max_distance`. Failed texts take no part in the
    estimates. A language and source with under `min_rows` other texts is judged by its whole language, or by all rows if
    that has too few as well. A null language or source is a group of its own, and a null text has no words.
    """
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-"))
    picked = docs.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(carry)), name(lang_col).alias("lang"), F.concat_ws("\n", name(lang_col), name(source_col)).alias("part"),
                         F.col(text_col).cast("string").alias("text"))
    fields = ", ".join(f"{n} {t}" for n, t in picked.dtypes if n != "text")
    rows = picked.mapInArrow(_measured, f"{fields}, " + ", ".join(f"{c} bigint" for c in COUNTS))
    words = F.greatest("n_words", F.lit(1))
    # One line that comes again, such as a heading, is ordinary.
    stats = F.array(F.col("word_chars") / words, F.log1p(100 * F.col("n_symbols") / words) / 4,
                    F.sqrt(F.greatest(F.col("n_dup_lines") - 1, F.lit(0)) / F.greatest("n_lines", F.lit(1))), F.sqrt(F.col("n_repeat_words") / words))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = saved(rows.withColumns({"stats": stats, "base_failed": failed}))
    pools = _pools(rows, min_rows)
    learnt = lookup_join(rows.where("not base_failed").select("part", "stats"), pools, ["part"]).select(F.explode("adds_to").alias("part"), "stats")
    models = _models(learnt, steps, share).withColumnRenamed("part", "judged_by")
    models = saved(lookup_join(pools.drop("adds_to"), models, ["judged_by"], "inner").drop("judged_by"))
    judged = lookup_join(rows, models, ["part"]).withColumn("distance", F.sqrt(F.greatest(_distance() / F.col("scale"), F.lit(0.0))))
    kept = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    return judged.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(carry)), *COUNTS, "base_failed", "distance", kept.alias("kept"))
