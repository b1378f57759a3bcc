"""Lookup joins that survive hot keys.

A lookup side with a proven small size is broadcast, so the large side is not
shuffled at all.  Beyond that size both sides are shuffled, and the large side
is salted: each of its rows gets one of ``salts`` buckets from a hash of the
row, and each lookup row is copied into every bucket.  A key that holds a third
of all rows is then spread over ``salts`` tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this many rows are broadcast (a unit map or an area
# dimension of this size is a few tens of megabytes).
BROADCAST_ROW_LIMIT = 2_000_000
DEFAULT_SALTS = 32


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when the frame has at most ``max_rows`` rows; reads no more than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join a large frame to a lookup frame with at most one row per key.

    ``how`` is one of left, inner, left_semi or left_anti; the large side is
    always kept on the left.
    """
    if fits_broadcast(small, max_broadcast_rows):
        return big.join(F.broadcast(small), keys, how)
    salt = "_lookup_salt"
    salted_big = big.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
    salted_small = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted_big.join(salted_small, keys + [salt], how).drop(salt)
