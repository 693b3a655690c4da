"""Joins that stay spread over tasks when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With more keys than this, a lookup is not worth sending to every task.
MANY_KEYS = 200_000

# A key is frequent if it holds more than one in FREQUENT_SHARE rows; the rows of each are shared by SHARES tasks.
FREQUENT_SHARE = 1000
SHARES = 64


def frequent_keys(rows: DataFrame, *keys: Column) -> list[list]:
    """For each of ``keys``, the values that hold more than a thousandth of the rows each.

    One pass with a bounded sketch finds them all. NULL is not listed, as it matches nothing.
    """
    named = rows.select(*[key.alias(f"_{i}") for i, key in enumerate(keys)])
    total, *tops = named.agg(F.count(F.lit(1)), *[F.call_function("approx_top_k", F.col(c), F.lit(FREQUENT_SHARE), F.lit(10 * FREQUENT_SHARE))
                                                  for c in named.columns]).first()
    return [[top["item"] for top in found if top["item"] is not None and top["count"] * FREQUENT_SHARE > total] for found in tops]


def join_lookup(rows: DataFrame, lookup: DataFrame, key: Column, lookup_key: str, how: str = "left", large: bool = False,
                frequent: Collection = (), share_by: str | None = None, where: Column | None = None) -> DataFrame:
    """Join ``rows`` to a table with one row per ``lookup_key`` where ``key`` equals it; NULL keys never match.

    Such a table was grouped on its key. Spark would reuse that partitioning, and adaptive
    execution can split a hot key only where both sides were shuffled for the join itself. The
    hash of the key as a second join column asks for that shuffle. Small lookups are still broadcast.

    For a ``large`` lookup, each task hashes its share of the keys and streams the rows past them. The
    rows are then not sorted, so a task's memory does not grow with the rows of a hot key.

    With ``share_by``, a column of ``rows``, the rows of ``frequent`` keys and those without a key are dealt out by that column, and
    the lookup rows of frequent keys are repeated for each share. No task then reads all rows of such a key.

    ``where`` narrows the match; with it a key may have several lookup rows, of which at most one should match.
    """
    hashed = lookup.withColumn("_lookup_hash", F.xxhash64(F.col(lookup_key).cast("string")))
    same = (key == F.col(lookup_key)) & (F.xxhash64(key.cast("string")) == F.col("_lookup_hash"))
    if share_by is not None:
        share = F.pmod(F.xxhash64(F.col(share_by)), F.lit(SHARES)).cast("int")
        every = F.sequence(F.lit(0), F.lit(SHARES - 1))
        hashed = hashed.withColumn("_lookup_share", F.explode(F.when(F.col(lookup_key).isin(*frequent), every).otherwise(F.array(F.lit(0)))))
        same &= F.when(key.isNull() | key.isin(*frequent), share).otherwise(F.lit(0)) == F.col("_lookup_share")
    if where is not None:
        same &= where
    return rows.join(hashed.hint("shuffle_hash") if large else hashed, same, how).drop("_lookup_hash", "_lookup_share")
