"""Pick one row per key.

``keep_first`` numbers the rows of each key with ``row_number`` and keeps the
first. Catalyst turns the ``rank <= 1`` filter into a group limit that also runs
before the shuffle, so each map task sends at most one row per key: a key that
holds a third of all rows costs no more to shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under the given ordering.

    NULL keys form one group. ``order_by`` should be total up to exact copies,
    which makes the result independent of input order and partitioning.
    """
    rank = "_keep_first_rank"
    window = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) == 1).drop(rank)


def newest_first(date_col: str, tie_cols: Sequence[str]) -> list[Column]:
    """Ordering that puts the latest date first, NULL dates last, then ties ascending with NULLs first."""
    return [F.col(date_col).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_cols]]


def top_k_with_ties(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column], k: int, rank_col: str = "rnk") -> DataFrame:
    """Rows ranking within the first k of their key under ``rank()``; ties are kept.

    The filter on ``rank`` becomes a group limit before the shuffle, so only the
    leading rows of each key cross the network.
    """
    window = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(window)).filter(F.col(rank_col) <= k)


def top_values_with_ties(df: DataFrame, keys: Sequence[str], value: str, k: int, rank_col: str = "rnk") -> DataFrame:
    """Rows whose ``value`` ranks within the first k of their key (highest first, NULL last); ties are kept.

    The rank of a row is 1 + the rows of its key with a larger value. It is
    computed on distinct values: at most k values per key can rank within k,
    so they are kept with a group-limited ``row_number`` over the distinct
    values, ranked there and joined back. A value shared by very many rows is
    one row in that small table, so ties never gather in one task.
    """
    levels = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_tv_n"))
    by_value = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())
    leading = levels.withColumn("_tv_pos", F.row_number().over(by_value)).filter(F.col("_tv_pos") <= k)
    higher = by_value.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (leading.withColumn(rank_col, (F.coalesce(F.sum("_tv_n").over(higher), F.lit(0)) + 1).cast("int"))
              .filter(F.col(rank_col) <= k)
              .select(*[F.col(c).alias(f"_tv_{c}") for c in keys], F.col(value).alias("_tv_value"), rank_col))
    match = F.col(value).eqNullSafe(F.col("_tv_value"))
    for c in keys:
        match = match & F.col(c).eqNullSafe(F.col(f"_tv_{c}"))
    return df.join(ranked, match).drop(*[f"_tv_{c}" for c in keys], "_tv_value")
