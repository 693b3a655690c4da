"""Totals and distinct counts per group, in tasks that stay small however many rows there are.

``count_distinct`` over values that hardly repeat, such as order numbers, makes Spark collect nearly every row of an input
split in a hash table before the shuffle, and again after it. Here rows are first dealt out by group and value to as many tasks
as their number asks for, and repeats are merged there. A group that holds much of the data is spread over its values.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def deal(rows: DataFrame, count: int, *keys: str | Column) -> DataFrame:
    """Send rows with the same ``keys`` to the same task, with about ``ROWS_PER_TASK`` of ``count`` rows for each task."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, ceil(count / ROWS_PER_TASK)), *keys)


def group_totals(rows: DataFrame, count: int, by: dict[str, Column], distinct: dict[str, Column], sums: dict[str, Column],
                 least: dict[str, Column] | None = None, greatest: dict[str, Column] | None = None) -> DataFrame:
    """One row per group of ``by`` with the number of ``distinct`` non-NULL values, and ``sums``, ``least`` and ``greatest`` values.

    ``count`` is about the number of ``rows``; it only decides how many tasks share the work.
    """
    merge = {F.sum: sums, F.min: least or {}, F.max: greatest or {}}
    measures = {name: value for columns in merge.values() for name, value in columns.items()}
    kept = rows.select(*[c.alias(name) for name, c in by.items()], *[c.alias(name) for name, c in measures.items()],
                       *[c.cast("string").alias(f"_{name}") for name, c in distinct.items()])
    # One row for each distinct value asked for; the measures go with the first.
    values = kept.select(*by, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_kind"), F.col(f"_{name}").alias("_value"),
                 *[(F.col(m) if i == 0 else F.lit(None).cast(kept.schema[m].dataType)).alias(m) for m in measures])
        for i, name in enumerate(distinct)])))

    def merged() -> list[Column]:
        return [function(name).alias(name) for function, columns in merge.items() for name in columns]

    once = deal(values, count, *by, "_kind", "_value").groupBy(*by, "_kind", "_value").agg(*merged())
    return once.groupBy(*by).agg(*merged(), *[F.count(F.when(F.col("_kind") == i, F.col("_value"))).alias(name) for i, name in enumerate(distinct)])
