"""Operators over a total order of all rows, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one
task. These operators instead range-partition the rows on the ordering (plus a
seeded random tie-break, so even a large group of identical rows is spread over
several tasks), number rows inside each partition, and add per-partition
offsets from a table holding one row per partition. That table is bounded by
the partition count, so broadcasting it is safe at any data size.

Range boundaries are sampled, so the numbered rows are checkpointed to the
shared checkpoint folder before the offsets are computed: every later use sees
the same numbering, also after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_PID, _MID, _IDX, _OFF = "_seq_pid", "_seq_mid", "_seq_idx", "_seq_off"
_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, configured)


def number_in_order(df: DataFrame, order_by: Sequence[Column], num_partitions: int | None = None, seed: int = 17) -> DataFrame:
    """Checkpointed rows sorted in ``order_by`` with partition id and in-partition index columns."""
    checkpoint_dir(df.sparkSession)
    tie = "_seq_tie"
    ordering = [*order_by, F.col(tie).asc()]
    ranged = (
        df.withColumn(tie, F.rand(seed))
        .repartitionByRange(_partition_count(df, num_partitions), *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_IDX, F.col(_MID).bitwiseAND(F.lit(_LOW_BITS)))
        .drop(tie, _MID)
    )
    return ranged.checkpoint(eager=True)


def _offsets(numbered: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per partition: rows and measure totals of all earlier partitions (one row per partition)."""
    aggs = [F.count(F.lit(1)).alias("_seq_rows")] + [expr.alias(f"_seq_tot_{name}") for name, expr in measures.items()]
    per_partition = numbered.groupBy(_PID).agg(*aggs)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum("_seq_rows").over(before), F.lit(0)).alias(_OFF)]
    cols += [F.coalesce(F.sum(f"_seq_tot_{name}").over(before), F.lit(0)).alias(f"_seq_off_{name}") for name in measures]
    return per_partition.select(_PID, *cols)


def assign_positions(df: DataFrame, order_by: Sequence[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add a gap-free 1..N position in ``order_by``; tied rows take consecutive positions in any order."""
    numbered = number_in_order(df, order_by, num_partitions)
    offsets = _offsets(numbered, {})
    return (
        numbered.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col(_OFF) + F.col(_IDX) + 1).cast("long"))
        .drop(_PID, _IDX, _OFF)
    )


def surrogate_key(df: DataFrame, order_by: Sequence[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in the given order: the dimension's surrogate key, placed first."""
    keyed = assign_positions(df, order_by, name, num_partitions)
    return keyed.select(name, *[c for c in df.columns])


def running_total(df: DataFrame, order_by: Sequence[Column], value: str, name: str, position: str | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over the row and all rows before it in ``order_by``.

    Optionally also adds the row's 1-based position. The in-partition prefix sum
    is a window over one range partition, whose size the range partitioner
    bounds, so no task receives more than its share.
    """
    numbered = number_in_order(df, order_by, num_partitions)
    offsets = _offsets(numbered, {"v": F.sum(F.coalesce(F.col(value), F.lit(0)))})
    within = Window.partitionBy(_PID).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, 0)
    out = (
        numbered.withColumn("_seq_run", F.sum(F.coalesce(F.col(value), F.lit(0))).over(within))
        .join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_seq_off_v") + F.col("_seq_run"))
    )
    if position:
        out = out.withColumn(position, (F.col(_OFF) + F.col(_IDX) + 1).cast("long"))
    return out.drop(_PID, _IDX, _OFF, "_seq_off_v", "_seq_run")


def next_in_group(df: DataFrame, group: Column, order_by: Sequence[Column], value: str | Column, name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add the ``value`` of the next row of the same group in ``order_by`` (NULL for the last row).

    Equivalent to ``lead(value) OVER (PARTITION BY group ORDER BY ...)``, but a
    group holding a large share of the rows is spread over many tasks: rows are
    numbered in (group, order) and each row is joined to the row numbered one
    higher, a join on a unique key.
    """
    grp, val, pos = "_nig_group", "_nig_value", "_nig_pos"
    value_col = F.col(value) if isinstance(value, str) else value
    staged = df.withColumn(grp, group).withColumn(val, value_col)
    positioned = assign_positions(staged, [F.col(grp).asc_nulls_first(), *order_by], pos, num_partitions)
    following = positioned.select((F.col(pos) - 1).alias(pos), F.col(grp).alias("_nig_next_group"),
                                  F.col(val).alias("_nig_next_value"))
    joined = positioned.join(following, pos, "left")
    same_group = F.col(grp).eqNullSafe(F.col("_nig_next_group"))
    return (
        joined.withColumn(name, F.when(same_group, F.col("_nig_next_value")))
        .drop(grp, val, pos, "_nig_next_group", "_nig_next_value")
    )


def count_before(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """Add how many rows have a strictly smaller ``value`` (strictly larger when ``descending``).

    This is ``rank() - 1`` over the whole table. Rows are first grouped by value
    (a partial aggregation, so a value shared by many rows costs one row per
    task), then the distinct values get a running count in order and are joined
    back. NULL values sort first ascending and last descending.
    """
    levels = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cb_n"))
    order = [F.col(value).desc_nulls_last()] if descending else [F.col(value).asc_nulls_first()]
    ranked = running_total(levels, order, "_cb_n", "_cb_run")
    ranked = ranked.select(F.col(value).alias("_cb_value"), (F.col("_cb_run") - F.col("_cb_n")).alias(name))
    return df.join(ranked, F.col(value).eqNullSafe(F.col("_cb_value")), "left").drop("_cb_value")
