"""Intermediate tables in the shared checkpoint folder.

A written table cuts the lineage: later steps survive lost executors without recomputing it, and
every reader sees the same rows. Tables are compressed Parquet, smaller than checkpointed rows.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import scratch_root

PREFIX = "_corpus_"  # of helper columns, so that they cannot clash with a caller's


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back."""
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of jobs that have ended.

    It does so once the driver's JVM collects their plans. With memory to spare that may take hours, while the files of every
    finished step fill the executors' disks. Files that a frame still needs stay.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def with_copy(docs: DataFrame) -> DataFrame:
    """doc_id and text of every row, and ``copy``, which tells texts under a repeated or missing doc_id apart."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``kept`` (doc_id and copy), with all their columns.

    Rows that repeat a doc_id together with its text are the same document delivered twice; one
    of them stays. A NULL doc_id matches a NULL in ``kept``.
    """
    key, copy, rank = PREFIX + "id", PREFIX + "copy", PREFIX + "rank"
    kept, marked = kept.toDF(key, copy), docs.withColumn(PREFIX + "own", F.xxhash64("text"))
    named = F.col("doc_id").eqNullSafe(F.col(key)) & (F.col(PREFIX + "own") == F.col(copy))
    same = Window.partitionBy("doc_id", PREFIX + "own").orderBy(PREFIX + "own")
    return (marked.join(kept, named, "left_semi").withColumn(rank, F.row_number().over(same))
            .where(F.col(rank) == 1).drop(PREFIX + "own", rank))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Add its group's columns to every row, also where one group holds much of the table.

    ``groups`` has one row per key and the group's number of ``rows`` in column ``size``. Groups
    with over a thousandth of all rows number under a thousand, so those are broadcast and their
    rows stay where they are; only the rows of smaller groups are shuffled. Keys are not NULL.
    Pass stored tables, as both are read several times.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.where(F.col(size) * 1000 > total)
    small = groups.where(F.col(size) * 1000 <= total)
    rest = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(large), keys).unionByName(rest.join(small, keys))
