"""Shards of bounded size by extendible hashing.

A document's hash decides its shard: a directory maps hash prefixes to shards. Where a shard would
exceed the byte limit, only that shard splits on one more bit, so prefixes are as long as their
part of the corpus needs. The directory is made from byte counts by prefix, never from documents,
and has a few entries for each ``limit`` bytes of the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import scratch_root

LIMIT_BYTES = 32 << 20
MORE_BITS = 6  # bytes are counted by prefixes this much longer than even sizes would need


def _bits(hash_: str) -> Column:
    return F.lpad(F.bin(hash_), 64, "0")


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def shard_directory(docs: DataFrame, limit: int = LIMIT_BYTES) -> list[tuple[str, int]]:
    """The hash prefix and bytes of text of every shard, in order of prefix.

    Every shard holds at most ``limit`` bytes, except where all its rows share one hash: a single
    longer text, or repeated rows, which can't be told apart.
    """
    rows = stored(docs.select(_row_hash().alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")), "shard-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    found, depth, deep = [], 0, (-(-total // limit)).bit_length() + MORE_BITS
    while True:
        fine = rows.groupBy(F.substring(_bits("hash"), 1, deep).alias("fine")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        levels = stored(
            fine.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deep))))
            .groupBy("depth", F.substring("fine", F.lit(1), F.col("depth")).alias("prefix"))
            .agg(F.sum("size").alias("size"), F.min("low").alias("low"), F.max("high").alias("high"))
            .withColumn("fits", (F.col("size") <= limit) | (F.col("low") == F.col("high"))), "shard-levels")
        split = levels.where("not fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        halves = levels.where("fits").withColumn("parent", F.substring("prefix", F.lit(1), F.col("depth") - 1))
        shards = halves.join(split, ["depth", "parent"], "left_semi").unionByName(halves.where("depth = 0"))
        found += [(r["prefix"], r["size"]) for r in shards.select("prefix", "size").collect()]
        large = levels.where(f"depth = {deep} and not fits").select("prefix")
        if deep == 64 or large.isEmpty():
            return sorted(found)
        rows = stored(rows.join(large, F.substring(_bits("hash"), 1, deep) == F.col("prefix"), "left_semi"), "shard-sizes")
        depth, deep = deep, min(64, deep + MORE_BITS)


def assign_shards(docs: DataFrame, directory: list[tuple[str, int]]) -> DataFrame:
    """Add ``shard``, the place in the directory of each row's hash prefix."""
    starts = docs.sparkSession.sparkContext.broadcast(np.array([int(prefix.ljust(64, "0"), 2) for prefix, _ in directory], np.uint64))

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts.value, hashes.to_numpy().view(np.uint64), "right") - 1)

    return docs.withColumn("shard", place(_row_hash()))


def write_shards(docs: DataFrame, path: str, limit: int = LIMIT_BYTES) -> list[tuple[str, int]]:
    """Write ``docs`` as one Parquet folder per shard and return the directory.

    A column named ``shard`` is replaced. NULL texts count no bytes; an empty table gives no shards.
    """
    directory = shard_directory(docs, limit)
    assign_shards(docs, directory).repartition(max(1, len(directory)), "shard").write.partitionBy("shard").parquet(path)
    return directory


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table in shards and return each row's shard, that shard's hash prefix and its bytes.

    NULL and empty texts count no bytes, repeated rows share a shard, and an empty table gives no rows.
    """
    path = scratch_root(spark, "shards")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    directory = write_shards(docs, path)
    shards = spark.createDataFrame([(i, prefix, size) for i, (prefix, size) in enumerate(directory)], "shard int, prefix string, shard_bytes long")
    written = spark.read.schema(docs.select("doc_id", F.lit(0).alias("shard")).schema).parquet(path)  # an empty table leaves no file to tell it
    return written.join(F.broadcast(shards), "shard")
