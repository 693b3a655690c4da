"""Exact duplicates by block naming: every text gets an integer that only equal texts share.

A text is cut into blocks of a fixed size. All blocks are sorted, and each different block is named
by its rank. Adjacent names are then paired, and the pairs are sorted and named in the same way,
until one name is left of each text. Names stand for whole values, never for hashes, so two texts
meet in one name only if they are equal. The text itself is shuffled once; later rounds move
integers, half as many each time.

Sorting deals a value that fills much of the corpus to several neighbouring partitions. A summary
row of each partition tells whether its first value continues the last one before it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import join_groups, keep_documents, stored, with_copy
from strata.llm.text import map_texts

BLOCK_BYTES = 4096


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """Blocks of each text with A-Z lower-cased."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "copy", "text_sha256", "blocks", "place", "value"]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.concat_arrays([pc.ascii_lower(batch.column("text"))])
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = texts.buffers()[2] or pa.py_buffer(b"")
        view = memoryview(data)
        digests = [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        blocks = np.maximum(1, -(-np.diff(ends) // size))
        owner = np.repeat(np.arange(len(texts)), blocks)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = np.append(ends[owner] + place * size, ends[-1]).astype(np.int32)
        values = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(starts), data])
        sha = pa.array(digests).take(pa.array(np.where(place == 0, owner, -1), mask=place > 0))
        owners = pa.array(owner)
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(owners), batch.column("copy").take(owners), sha,
                                           pa.array(blocks[owner]), pa.array(place), values], names)

    return map_texts(with_copy(docs), f"doc_id {id_type}, copy long, text_sha256 string, blocks long, place long, value binary", cut,
                     ("doc_id", "text", "copy"))


def name_values(rows: DataFrame) -> DataFrame:
    """Replace the binary column ``value`` by ``name``, the rank of the value among all different ones."""
    payload = [f for f in rows.schema.fields if f.name != "value"]
    names = [f.name for f in payload]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in payload),
                        "task int, rank long, first binary, last binary"])

    def rank(batches):
        task, rank, first, last, kinds = TaskContext.get().partitionId(), -1, None, None, []
        for batch in batches:
            values, n = batch.column("value"), batch.num_rows
            if not n:
                continue
            new = np.ones(n, bool)
            new[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
            new[0] = last is None or values[0].as_py() != last
            ranks = rank + np.cumsum(new)
            rank, last = int(ranks[-1]), values[-1].as_py()
            first = values[0].as_py() if first is None else first
            kinds = [batch.column(c).type for c in names]
            none = pa.nulls(n, pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(np.full(n, task, np.int32)),
                                              pa.array(ranks), none, none], [*names, "task", "rank", "first", "last"])
        if last is not None:  # the partition's summary: how many values, and those at its ends
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, k) for k in kinds), pa.array([task], pa.int32()), pa.array([rank + 1]),
                                              pa.array([first], pa.binary()), pa.array([last], pa.binary())],
                                             [*names, "task", "rank", "first", "last"])

    order = F.xxhash64("value")
    ranged = (rows.withColumn("_order", order).repartitionByRange("_order", F.xxhash64("doc_id", "copy"))
              .sortWithinPartitions("_order", "value").drop("_order"))
    ranked = stored(ranged.mapInArrow(rank, schema), "block-names")
    by_task = Window.orderBy("task")  # one row per partition
    summaries = (ranked.where(F.col("first").isNotNull())
                 .withColumn("continues", F.coalesce((F.col("first") == F.lag("last").over(by_task)).cast("long"), F.lit(0))))
    ahead = F.sum(F.col("rank")).over(by_task) - F.col("rank") - F.sum("continues").over(by_task)
    starts = summaries.select("task", ahead.alias("ahead"))
    return (ranked.where(F.col("first").isNull()).join(F.broadcast(starts), "task")
            .select(*names, (F.col("ahead") + F.col("rank")).alias("name")))


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, copy, text_sha256, and (level, name), which only equal texts share."""
    named = name_values(_blocks(docs, block_bytes))
    heads = named.where("place = 0").select("doc_id", "copy", "text_sha256", "blocks", "name")
    left = named.where("blocks > 1").select("doc_id", "copy", "blocks", "place", "name")
    longest = heads.agg(F.max("blocks")).first()[0] or 0
    found, level = [heads.where("blocks = 1").select("doc_id", "copy", "text_sha256", F.lit(0).alias("level"), "name")], 0
    whole = heads.where("blocks > 1").drop("blocks", "name").withColumnRenamed("doc_id", "_id").withColumnRenamed("copy", "_copy")
    while longest > 1:
        level, longest = level + 1, -(-longest // 2)
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = (left.withColumn("pair", F.col("place").bitwiseAND(~1) / 2).groupBy("doc_id", "copy", "pair")
                 .agg(F.ceil(F.max("blocks") / 2).alias("blocks"), side(0).alias("a"), side(1).alias("b"))
                 .select("doc_id", "copy", "blocks", F.col("pair").cast("long").alias("place"),
                         F.concat_ws(":", "a", "b").cast("binary").alias("value")))
        left = name_values(pairs)
        done = left.where("blocks = 1").join(whole, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")))
        found.append(done.select("doc_id", "copy", "text_sha256", F.lit(level).alias("level"), "name"))
        left = left.where("blocks > 1")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _decided(docs: DataFrame) -> DataFrame:
    texts = stored(text_identities(docs), "text-identities")
    last = F.max(F.struct("doc_id", "copy")).alias("last")
    groups = stored(texts.groupBy("level", "name").agg(last, F.count(F.lit(1)).alias("group_size")), "equal-texts")
    return join_groups(texts, groups, ["level", "name"], "group_size").withColumn("kept", F.struct("doc_id", "copy").eqNullSafe(F.col("last")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts, equal meaning identical after lower-casing A-Z.

    One row per input row: doc_id, keep_id (the largest doc_id of the group), group_size, kept and
    text_sha256 (of the lower-cased text). NULL counts as the empty text and a NULL doc_id as the
    smallest. Rows that repeat both doc_id and text count each and share one decision.
    """
    return _decided(docs).select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts, the one with the largest doc_id stays."""
    return keep_documents(docs, _decided(docs).where("kept").select("doc_id", "copy"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group every row of the documents table with its exact copies."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
