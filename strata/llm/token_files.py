"""Token ids in ORC files.

Ids are a list of integers, which ORC stores in run-length encoded stripes. Rows are sorted by
doc_id over all files, and the files carry row indexes and Bloom filters on it: a reader takes the
stripes of one file in parallel and skips those that cannot hold the documents it wants.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from strata.llm.encoding import default_tokenizer, encode_texts
from strata.llm.text import map_texts
from strata.session import scratch_root

END_ID = 1
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write its ids, each document ending in ``end_id``, in doc_id order.

    ``part`` numbers the files' ranges of doc_id and ``part_start`` counts the ids before a document
    in its range. NULL and empty texts hold only ``end_id``; NULL doc_ids come first; rows that
    repeat a doc_id are written each, in any order.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    class Encoder:
        """Counts the ids written so far by one task."""

        def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
            context = TaskContext.get()
            if getattr(self, "attempt", None) != context.taskAttemptId():
                self.attempt, self.written = context.taskAttemptId(), 0
            ids, counts = encode_texts(batch.column("text"), tokenizer, end_id)
            ends = np.cumsum(counts)
            starts = self.written + ends - counts
            self.written += int(ends[-1])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32)))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(counts), context.partitionId(), np.int32)), pa.array(starts),
                 pa.array(counts), lists], ["doc_id", "part", "part_start", "n_tokens", "ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = map_texts(ordered, f"doc_id {id_type}, part int, part_start long, n_tokens long, ids array<int>", Encoder())
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every written document."""
    rows = spark.read.orc(path)
    ranges = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row per range; reads no ids
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = ranges.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    return rows.join(F.broadcast(ahead), "part").select(
        "doc_id", (F.col("ahead") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ids_crc32, the checksum of the ids as little-endian unsigned 32-bit integers."""

    def check(batches):
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            columns = [pa.array(sums, pa.int64()) if c == "ids" else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = StructType()
    for field in tokens.schema:
        schema.add(*("ids_crc32", LongType()) if field.name == "ids" else (field.name, field.dataType))
    return tokens.mapInArrow(check, schema)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole documents table as token files and return what the files hold."""
    path = scratch_root(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, default_tokenizer())
    return with_checksums(read_token_files(spark, path))
