"""Removal of passages that an earlier document already holds.

A passage repeats where a window of consecutive words also starts in a document with a smaller
doc_id. A count-min sketch first sorts out the windows that are unique to the corpus, which are
most. The rest are grouped exactly to find the first document of each, then joined to their places
in the texts. Texts are judged as they came, not by what is left of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sketch import is_repeated, repeated_windows
from strata.llm.storage import release_shuffles, stored
from strata.llm.text import hash_words, map_texts, split_words, sum_by_text, window_hashes

WINDOW = 13
SLICE_TEXT = 2_500_000  # bytes handled at a time, as every word starts a window with several numbers
NO_ID = -(1 << 63)  # stands for a missing doc_id, smaller than any other


def _windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and place in its text of every window."""
    words, counts = split_words(texts)
    windows, owner, starts = window_hashes(hash_words(words), counts, size)
    return windows, owner, starts - (np.cumsum(counts) - counts)[owner]


def repeated_places(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``places``: where windows start in a row (id, copy) that an earlier document holds too."""
    sketch = repeated_windows(docs, lambda texts: _windows(texts, size)[0], SLICE_TEXT)
    release_shuffles(docs.sparkSession)

    def holders(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The first and last document of each window within a slice, so common windows shrink before the shuffle."""
        windows, owner, _ = _windows(batch.column("text"), size)
        found = is_repeated(windows, sketch.value)
        windows, ids = windows[found], batch.column("id").to_numpy()[owner[found]]
        order = np.lexsort((ids, windows))
        windows, ids = windows[order], ids[order]
        new = np.append(True, windows[1:] != windows[:-1])[:len(windows)]
        firsts = np.flatnonzero(new)
        windows, first, last = windows[firsts], ids[firsts], ids[np.append(firsts[1:], len(ids)) - 1] if len(ids) else ids
        order = np.lexsort((last, first))  # rows of one document follow each other, which shrinks the shuffled files
        return pa.RecordBatch.from_arrays([pa.array(windows[order].view(np.int64)), pa.array(first[order]), pa.array(last[order])],
                                          ["window", "first", "last"])

    def starts(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, owner, places = _windows(batch.column("text"), size)
        found = is_repeated(windows, sketch.value)
        rows = pa.array(owner[found])
        # What changes from row to row comes first, so that the rest compresses as one repeat.
        return pa.RecordBatch.from_arrays([pa.array(windows[found].view(np.int64)), pa.array(places[found].astype(np.int32)),
                                           batch.column("id").take(rows), batch.column("copy").take(rows)], ["window", "place", "id", "copy"])

    held = map_texts(docs, "window long, first long, last long", holders, ("id", "text"), SLICE_TEXT)
    shared = stored(held.groupBy("window").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                    .where("first < last").drop("last"), "repeated-windows")
    release_shuffles(docs.sparkSession)
    placed = map_texts(docs, "window long, place int, id long, copy int", starts, ("id", "text", "copy"), SLICE_TEXT)
    return placed.join(shared, "window").where("first < id").groupBy("id", "copy").agg(F.collect_set("place").alias("places"))


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every document without the passages of ``size`` words or more that an earlier one holds.

    One row per input row: doc_id, n_words, n_removed and text, the words that stay joined by one
    space. NULL and empty texts have no words. A NULL doc_id counts as the smallest; rows that
    share a doc_id don't count as earlier than each other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.hash("text").alias("copy"))
    marked = keyed.join(repeated_places(keyed, size), ["id", "copy"], "left")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = split_words(batch.column("text"))
        before = np.cumsum(counts) - counts
        places = batch.column("places")
        owners = np.repeat(np.arange(len(counts)), pc.fill_null(pc.list_value_length(places), 0).to_numpy(zero_copy_only=False))
        starts = before[owners] + places.flatten().to_numpy(zero_copy_only=False)
        change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
        kept = np.cumsum(change)[:len(words)] == 0
        left = sum_by_text(kept, counts)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(left)).astype(np.int32)), words.filter(pa.array(kept)))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(counts - left), pc.binary_join(lists, " ")],
                                          ["doc_id", "n_words", "n_removed", "text"])

    return map_texts(marked, f"doc_id {id_type}, n_words long, n_removed long, text string", cut, ("doc_id", "text", "places"), SLICE_TEXT)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from the whole documents table; the texts that stay are given by their digest."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
