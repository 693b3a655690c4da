"""Best-two-fit packing of token sequences into bins of a fixed number of tokens.

Only lengths decide which documents share a bin, and there are at most ``capacity`` different
lengths. So the corpus is encoded once, its pieces are counted by length, and the plan is made on
these counts: a bin is filled greedily with the longest pieces that fit; then its smallest piece
gives way to two unpacked ones whenever two fill the gap more tightly. A bin's mixture of lengths
is repeated for as many bins as the counts allow, so the plan has a bounded number of mixtures
whatever the corpus holds. Spark then deals the pieces of each length to the places planned for it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.encoding import default_tokenizer, encode_texts
from strata.llm.storage import stored
from strata.llm.text import map_texts
from strata.llm.token_files import with_checksums

CAPACITY, END_ID = 4096, 1


def _fill(counts: np.ndarray, capacity: int) -> list[int]:
    """The lengths of one bin, taken from ``counts`` (pieces left by length)."""
    present = np.flatnonzero(counts)
    bin_, gap, used = [], capacity, Counter()

    def longest(most: int) -> int:
        i = int(np.searchsorted(present, most, "right")) - 1
        while i >= 0 and counts[present[i]] <= used[int(present[i])]:
            i -= 1
        return int(present[i]) if i >= 0 else 0

    while gap and (length := longest(gap)):
        bin_.append(length)
        used[length] += 1
        gap -= length
    while gap and len(bin_) > 0:
        smallest = bin_[-1]
        room = gap + smallest
        # the best partner of every candidate at once: the longest present length that still fits
        firsts = present[(present < room) & (counts[present] > 0)]
        partners = np.searchsorted(present, np.minimum(room - firsts, firsts), "right") - 1
        sums = np.where(partners >= 0, firsts + present[np.maximum(partners, 0)], 0)
        for i in np.argsort(-sums, kind="stable"):
            pair = (int(firsts[i]), int(present[partners[i]]))
            if sums[i] <= smallest:
                return bin_
            taken = used + Counter(pair)
            if all(taken[length] <= counts[length] for length in pair):
                break
        else:
            return bin_
        used[smallest] -= 1
        used.update(pair)
        bin_ = sorted([*bin_[:-1], *pair], reverse=True)
        gap = room - sum(pair)
    return bin_


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Mixtures of lengths and for how many bins each is used; together they take every piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        lengths = _fill(left, capacity)
        need = Counter(lengths)
        times = min(int(left[length]) // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= n * times
        plan.append((lengths, times))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each length, runs of its pieces: the run's first piece, first bin and place in the bin."""
    taken, first_bin, rows = Counter(), 0, []
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], first_bin, offset))
            taken[length] += times
            offset += length
        first_bin += times
    made = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "bin", "offset"), made.T))


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids cut into pieces of at most ``capacity``: place, length and ids of each piece.

    ``task`` and ``nth`` number the pieces of one length within the task that made them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]

    def cut(batch: pa.RecordBatch, seen: np.ndarray, task: int) -> pa.RecordBatch:
        ids, counts = encode_texts(batch.column("text"), tokenizer, end_id)
        pieces = -(-counts // capacity)
        owner = np.repeat(np.arange(len(counts)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        length = np.minimum(counts[owner] - start, capacity)
        ends = np.cumsum(length)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32)))
        order = np.argsort(length, kind="stable")
        grouped = length[order]
        nth = np.empty(len(length), np.int64)
        nth[order] = np.arange(len(order)) - np.searchsorted(grouped, grouped) + seen[grouped]
        seen += np.bincount(length, minlength=capacity + 1)
        columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), start, length,
                   lists, pa.array(np.full(len(owner), task), pa.int32()), nth]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    class Cutter:
        """Counts pieces by length over all batches of one task."""

        def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
            task = TaskContext.get().partitionId()
            if getattr(self, "attempt", None) != TaskContext.get().taskAttemptId():
                self.attempt, self.seen = TaskContext.get().taskAttemptId(), np.zeros(capacity + 1, np.int64)
            return cut(batch, self.seen, task)

    return map_texts(docs, f"doc_id {id_type}, piece int, start long, length long, ids array<int>, task int, nth long", Cutter())


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best-two-fit finds.

    One row per piece: doc_id, piece, start (the document's ids before it), length, ids,
    sequence_id and offset (its place in the sequence, without gaps). A document is its ids and
    ``end_id``; only one longer than ``capacity`` is cut. NULL and empty texts consist of
    ``end_id``; repeated rows are packed each on their own; an empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity, end_id), "packing-pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_bins(counts, capacity)))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    groups = per_task.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def deal(batches):
        """For each task's pieces of one length, the runs they fall into: first and last piece, bin of the first and offset."""
        p = places.value
        for batch in batches:
            length, n, earlier = (batch.column(c).to_numpy() for c in ("length", "n", "earlier"))
            low, high = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for value in np.unique(length):
                own = length == value
                first, last = np.searchsorted(p["length"], [value, value + 1])
                low[own] = first + np.searchsorted(p["first"][first:last], earlier[own], "right") - 1
                high[own] = first + np.searchsorted(p["first"][first:last], (earlier + n)[own], "left")
            runs = high - low
            group = np.repeat(np.arange(len(length)), runs)
            place = np.arange(len(group)) - np.repeat(np.cumsum(runs) - runs, runs)
            run = low[group] + place
            start = np.maximum(p["first"][run] - earlier[group], 0)
            end = np.where(place + 1 < runs[group], np.append(start[1:], 0), n[group]) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(length[group]), batch.column("task").take(pa.array(group)), pa.array(start), pa.array(end),
                 pa.array(p["bin"][run] + earlier[group] + start - p["first"][run]), pa.array(p["offset"][run])],
                ["length", "task", "from", "to", "bin", "offset"])

    runs = groups.mapInArrow(deal, "length long, task int, from long, to long, bin long, offset long").alias("runs")
    own = ((F.col("pieces.length") == F.col("runs.length")) & (F.col("pieces.task") == F.col("runs.task"))
           & F.col("nth").between(F.col("from"), F.col("to")))
    # hashing the runs spares sorting the ids
    return pieces.alias("pieces").join(runs.hint("shuffle_hash"), own).select(
        "doc_id", "piece", "start", "pieces.length", "ids", (F.col("bin") + F.col("nth") - F.col("from")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole documents table into sequences of 4096 tokens; ids_crc32 stands for each piece's ids."""
    return with_checksums(pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer()))
