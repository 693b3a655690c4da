"""Texts as flat Arrow and numpy arrays, so that a task works on many documents at once.

Words are runs of anything but ASCII white space (``[^\\x20\\x09-\\x0D]+``). A batch of texts
becomes one array of words plus the number of words of each text; windows of consecutive words
are hashed for the whole batch in a few numpy operations and never span two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4_000_000  # text handled at a time by one task, which bounds its memory


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text; a longer text stays whole."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def returning_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that gives Arrow's unused memory back after each task."""

    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()  # the worker may idle while later stages need the memory

    return run


def map_texts(docs: DataFrame, schema: str, work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch] | pa.RecordBatch],
              columns: tuple[str, ...] = ("doc_id", "text"), limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work`` to slices of the named columns; NULL texts arrive as empty ones."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, limit=limit):
                made = work(part)
                yield from [made] if isinstance(made, pa.RecordBatch) else made

    chosen = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c == "text" else F.col(c) for c in columns]
    return docs.select(*chosen).mapInArrow(returning_memory(run), schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(pc.binary_length(trimmed), 0)
    if pc.any(empty).as_py():  # an empty text splits into one empty word
        counts[empty.to_numpy(zero_copy_only=False)] = 0
        words = lists.flatten()
        return words.filter(pc.greater(pc.binary_length(words), 0)), counts
    return lists.flatten(), counts


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64, a bijection)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and first word of every window of ``size`` consecutive words of one text."""
    total = len(hashes) - size + 1
    if total <= 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none
    rolled = np.zeros(total, np.uint64)
    with np.errstate(over="ignore"):
        for j in range(size):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + total]
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(owner[:total] == owner[size - 1:])
    return mix(rolled[starts]), owner[starts], starts


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive values per text, given how many belong to each."""
    running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    ends = np.cumsum(counts)
    return running[ends] - running[ends - counts]
