"""A count-min sketch that tells which windows of words occur more than once in a corpus.

Each window falls into one cell of each of two halves of the sketch. A window counts as repeated if
both of its cells were hit at least twice. Others may share its cells, so a window may be taken for
repeated when it isn't, but never the other way round: what the sketch sorts out is truly unique.

Every task sketches its own texts and sends only the cells it hit, as compressed differences. They
are merged by segments of the sketch. The merged sketch keeps one bit a cell, about a byte for each
word of the corpus up to ``MAX_CELLS`` bits; beyond that it sorts out fewer windows, which costs
time but no result. That bound makes it safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import SLICE_BYTES, map_texts

MAX_CELLS = 1 << 31
SEGMENT = 1 << 23
CELLS_PER_BYTE = 1.3  # of text: about eight for each word


def _cells(windows: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The window's cell in either half."""
    half = np.uint64(cells // 2)
    low = np.uint64(32)
    return ((windows >> low) * half) >> low, half + (((windows & np.uint64(0xFFFFFFFF)) * half) >> low)


def _pack(cells: np.ndarray) -> bytes:
    """Sorted cells of one segment as compressed differences."""
    return zstandard.compress(np.diff(cells, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel())


def repeated_windows(docs: DataFrame, windows_of: Callable[[pa.Array], np.ndarray], limit: int = SLICE_BYTES) -> Broadcast:
    """Sketch the 64-bit hashes that ``windows_of`` makes of texts; ``is_repeated`` reads the result."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = max(1, -(-min(MAX_CELLS, int(CELLS_PER_BYTE * text_bytes)) // SEGMENT))
    total = segments * SEGMENT

    def hit(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = np.sort(np.concatenate(_cells(windows_of(batch.column("text")), total)))
        cuts = np.searchsorted(cells, np.arange(segments + 1, dtype=np.uint64) * np.uint64(SEGMENT))
        own = [i for i in range(segments) if cuts[i] < cuts[i + 1]]
        packed = [_pack((cells[cuts[i]:cuts[i + 1]] - np.uint64(i * SEGMENT)).astype(np.uint32)) for i in own]
        return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(packed, pa.binary())], ["segment", "cells"])

    def merge(batches):
        """Rows come sorted by segment; the counts of one segment are held at a time."""
        segment, once, twice = None, None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())],
                                                  ["segment", "cells"])
        for batch in batches:
            for own, data in zip(batch.column("segment").to_pylist(), batch.column("cells")):
                if own != segment:
                    if segment is not None:
                        yield done()
                    segment, once, twice = own, np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)
                cells = _unpack(data.as_py())
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                twice[cells[once[cells]]] = True
                once[cells] = True
        if segment is not None:
            yield done()

    schema = "segment int, cells binary"
    hits = map_texts(docs, schema, hit, ("text",), limit)
    merged = hits.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, schema)
    sketch = np.zeros(total // 8, np.uint8)
    for row in merged.toLocalIterator():  # MAX_CELLS bits at most
        sketch[row["segment"] * SEGMENT // 8:(row["segment"] + 1) * SEGMENT // 8] = np.frombuffer(row["cells"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(sketch)


def is_repeated(windows: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Which windows may occur more than once."""
    seven = np.uint64(7)
    found = np.ones(len(windows), bool)
    for cells in _cells(windows, 8 * len(sketch)):
        found &= (sketch[cells >> np.uint64(3)] >> (seven - (cells & seven)).astype(np.uint8)) & 1 == 1
    return found
