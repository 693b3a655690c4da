"""Periodic runs: stretches in which a text repeats the same few words over and over.

A run is a stretch of words that equal the word one period before, which no neighbouring word
extends. Every run holds a Lyndon word as long as its period that no longer Lyndon word starting there
contains, in the order of words or in the reverse order. So the longest Lyndon words give two candidates for each
word; each is extended to both sides by longest common extensions, which are the depths of lowest
common ancestors in the suffix trees of the words and of the reversed words.

A run repeats all its short windows of words. Stretches whose windows do not come twice in their text
therefore hold no run and need no tree, which leaves little of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import map_texts, mix, split_words, sum_by_text, window_hashes

MIN_WORDS, MIN_EXPONENT = 6, 4
TREE_WORDS = 100_000  # put into one tree, which bounds its memory; a longer stretch stays whole


def suffix_tree(symbols: Sequence[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's suffix tree: where each node's edge starts and ends in the symbols, and its children.

    The last symbol must not occur before. Node 0 is the root; leaves have no children.
    """
    size = len(symbols)
    start, end, link, children = [0], [0], [0], [{}]
    node = edge = length = pending = 0
    for position, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = position
            child = children[node].get(symbols[edge])
            if child is None:
                children[node][symbols[edge]] = len(start)
                start.append(position), end.append(size), link.append(0), children.append(None)
                branch = node
            else:
                span = end[child] - start[child]
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                middle = start[child] + length
                if symbols[middle] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                branch = len(start)
                children[node][symbols[edge]] = branch
                start.append(start[child]), end.append(middle), link.append(0)
                children.append({symbols[middle]: child, symbol: branch + 1})
                start[child] = middle
                start.append(position), end.append(size), link.append(0), children.append(None)
            if unlinked:
                link[unlinked] = branch
            unlinked = branch
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = position - pending + 1
    return start, end, children


class CommonExtensions:
    """Length of the longest common prefix of any two suffixes, in constant time.

    ``rank`` orders the suffixes. A tour of the tree visits the leaves in that order; the shallowest
    node between two of them is their lowest common ancestor, found in a table of minima over powers of two.
    """

    def __init__(self, symbols: Sequence[int]):
        start, end, children = suffix_tree(symbols)
        size = len(symbols)
        suffixes, shallowest = [], []
        low, visits = size, [(0, 0)]
        while visits:
            node, depth = visits.pop()
            low = min(low, depth)
            depth += end[node] - start[node]
            if children[node] is None:
                suffixes.append(size - depth)
                shallowest.append(low)
                low = size
            else:
                visits += [(child, depth) for _, child in sorted(children[node].items(), reverse=True)]
        self.rank = np.empty(size, np.int64)
        self.rank[suffixes] = np.arange(size)
        self._minima = [np.array(shallowest, np.int32)]
        while (half := 1 << len(self._minima) - 1) * 2 <= size:
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-half], last[half:]))

    def length(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each pair of different suffixes, how many symbols they share from their start."""
        ranks = np.sort((self.rank[one], self.rank[other]), axis=0)
        first, last = ranks[0] + 1, ranks[1] + 1
        level = np.frexp((last - first).astype(float))[1] - 1
        found = np.zeros(len(first), np.int64)
        for i, minima in enumerate(self._minima):
            own = level == i
            found[own] = np.minimum(minima[first[own]], minima[last[own] - (1 << i)])
        return found


def next_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the next smaller value, or 0 where none follows."""
    found, waiting = [0] * len(values), []
    for i, value in enumerate(values.tolist()):
        while waiting and waiting[-1][0] > value:
            found[waiting.pop()[1]] = i
        waiting.append((value, i))
    return np.array(found, np.int64)


def runs_of(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of two periods or more.

    The first and the last symbol must be unique.
    """
    size = len(symbols)
    forward, backward = CommonExtensions(symbols.tolist()), CommonExtensions(symbols[::-1].tolist())
    after = np.concatenate((next_smaller(forward.rank), next_smaller(-forward.rank)))  # ends of the longest Lyndon words
    first = np.tile(np.arange(size), 2)
    first, after = first[(after > 0) & (first > 0)], after[(after > 0) & (first > 0)]
    period = after - first
    start = first - backward.length(size - first, size - after)
    length = after + forward.length(first, after) - start
    found = np.unique(np.stack((start, length, period))[:, length >= 2 * period], axis=1)
    return found[0], found[1], found[2]


def repeated_stretches(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the stretches in which every window of ``size`` words comes twice or more in its text."""
    windows, owner, starts = window_hashes(hashes, counts, size)
    if not len(windows):
        return starts, starts
    with np.errstate(over="ignore"):
        own = mix(windows + mix(owner.astype(np.uint64)))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    repeated = np.zeros(len(own), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts, owner = starts[repeated], owner[repeated]
    if not len(starts):
        return starts, starts
    new = np.flatnonzero((np.diff(starts) != 1) | (np.diff(owner) != 0)) + 1
    return starts[np.append(0, new)], starts[np.append(new, len(starts)) - 1] + size


def find_runs(words: pa.Array, counts: np.ndarray, min_words: int, min_exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts, whose words ``counts`` tells apart; starts are places among all words."""
    # A window this short repeats within every run that is long enough, whatever its period.
    window = min(max(min_words, min_exponent * q) - 2 * q + 1 for q in range(1, min_words + 1))
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    firsts, ends = repeated_stretches(mix(codes.astype(np.uint64)), counts, window)
    lengths = ends - firsts
    group = np.cumsum(lengths) // TREE_WORDS
    for part in np.split(np.arange(len(firsts)), np.flatnonzero(np.diff(group)) + 1):
        if not len(part):
            continue
        # Stretches lie behind one another, each after a symbol of its own, and one more symbol ends them.
        gaps = np.cumsum(lengths[part] + 1) - lengths[part] - 1
        places = np.arange(int(lengths[part].sum()) + len(part) + 1)
        inside = np.ones(len(places), bool)
        inside[gaps] = inside[-1] = False
        shift = np.repeat(firsts[part] - gaps - 1, lengths[part])
        places[inside] += shift
        symbols = -places - 1
        symbols[~inside] = -1 - np.arange(len(part) + 1)
        symbols[inside] = codes[places[inside]]
        start, length, period = runs_of(symbols)
        enough = length >= np.maximum(min_words, min_exponent * period)
        yield places[start[enough]], length[enough], period[enough]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Find every run of a text and keep only its first period: doc_id, n_words, runs and text.

    ``runs`` lists start (word number from 0), length and smallest period by start, then period, of runs of
    ``min_words`` words and ``min_exponent`` periods or more, two at least. ``text`` holds the words that no run
    repeats, joined by one space. There is one row per input row, repeated ones too; NULL and empty texts have no
    words and no runs.
    """
    if min_exponent < 2:
        raise ValueError("a run has two periods at least")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = split_words(batch.column("text"))
        before = np.cumsum(counts) - counts
        found = [np.concatenate(part) for part in zip(*find_runs(words, counts, min_words, min_exponent))] or [np.zeros(0, np.int64)] * 3
        order = np.lexsort((found[2], found[0]))
        start, length, period = (part[order] for part in found)
        change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
        kept = np.cumsum(change)[:len(words)] == 0
        left = pa.array(np.append(0, np.cumsum(sum_by_text(kept, counts))).astype(np.int32))
        texts = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")
        owner = np.searchsorted(before + counts, start, "right")
        runs = pa.StructArray.from_arrays([pa.array(start - before[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        ends = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=len(counts)))).astype(np.int32))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(ends, runs), texts],
                                          ["doc_id", "n_words", "runs", "text"])

    return map_texts(docs, f"doc_id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string", collapse)


def run_report(collapsed: DataFrame) -> DataFrame:
    """One row per row of ``collapse_runs``: its number of runs, the longest one, and digests of all runs and of the text."""
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","),
                                                   r.period.cast("string"), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
