"""Fill-in-the-middle: move a text's middle to its end, so that a model learns to fill gaps.

Texts are cut between units, a word with the white space before it, but models are fed code points.
An indexable skip list keeps both measures: every lane links boundaries between units, and a link
carries how many units and how many code points it spans. A search for the boundary after so many
units goes down from the sparsest lane, adding up widths, and arrives with the exact place in code
points. The lists of all texts in a slice are searched together, one array operation a step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import map_texts

PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED, MOVED_PERCENT, SUFFIX_FIRST_PERCENT = 42, 50, 80
LANE_RATIO = 8  # one boundary in so many is promoted to the next lane


def unit_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index and place in code points of every boundary between units, and each text's units.

    Every text has a boundary at its start and one at its end; they are the same in an empty text.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    white = (data == 32) | ((data >= 9) & (data <= 13))
    starts_unit = white.copy()
    starts_unit[1:] &= ~white[:-1]
    first = ends[:-1][ends[1:] > ends[:-1]]
    starts_unit[first] = True
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # code points before each byte
    starts = np.flatnonzero(starts_unit)
    owner = np.searchsorted(ends, starts, "right") - 1
    units = np.bincount(owner, minlength=len(texts))
    places = np.insert(points[starts], np.cumsum(units), points[ends[1:]])  # the end comes after a text's own starts
    owner = np.repeat(np.arange(len(texts)), units + 1)
    return owner, places - points[ends[:-1]][owner], units


@dataclass
class Lane:
    """Links of one lane; a text's last boundary has none, which its units show as the largest integer."""

    units: np.ndarray
    points: np.ndarray
    below: np.ndarray  # the same boundary in the next denser lane


class SkipLists:
    """One indexable skip list for each text of an array."""

    def __init__(self, texts: pa.Array, ratio: int = LANE_RATIO):
        owner, places, self.units = unit_boundaries(texts)
        heads = np.cumsum(self.units + 1) - self.units - 1
        tails = heads + self.units
        ranks = np.arange(len(owner)) - heads[owner]
        nodes = np.arange(len(owner))
        is_end = np.zeros(len(owner), bool)
        is_end[heads] = is_end[tails] = True
        chance = np.random.default_rng(SEED)
        self.lanes: list[Lane] = []
        below = nodes
        while True:
            following = np.append(nodes[1:], 0) if len(nodes) else nodes
            last = ranks[nodes] == self.units[owner[nodes]]
            self.lanes.append(Lane(np.where(last, np.iinfo(np.int64).max, ranks[following] - ranks[nodes]),
                                   places[following] - places[nodes], below))
            promoted = np.flatnonzero(is_end[nodes] | (chance.random(len(nodes)) * ratio < 1))
            if len(promoted) == len(nodes):
                break
            nodes, below = nodes[promoted], promoted
        self._heads = np.searchsorted(nodes, heads)  # in the sparsest lane, which every search starts from

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Code points in the first ``ranks[i]`` units of text i, which has at least that many."""
        node, left, points = self._heads.copy(), ranks.astype(np.int64), np.zeros(len(ranks), np.int64)
        for lane in reversed(self.lanes):
            moving = np.arange(len(ranks))
            while len(moving := moving[lane.units[node[moving]] <= left[moving]]):
                at = node[moving]
                left[moving] -= lane.units[at]
                points[moving] += lane.points[at]
                node[moving] += 1
            node = lane.below[node]
        return points


def _draw(key: Column, part: int) -> Column:
    """The ``part``-th 32 bits of the key's digest."""
    return F.conv(F.substring(key, 8 * part - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = SEED, moved_percent: int = MOVED_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Rearrange texts for infilling: doc_id, n (units), form, prefix_chars, middle_chars and output.

    ``moved_percent`` of the texts are cut twice, at places drawn from the seed and the doc_id, so a
    rerun cuts them alike. Empty texts and those that hold one of the three marks stay plain. There is one row
    per input row, repeated ones too; a NULL text counts as empty and a NULL doc_id as an empty one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", "text", *[_draw(key, i + 1).alias(f"h{i + 1}") for i in range(4)])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = SkipLists(batch.column("text"))
        one, two = (batch.column(h).to_numpy() % (lists.units + 1) for h in ("h1", "h2"))
        first, second = lists.points_before(np.minimum(one, two)), lists.points_before(np.maximum(one, two))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), batch.column("h3"), batch.column("h4"),
                                           pa.array(lists.units), pa.array(first), pa.array(second - first)],
                                          ["doc_id", "text", "h3", "h4", "n", "prefix_chars", "middle_chars"])

    schema = f"doc_id {id_type}, text string, h3 long, h4 long, n long, prefix_chars long, middle_chars long"
    placed = map_texts(drawn, schema, cut, ("doc_id", "text", "h1", "h2", "h3", "h4"))
    marked = F.col("text").contains(PREFIX_MARK) | F.col("text").contains(SUFFIX_MARK) | F.col("text").contains(MIDDLE_MARK)
    form = (F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= moved_percent), PLAIN)
            .when(F.col("h4") % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    before, middle = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX_MARK), F.substring("text", F.lit(1), before))
    suffix = F.concat(F.lit(SUFFIX_MARK), F.substring("text", before + middle + 1, F.length("text")))
    end = F.concat(F.lit(MIDDLE_MARK), F.substring("text", before + 1, middle))
    moved = F.col("form") != PLAIN
    return placed.withColumn("form", form).select(
        "doc_id", "n", "form", F.when(moved, F.col("prefix_chars")).alias("prefix_chars"), F.when(moved, F.col("middle_chars")).alias("middle_chars"),
        F.when(~moved, F.col("text")).when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, end))
        .otherwise(F.concat(suffix, prefix, end)).alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    parts = F.split(output, "<[PSM]>", -1)  # the first part is the empty text before the first mark
    return (F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def documents_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange the whole documents table; outputs and the texts rebuilt from them are given by their digests."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
