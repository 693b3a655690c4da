"""Quality rules as a short-circuit cascade.

A document goes as soon as one rule rejects it, so the order of the rules decides the work, not
the result. Each rule is first timed on a bounded sample of the documents, where its share of
rejections is also counted; the cascade then runs the rules by rejections per second. Measures
that several rules use are computed once per batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import hash_words, map_texts, split_words, sum_by_text, text_slices, window_hashes

SAMPLE_ROWS = 1000  # documents on which the rules are timed; they decide the order only


class Measures:
    """Counts over a batch of texts, each computed when a rule first asks for it."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    @cached_property
    def _words(self) -> tuple[pa.Array, np.ndarray]:
        return split_words(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._words[1]

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: all but ASCII white space."""
        blanks = pc.count_substring_regex(self.texts, r"[\x20\x09-\x0D]")
        return pc.subtract(pc.utf8_length(self.texts), blanks).to_numpy(zero_copy_only=False).astype(np.int64)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return pc.count_substring_regex(self.texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text: lines with a word, and those equal to an earlier line."""
        lists = pc.split_pattern(self.texts, "\n")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        lines = lists.flatten()
        worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(counts)), counts)
        codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
        repeated = pd.Series(owner * (len(lines) + 1) + codes).duplicated().to_numpy() & worded
        return sum_by_text(worded, counts), sum_by_text(repeated, counts)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self._lines[0]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        return self._lines[1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside three-word windows that their text holds twice or more."""
        words, counts = self._words
        windows, owner, starts = window_hashes(hash_words(words), counts, 3)
        with np.errstate(over="ignore"):
            keys = windows + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        found = starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
        covered = np.zeros(len(words), bool)
        for j in range(3):
            covered[found + j] = True
        return sum_by_text(covered, counts)


@dataclass(frozen=True)
class Rule:
    """A named test that marks the texts to reject."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


def too_short(m: Measures) -> np.ndarray:
    return m.n_words < 50


def repetitive(m: Measures) -> np.ndarray:
    return 100 * m.n_repeat_words > 50 * m.n_words


def mostly_symbols(m: Measures) -> np.ndarray:
    return 100 * m.n_symbols > 10 * m.word_chars


def repeated_lines(m: Measures) -> np.ndarray:
    return 100 * m.n_dup_lines > 50 * m.n_lines


def odd_word_length(m: Measures) -> np.ndarray:
    """Words of under 2 or over 15 characters on average are no prose."""
    return (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words)


BASE_RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive))
RULES = (*BASE_RULES, Rule("mostly_symbols", mostly_symbols), Rule("repeated_lines", repeated_lines),
         Rule("odd_word_length", odd_word_length))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample of ``docs``; one row per rule reaches the driver."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for rule in rules:
            began = time.perf_counter()
            rejected = int(rule.rejects(Measures(batch.column("text"))).sum())
            found.append((rule.name, time.perf_counter() - began, rejected))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["rule", "seconds", "rejected"])

    timed = map_texts(docs.select("text").limit(sample_rows), "rule string, seconds double, rejected long", measure, ("text",))
    worth = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9)
             for r in timed.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return sorted(rules, key=lambda rule: -worth.get(rule.name, 0.0))


def passes(texts: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts no rule rejects; a rule sees only what the ones before it let through."""
    alive = np.arange(len(texts))
    measures = Measures(texts)
    for rule in rules:
        good = ~rule.rejects(measures)
        if not good.all():
            alive = alive[good]
            measures = Measures(texts.take(pa.array(alive)))
    kept = np.zeros(len(texts), bool)
    kept[alive] = True
    return kept


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    One row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or over half of them in repeated three-word windows) and kept
    (no rule rejects it). NULL and empty texts have no words and fail.
    """
    base = {rule.name for rule in BASE_RULES}
    ordered = [rule for rule in order_rules(docs, rules) if rule.name not in base]

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        m = Measures(texts)
        failed = too_short(m) | repetitive(m)
        kept = ~failed
        kept[kept] = passes(texts.filter(pa.array(kept)), ordered)
        columns = [batch.column("doc_id"), m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed, kept]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                          ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                           "n_repeat_words long, base_failed boolean, kept boolean", report)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    ordered = order_rules(docs, rules)

    def keep(batches):
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(passes(pc.fill_null(part.column("text"), ""), ordered)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every row of the documents table."""
    return quality_report(spark.read.parquet(f"{folder}/documents.parquet"))
