"""Periodic runs, against a version that tries every period at every word."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.repetition import collapse_runs, run_report, runs_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words, min_words=6, exponent=4):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - start >= max(min_words, exponent * period):
                found.setdefault((start, i - start), period)  # smaller periods come first
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_all_runs_of_two_periods(symbols):
    start, length, period = runs_of(np.array([-1, *symbols, -2]))
    assert sorted(zip((start - 1).tolist(), length.tolist(), period.tolist())) == brute_runs(symbols, 2, 2)


def test_texts_equal_brute_force(spark):
    chance = np.random.default_rng(3)
    texts = [" ".join(chance.choice(["a", "b", "c"][:1 + i % 3], chance.integers(0, 80)).tolist()) for i in range(300)]
    texts += [None, "", " \n ", "word " * 3000, "one two three " * 40 + "end", "a b a b\na b a b x a b a b a b a b",
              "plain words that never come again", "é ü é ü é ü é ü é ü"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for exponent, min_words in ((4, 6), (2, 2), (3, 10)):
        rows = {r["doc_id"]: r for r in collapse_runs(docs, min_words, exponent).collect()}
        for i, text in enumerate(texts):
            words = WORD.findall(text or "")
            runs = brute_runs(words, min_words, exponent)
            assert [tuple(r) for r in rows[i]["runs"]] == runs
            assert (rows[i]["n_words"], rows[i]["text"]) == (len(words), collapsed(words, runs))


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x y " * 5 + "z " * 10 + "q"), (2, "nothing")], "doc_id long, text string")
    one, two = run_report(collapse_runs(docs)).orderBy("doc_id").collect()
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (2, 0, 10, 2, 5000)
    assert (two["n_runs"], two["start"], two["exponent_milli"]) == (0, None, None)
    assert run_report(collapse_runs(docs.limit(0))).collect() == []
