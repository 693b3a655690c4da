import hashlib
from collections import defaultdict

import pytest
from corpus import SCHEMA, documents, made_texts

from strata.llm.identity import drop_exact_duplicates, exact_duplicates

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").translate(LOWER)].append(i)
    return {i: (max(own), len(own), i == max(own), hashlib.sha256(t.encode()).hexdigest()) for t, own in groups.items() for i in own}


@pytest.mark.parametrize("block_bytes", [None, 64])
def test_groups_match_a_dictionary(spark, block_bytes, monkeypatch):
    if block_bytes:
        monkeypatch.setattr("strata.llm.identity.text_identities.__defaults__", (block_bytes,))
    texts = made_texts() + ["É", "é"] + ["y" * 640, "y" * 641, "y" * 704, "y" * 640 + "z"] * 2
    rows = exact_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected(texts)
    assert len(rows) == len(texts)


def test_one_group_may_hold_most_rows(spark):
    texts = ["the same"] * 3000 + ["another", "the same thing"]
    rows = exact_duplicates(documents(spark, texts, 8)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected(texts)


def test_stage_keeps_one_row_of_each_text(spark):
    texts = made_texts()
    docs = documents(spark, texts)
    rows = drop_exact_duplicates(docs.unionAll(docs)).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted({v[0] for v in expected(texts).values()})
    assert all(r["text"] == texts[r["doc_id"]] and r["kept"] == "extra" for r in rows)


def test_missing_ids_and_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r["keep_id"] or -1, r["group_size"]) for r in exact_duplicates(docs).collect()) == [(-1, 1), (3, 3), (3, 3), (3, 3)]
    assert sorted(r["text"] for r in drop_exact_duplicates(docs).collect()) == ["a", "b"]
