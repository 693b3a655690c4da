import zlib

import numpy as np
import pytest
from corpus import SCHEMA, documents, made_texts
from tokenizers import Tokenizer

from strata.llm.encoding import default_tokenizer
from strata.llm.packing import pack_documents, packed_documents, plan_bins
from strata.llm.token_files import read_token_files, with_checksums, write_token_files


def encoded(texts):
    library = Tokenizer.from_file(default_tokenizer())
    return [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("capacity", [64, 4096])
def test_pieces_and_sequences(spark, capacity):
    texts = [*made_texts(), "it's <|endoftext|> 12 <|ENDOFTEXT|>", "é ́ ΑΣ İx"]
    ids = encoded(texts)
    rows = pack_documents(documents(spark, texts), default_tokenizer(), capacity).collect()
    want = {(i, k // capacity): (k, len(own[k:k + capacity]), own[k:k + capacity]) for i, own in enumerate(ids) for k in range(0, len(own), capacity)}
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids"]) for r in rows} == want and len(rows) == len(want)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= capacity
    assert len(ends) <= sum(map(len, ids)) / capacity * 1.1 + 1


def test_checksums_stand_for_the_ids(spark, scratch):
    texts = ["a b", None, "some more words"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    packed = packed_documents(spark, scratch)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert {r["doc_id"]: r["ids_crc32"] for r in packed.collect()} == {i: crc(own) for i, own in enumerate(encoded(texts))}


def test_two_smaller_pieces_replace_the_smallest():
    assert plan_bins({60: 1, 30: 1, 22: 1, 17: 1}, 100) == [([60, 22, 17], 1), ([30], 1)]


def test_plan_takes_every_piece_once():
    counts = {int(n): int(c) for n, c in zip(np.random.default_rng(3).integers(1, 500, 80), range(1, 81))}
    plan = plan_bins(counts, 500)
    used = {}
    for lengths, times in plan:
        assert sum(lengths) <= 500
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == counts


def test_repeated_rows_and_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), default_tokenizer()).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = pack_documents(docs, default_tokenizer()).collect()
    assert sorted(r["offset"] for r in rows) in ([0, 3, 6], [0, 1, 4]) and len({r["sequence_id"] for r in rows}) == 1


def test_token_files_round_trip(spark, scratch):
    texts = made_texts()
    ids = encoded(texts)
    write_token_files(documents(spark, texts), f"{scratch}/tokens", default_tokenizer())
    rows = read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == ids
    assert [r["start"] for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    sums = with_checksums(read_token_files(spark, f"{scratch}/tokens")).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["ids_crc32"]) for r in sums} == {i: (len(own), crc(own)) for i, own in enumerate(ids)}


def test_token_files_of_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/none", default_tokenizer())
    assert with_checksums(read_token_files(spark, f"{scratch}/none")).count() == 0
