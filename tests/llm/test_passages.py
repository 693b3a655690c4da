import random

from corpus import SCHEMA, documents, made_texts, prose, words_of

from strata.llm.passages import without_repeats


def expected(texts):
    split, first = [words_of(t) for t in texts], {}
    for i, words in enumerate(split):
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
    out = {}
    for i, words in enumerate(split):
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_matches_a_dictionary_of_windows(spark):
    rng = random.Random(4)
    passage = prose(rng, 55)
    texts = [*made_texts(), *(f"{prose(rng, 20)} {passage} {prose(rng, 9)}" for _ in range(200)), passage, " ".join(passage.split()[:12]),
             f"{passage} {passage}", prose(rng, 13) * 2]
    rows = without_repeats(documents(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected(texts) and len(rows) == len(texts)


def test_repeated_and_missing_ids_and_empty_table(spark):
    text, other = (prose(random.Random(i), 20) for i in (1, 2))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, other), (2, text + " end")], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["n_removed"]) for r in without_repeats(docs).collect())
    assert rows == [(0, 0), (1, 20), (1, 20), (2, 0), (2, 20)]
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
