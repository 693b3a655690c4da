import random

from corpus import SCHEMA, documents, made_texts, prose, words_of

from strata.llm.near_copies import drop_near_copies, near_copies

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(texts):
    sets = []
    for text in texts:
        words = words_of((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def changed(rng, text, times):
    words = text.split(" ")
    for _ in range(times):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def check(spark, texts, partitions=3):
    rows = near_copies(documents(spark, texts, partitions)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts)
    assert len(rows) == len(texts)


def test_components_match_all_pairs(spark):
    rng = random.Random(7)
    base = [prose(rng, 120) for _ in range(6)]
    check(spark, [*made_texts(), *(changed(rng, text, n) for text in base for n in range(0, 7))])


def test_chains_of_similar_texts(spark):
    rng = random.Random(8)
    text, chain = prose(rng, 200), []
    for _ in range(60):
        text = changed(rng, text, 3)
        chain.append(text)
    rng.shuffle(chain)
    check(spark, chain)


def test_a_large_group_and_a_common_passage(spark):
    rng = random.Random(9)
    text, passage = prose(rng, 100), prose(rng, 60)
    check(spark, [changed(rng, text, 1 + i % 4) for i in range(150)] + [f"{passage} {prose(rng, 15 + i % 30)}" for i in range(100)], 6)


def test_stage_keeps_one_document_of_each_component(spark):
    texts = made_texts()
    docs = documents(spark, texts)
    rows = drop_near_copies(docs.unionAll(docs)).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted({root for _, root in expected(texts).values()})


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
