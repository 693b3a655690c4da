from collections import Counter

from corpus import SCHEMA, documents, made_texts, words_of

from strata.llm.quality import RULES, Rule, drop_low_quality, quality_report


def expected(text):
    words = words_of(text)
    grams = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        dup += bool(words_of(line)) and line in seen
        seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_match_a_plain_count(spark):
    texts = made_texts()
    rows = {r["doc_id"]: tuple(r)[1:] for r in quality_report(documents(spark, texts)).collect()}
    assert {i: r[:6] for i, r in rows.items()} == {i: expected(t) for i, t in enumerate(texts)}
    assert all(not (r[5] and r[6]) for r in rows.values())


def test_rule_order_does_not_change_the_verdict(spark):
    texts = made_texts()
    docs = documents(spark, texts)
    kept = {r["doc_id"] for r in quality_report(docs).where("kept").collect()}
    filtered = drop_low_quality(docs, RULES[::-1])
    assert filtered.schema == docs.schema
    assert {r["doc_id"] for r in filtered.collect()} == kept
    assert any(len(words_of(texts[i])) > 100 for i in kept)


def test_junk_goes_and_prose_stays(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    lines = "\n".join(["only one and the same line"] * 9 + [prose])
    docs = documents(spark, [prose, " ".join(f"{w}###" for w in prose.split()), prose[:90], lines])
    assert [r["doc_id"] for r in drop_low_quality(docs).collect()] == [0]


def test_empty_table_and_own_rule(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_report(empty).count() == drop_low_quality(empty).count() == 0
    none = drop_low_quality(documents(spark, ["a", None]), [Rule("all", lambda m: m.n_words >= 0)])
    assert none.count() == 0
