import random

from corpus import documents, prose
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm.encoding import default_tokenizer


def test_each_stage_takes_effect_and_spares_clean_documents(spark, scratch):
    """The personal data is made up for the test."""
    rng = random.Random(3)
    clean = [prose(rng, 200) for _ in range(8)]
    near = clean[0].replace(clean[0].split(" ")[50], "other", 1)
    texts = [*clean, clean[1], near, "too short", None, "### " * 300, f"{prose(rng, 90)} mail a.b@c.example now"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        made = stage(spark, docs, scratch)
        assert made.schema == docs.schema
        made.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    assert left == [[*range(10), 13], [0, *range(2, 10), 13], [0, *range(2, 9), 13], [0, *range(2, 9), 13]]
    assert docs.where("doc_id = 13").first()["text"].endswith("mail <EMAIL> now")
    library = Tokenizer.from_file(default_tokenizer())
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"]: r["ids"] for r in packed.collect()} == {
        r["doc_id"]: [*library.encode(r["text"], add_special_tokens=False).ids, 1] for r in docs.collect()}
