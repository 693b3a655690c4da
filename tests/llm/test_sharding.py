from corpus import SCHEMA, documents, made_texts

from strata.llm.sharding import shard_directory, sharded_documents, write_shards


def test_shards_fit_and_hold_every_row(spark, scratch):
    texts = [t for t in made_texts() if t is None or len(t) < 4000]
    docs = documents(spark, texts)
    directory = write_shards(docs, f"{scratch}/shards", 5000)
    rows = spark.read.parquet(f"{scratch}/shards").collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == [(i, t or "") for i, t in enumerate(texts)]
    sizes = {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + len((r["text"] or "").encode())
    assert [sizes[i] for i in range(len(directory))] == [size for _, size in directory]
    assert max(sizes.values()) <= 5000 and len({len(prefix) for prefix, _ in directory}) > 1


def test_only_large_shards_split(spark):
    sizes = dict(shard_directory(documents(spark, made_texts()), 6000))
    for prefix, size in sizes.items():
        other = prefix[:-1] + str(1 - int(prefix[-1]))
        inside = sum(s for p, s in sizes.items() if p.startswith(other))
        assert size + inside > 6000


def test_rows_that_cannot_be_parted_share_a_shard(spark):
    docs = documents(spark, ["x" * 500])
    directory = shard_directory(docs.unionAll(docs).unionAll(documents(spark, ["y", "z"])), 100)
    assert sorted(size for _, size in directory)[-1] == 1000


def test_empty_table(spark, scratch):
    assert write_shards(spark.createDataFrame([], SCHEMA), f"{scratch}/none") == []


def test_report_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    report = sharded_documents(spark, scratch)
    assert report.columns == ["shard", "doc_id", "prefix", "shard_bytes"] and report.isEmpty()
