"""N-gram Jaccard join: texts whose sets of word shingles overlap by four fifths or more.

Two sets that similar share a shingle within the first few of each under any common order of all
shingles. Candidates must do so under several orders at once, all of which put rare shingles first
but rank equally rare ones differently; the survivors' sets are then intersected exactly.

What makes this cheap: a count-min sketch shows which shingles are unique to a document, and a
document with too many of them has no partner. Equal sets are joined by their signature and go on
as one. Groups of similar texts are first linked through a few leaders, which pass for all members
once verified; after that only pairs of still separate components are compared. So no link
between different texts is missed, but a group of thousands is not expanded into all its pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sketch import is_repeated, repeated_windows
from strata.llm.storage import join_groups, keep_documents, stored, with_copy
from strata.llm.text import hash_words, map_texts, mix, split_words, window_hashes
from strata.operators.graph import link_components

WORDS, PERCENT = 5, 80
ORDERS = 3


def shingle_sets(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's shingles and the index of their text, in order of texts.

    Letters A-Z are lower-cased. A text of fewer words has its whole sequence as one shingle.
    """
    words, counts = split_words(pa.compute.ascii_lower(texts))
    hashes = hash_words(words)
    windows, owner, _ = window_hashes(hashes, counts, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        starts = np.cumsum(counts) - counts
        whole = np.zeros(len(short), np.uint64)
        with np.errstate(over="ignore"):
            for i, text in enumerate(short.tolist()):
                for value in hashes[starts[text]:starts[text] + counts[text]]:
                    whole[i] = whole[i] * np.uint64(31) + mix(value + np.uint64(counts[text]))
        windows, owner = np.concatenate((windows, mix(whole))), np.concatenate((owner, short))
        order = np.argsort(owner, kind="stable")
        windows, owner = windows[order], owner[order]
    with np.errstate(over="ignore"):
        keys = windows + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first = ~pd.Series(keys).duplicated().to_numpy()
    return windows[first], owner[first]


def _least_shared(n: F.Column | np.ndarray, percent: int):
    """How many shingles of a set of ``n`` a partner must share: ``percent`` of them, rounded up."""
    return (n * percent + 99) // 100 if isinstance(n, np.ndarray) else F.floor((n * percent + 99) / 100)


def signed_sets(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every row's doc_id, copy, n_shingles and signature; and its repeated shingles, if it can have a partner."""
    sketch = repeated_windows(docs, lambda texts: shingle_sets(texts)[0])
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, owner = shingle_sets(batch.column("text"))
        counts = np.bincount(owner, minlength=batch.num_rows)
        bounds = np.append(0, np.cumsum(counts))
        signature = np.zeros((batch.num_rows, 2), np.uint64)
        with np.errstate(over="ignore"):
            for side, values in enumerate((windows, mix(windows + np.uint64(1)))):
                running = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
                signature[:, side] = running[bounds[1:]] - running[bounds[:-1]]
        repeated = is_repeated(windows, sketch.value)
        shared = np.bincount(owner[repeated], minlength=batch.num_rows)
        candidate = (counts > 0) & (shared >= _least_shared(counts, percent))
        kept = repeated & candidate[owner]
        ends = np.append(0, np.cumsum(np.where(candidate, shared, 0))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends, mask=np.append(~candidate, False)), pa.array(windows[kept].view(np.int64)))
        signatures = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
            None, pa.py_buffer((16 * np.arange(batch.num_rows + 1)).astype(np.int32)), pa.py_buffer(signature.tobytes())])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pa.array(counts.astype(np.int64)), signatures, lists],
                                          ["doc_id", "copy", "n_shingles", "signature", "shingles"])

    schema = f"doc_id {id_type}, copy long, n_shingles long, signature binary, shingles array<long>"
    return stored(map_texts(with_copy(docs), schema, sign, ("doc_id", "text", "copy")), "shingle-sets")


def _can_link(left_a: F.Column, left_b: F.Column, n_a: F.Column, n_b: F.Column, percent: int) -> F.Column:
    """Whether sets of ``n`` shingles can be similar enough with only ``left`` of each that the other may hold."""
    return F.least(left_a, left_b) * (100 + percent) >= (n_a + n_b) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that pass the filters of all orders and share enough shingles."""
    one = sets.select(*[F.col(c).alias(f"{c}_a") for c in sets.columns]).withColumnRenamed("node_a", "a")
    two = sets.select(*[F.col(c).alias(f"{c}_b") for c in sets.columns]).withColumnRenamed("node_b", "b")
    both = pairs.join(one, "a").join(two, "b").where(_can_link(F.size("shingles_a"), F.size("shingles_b"), F.col("n_a"), F.col("n_b"), percent))
    for order in range(1, ORDERS):
        both = both.where(F.arrays_overlap(f"prefix{order}_a", f"prefix{order}_b"))
    same = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(same * 100 >= (F.col("n_a") + F.col("n_b") - same) * percent).select("a", "b")


def _distinct_postings(postings: DataFrame) -> DataFrame:
    """Postings without shingles of one set only, and with the first shingle of all those that the same sets hold.

    The common order makes the first one in one set the first in all of them: most shingles are left there.
    """
    postings = stored(postings, "shingle-prefixes")
    holders = (F.count(F.lit(1)).alias("holders"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"), F.min("node").alias("low"))
    lists = postings.groupBy("shingle").agg(*holders, F.max("left").alias("left")).where("holders > 1")
    return postings.join(lists.groupBy("holders", "sum", "low").agg(F.max_by("shingle", "left").alias("shingle")), "shingle", "left_semi")


def link_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of linked sets: ``node`` and ``component`` for every set with a link.

    ``sets`` holds distinct sets: node, n (its size) and shingles (all that another set may hold).
    """
    shingles = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    spread = stored(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1"), "shingle-counts")
    # Rare ones first under every order. Those of one set alone would come before them all, so they shorten the prefix.
    def ranked(order: int) -> F.Column:
        if not order:
            return F.col("ranks")
        return F.transform("ranks", lambda x: F.struct(F.floor(F.log2(x["df"])).alias("df"), F.xxhash64(x["shingle"], F.lit(order)).alias("by"),
                                                       x["shingle"].alias("shingle")))

    least = _least_shared(F.col("n"), percent)
    prefix = lambda i: F.transform(F.slice(F.sort_array(ranked(i)), 1, (F.size("ranks") - least + 1).cast("int")), lambda x: x["shingle"])
    ordered = (shingles.join(spread, "shingle").groupBy("node", "n").agg(F.collect_list(F.struct("df", "shingle")).alias("ranks"))
               .where(F.size("ranks") >= least)
               .select("node", "n", *[prefix(i).alias(f"prefix{i}") for i in range(ORDERS)],
                       F.transform("ranks", lambda x: x["shingle"]).alias("shingles")))
    ordered = stored(ordered, "ordered-sets")
    postings = stored(_distinct_postings(ordered.select(
        "node", "n", F.size("shingles").alias("size"), F.posexplode("prefix0").alias("before", "shingle"))
        .select("node", "n", "shingle", (F.col("size") - F.col("before")).alias("left"))), "shingle-postings")

    # Leaders: of the sets under one shingle, the one with the fewest rarer shingles, as it can link with the most others,
    # and the first in a few random orders.
    ranks = [F.struct(F.col("n") - F.col("left"), F.xxhash64("node")), *(F.xxhash64("node", F.lit(i)) for i in range(1, ORDERS))]
    leaders = postings.groupBy("shingle").agg(*[F.min_by("node", rank).alias(f"leader{i}") for i, rank in enumerate(ranks)])
    led = postings.join(stored(leaders, "shingle-leaders"), "shingle")
    pairs = led.select(F.col("node").alias("a"), F.explode(F.array(*[f"leader{i}" for i in range(ORDERS)])).alias("b"))
    links = stored(_verified(pairs.where("a <> b").distinct(), ordered.drop("prefix0"), percent), "leader-links")

    # All other pairs that share a shingle but no component yet. At its first common shingle, a similar pair has
    # enough shingles left on both sides. That rules out most pairs before any set is read: first between components, by
    # the best of their members, then between members.
    found = link_components(links)
    parts = stored(postings.join(found, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component"), "shingle-parts")
    met = parts.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("shingle")
    open_ = stored(parts.join(met, "shingle", "left_semi"), "open-shingles")
    present = stored(open_.groupBy("shingle", "part").agg(F.max("left").alias("left"), F.min("n").alias("n")), "parts-met")

    def meeting(one: DataFrame, two: DataFrame, keys: list[str]) -> DataFrame:
        able = _can_link(one["left_a"], two["left_b"], one["n_a"], two["n_b"], percent)
        return one.join(two, reduce(and_, [one[key] == two[key] for key in keys], able))

    one, two = (present.toDF("shingle", f"part_{x}", f"left_{x}", f"n_{x}") for x in "ab")
    across = meeting(one, two, ["shingle"]).where("part_a < part_b").select(one["shingle"], "part_a", "part_b")
    one, two = (open_.select("shingle", F.col("part").alias(f"part_{x}"), F.col("node").alias(x), F.col("n").alias(f"n_{x}"),
                             F.col("left").alias(f"left_{x}")) for x in "ab")
    pairs = meeting(across.join(one, ["shingle", "part_a"]), two, ["shingle", "part_b"])
    pairs = pairs.select("a", "b").distinct()
    more = stored(_verified(pairs, ordered.drop("prefix0"), percent), "further-links")
    return found if more.isEmpty() else link_components(links.unionByName(more))


def _components(docs: DataFrame, percent: int) -> DataFrame:
    signed = signed_sets(docs, percent)
    sets = stored(signed.where(F.col("shingles").isNotNull()).dropDuplicates(["signature"])
                  .select("signature", F.monotonically_increasing_id().alias("node"), F.col("n_shingles").alias("n"), "shingles"), "distinct-sets")
    linked = link_sets(sets.drop("signature"), percent)
    first = F.min(F.struct("doc_id", "copy")).alias("first")
    classes = stored(signed.where("n_shingles > 0").groupBy("signature").agg(first, F.count(F.lit(1)).alias("rows")), "equal-sets")
    members = stored(classes.join(sets.select("signature", "node").join(linked, "node"), "signature").select("signature", "first", "component"), "linked-sets")
    roots = stored(members.groupBy("component").agg(F.min("first").alias("root")), "component-roots")
    moved = members.join(roots, "component").select("signature", "root")
    groups = stored(classes.join(moved, "signature", "left").select("signature", "rows", F.coalesce("root", "first").alias("root")), "set-components")
    alone = signed.where("n_shingles = 0").select("doc_id", "copy", "n_shingles", F.struct("doc_id", "copy").alias("root"))
    return join_groups(signed.where("n_shingles > 0").drop("shingles"), groups, ["signature"], "rows").select(
        "doc_id", "copy", "n_shingles", "root").unionByName(alone)


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of documents linked by similar sets of five-word shingles.

    Two documents link when they share at least ``percent`` of all shingles in either. One row per
    input row: doc_id, n_shingles and component_id, the smallest doc_id reachable by links. NULL and
    wordless texts have no shingles and link with nothing. A NULL doc_id counts as the smallest.
    """
    return _components(docs, percent).select("doc_id", "n_shingles", F.col("root.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents with one of each component: the one with the smallest doc_id stays."""
    return keep_documents(docs, _components(docs, percent).where(F.struct("doc_id", "copy").eqNullSafe(F.col("root"))).select("doc_id", "copy"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near copies over the whole documents table."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
