"""Properties of the ordering, ranking, pairing and component operators against brute force."""

from __future__ import annotations

import itertools
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first, top_k_with_ties
from strata.operators.graph import connected_components
from strata.operators.sequence import assign_positions, count_before, next_in_group, running_total, surrogate_key
from strata.plans.reports import product_pairs


def _rows(n: int, seed: int = 3):
    rnd = random.Random(seed)
    rows = [(rnd.choice([None, 1, 2, 3, 4, 5]), rnd.randint(0, 50), rnd.choice(["a", "b", None])) for _ in range(n)]
    rows += [(3, 7, "hot")] * (n // 3)  # a group of identical rows holding a quarter of the table
    return rows


def test_surrogate_keys_are_gap_free_and_ordered(spark):
    df = spark.createDataFrame(_rows(600), "g int, v int, s string")
    for parts in (1, 3, 8):
        keyed = surrogate_key(df.repartition(parts), [F.col("g").asc_nulls_first(), F.col("v").asc()], "k", parts)
        rows = keyed.orderBy("k").collect()
        assert [r.k for r in rows] == list(range(1, len(rows) + 1))
        order = [((r.g is not None, r.g or 0), r.v) for r in rows]
        assert order == sorted(order)
        assert keyed.columns == ["k", "g", "v", "s"]


def test_running_total_matches_pandas(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(random.Random(5).choices(range(-5, 20), k=500))], "id int, v int")
    out = running_total(df, [F.col("v").desc(), F.col("id").asc()], "v", "cum", position="pos").toPandas()
    ref = df.toPandas().sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    ref["cum"] = ref["v"].cumsum()
    ref["pos"] = range(1, len(ref) + 1)
    merged = out.merge(ref, on="id", suffixes=("", "_ref"))
    assert (merged["cum"] == merged["cum_ref"]).all() and (merged["pos"] == merged["pos_ref"]).all()


def test_next_in_group_matches_lead(spark):
    df = spark.createDataFrame([(i, g, v) for i, (g, v, _) in enumerate(_rows(400, 9))], "id int, g int, v int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = {r.id: r.nxt for r in next_in_group(df, F.col("g"), order, "v", "nxt").collect()}
    want = {r.id: r.nxt for r in df.withColumn("nxt", F.lead("v").over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want


def test_count_before_is_rank_minus_one(spark):
    df = spark.createDataFrame([(i, v) for i, (_, v, _) in enumerate(_rows(300, 11))], "id int, v int")
    got = {r.id: r.c for r in count_before(df, "v", "c").collect()}
    want = {r.id: r.c - 1 for r in df.withColumn("c", F.rank().over(Window.orderBy("v"))).collect()}
    assert got == want
    got_desc = {r.id: r.c for r in count_before(df, "v", "c", descending=True).collect()}
    want_desc = {r.id: r.c - 1 for r in df.withColumn("c", F.rank().over(Window.orderBy(F.col("v").desc()))).collect()}
    assert got_desc == want_desc


def test_keep_first_and_top_k(spark):
    df = spark.createDataFrame(_rows(300, 13), "g int, v int, s string")
    first = {r.g: r.v for r in keep_first(df, ["g"], [F.col("v").desc()]).collect()}
    pdf = df.toPandas()
    assert first == {(None if pd.isna(g) else int(g)): int(v) for g, v in pdf.groupby("g", dropna=False)["v"].max().items()}
    top = top_k_with_ties(df, ["g"], [F.col("v").desc()], 2).collect()
    for r in top:
        assert r.rnk <= 2


def test_assign_positions_with_hot_group_spreads_tasks(spark):
    df = spark.createDataFrame([(1,)] * 2000 + [(2,)] * 10, "g int")
    positioned = assign_positions(df, [F.col("g").asc()], "p", 4)
    per_task = positioned.groupBy(F.spark_partition_id().alias("t")).count().collect()
    assert max(r["count"] for r in per_task) < 2000  # the group of copies is split across partitions
    assert sorted(r.p for r in positioned.collect()) == list(range(1, 2011))


def test_product_pairs_match_brute_force(spark):
    rnd = random.Random(21)
    memberships = {(f"O{o}", f"P{rnd.randint(0, 30)}") for o in range(60) for _ in range(rnd.randint(1, 6))}
    memberships |= {("HOT", f"P{p}") for p in range(200)}  # one order holding many products
    df = spark.createDataFrame(sorted(memberships), "order_number string, product string")
    got = {(r.product_a, r.product_b): r.together for r in product_pairs(df, chunk_size=16).collect()}
    want: dict = {}
    by_order: dict = {}
    for o, p in memberships:
        by_order.setdefault(o, set()).add(p)
    for products in by_order.values():
        for a, b in itertools.combinations(sorted(products), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_connected_components(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 11)], "node long")
    links = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (5, "b"), (7, "c"), (8, "c"), (9, None)],
                                  "node long, group string")
    got = {r.node: r.component for r in connected_components(nodes, links).collect()}
    assert got == {1: 1, 2: 1, 5: 1, 3: 3, 4: 4, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}


def test_silver_and_gold_do_not_depend_on_input_order(spark, odd_dir):
    from oracle import normalise
    from strata.plans import gold, silver
    from strata.sources.tables import Sources, read_source

    names = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")
    plain = Sources.from_folder(spark, odd_dir)
    shuffled = Sources.from_frames(**{n: read_source(spark, odd_dir, n).withColumn("_r", F.rand(99)).orderBy("_r")
                                      .drop("_r").repartition(5) for n in names})
    for sources in (plain, shuffled):
        s = gold.SilverFrames(sources)
        dim_c = gold.dim_customers(s.customers, s.demographics, s.locations)
        dim_p = gold.dim_products(s.catalogue, s.categories)
        result = [normalise(silver.silver_customers(sources.crm_cust_info).collect()),
                  normalise(silver.silver_products(sources.crm_prd_info).collect()),
                  normalise(dim_c.collect()), normalise(dim_p.collect()),
                  normalise(gold.fact_sales(s.sales, dim_p, dim_c).collect())]
        if sources is plain:
            expected = result
    assert result == expected


def test_top_customers_keeps_every_tie(spark):
    import datetime as dt

    from strata.plans.customers import top_customers

    # Made-up customers: 300 tie on the highest revenue, three follow with less.
    rows = [(i, f"SO{i}", 100, 1, dt.date(2024, 1, 1)) for i in range(300)]
    rows += [(1000 + i, f"SO{1000 + i}", 50 - i, 1, dt.date(2024, 1, 1)) for i in range(3)]
    sales = spark.createDataFrame(rows, "sls_cust_id long, sls_ord_num string, sls_sales int, sls_quantity int, "
                                        "sls_order_dt date")
    customers = spark.createDataFrame([(r[0], f"K{r[0]}", "A", "B") for r in rows],
                                      "cst_id long, cst_key string, cst_firstname string, cst_lastname string")
    locations = spark.createDataFrame([("K1", "DE")], "cid string, cntry string")
    got = top_customers(sales, customers, locations, k=100).collect()
    assert len(got) == 300 and {r.rnk for r in got} == {1}
    got = top_customers(sales, customers, locations, k=301).collect()
    assert sorted({r.rnk for r in got}) == [1, 301] and len(got) == 301


def test_top_values_with_ties_matches_rank(spark):
    from strata.operators.dedup import top_values_with_ties

    rows = _rows(500, 17)
    df = spark.createDataFrame(rows, "g int, v int, s string")
    got = sorted(repr((r.g, r.v, r.s, r.rnk)) for r in top_values_with_ties(df, ["g"], "v", 3).collect())
    ranked = df.withColumn("rnk", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    want = sorted(repr((r.g, r.v, r.s, r.rnk)) for r in ranked.filter(F.col("rnk") <= 3).collect())
    assert got == want
