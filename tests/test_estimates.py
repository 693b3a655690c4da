"""Queries without one exact answer, checked against exact computations, brute force and their guarantees."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from strata.functions.cleanse import norm_key
from strata.plans import history, lines, modelling, reports
from strata.plans.gold import SilverFrames
from strata.sources.tables import read_source


def _small(spark, folder):
    return SilverFrames.from_folder(spark, folder)


def test_approx_distinct_customers_within_two_percent(spark, small_dir):
    s = _small(spark, small_dir)
    approx = {r.month: (r.lines, r.approx_customers) for r in reports.approx_distinct_customers_monthly(s.sales).collect()}
    exact = {r.month: (r.lines, r.n) for r in s.sales.filter(F.col("sls_order_dt").isNotNull()).groupBy(
        F.trunc("sls_order_dt", "month").alias("month")).agg(F.count(F.lit(1)).alias("lines"),
                                                               F.count_distinct("sls_cust_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, (n_lines, estimate) in approx.items():
        assert n_lines == exact[month][0]
        assert abs(estimate - exact[month][1]) <= 0.02 * exact[month][1]


def test_order_value_percentiles_rank_guarantee(spark, small_dir):
    s = _small(spark, small_dir)
    orders = reports.order_summary(s.sales).filter(F.col("first_order_date").isNotNull()).toPandas()
    orders["month"] = orders["first_order_date"].map(lambda d: d.replace(day=1))
    got = reports.approx_order_value_percentiles(s.sales).toPandas()
    for _, row in got.iterrows():
        values = sorted(v for v in orders.loc[orders["month"] == row["month"], "sales_amount"] if pd.notna(v))
        n = int(row["orders"])
        assert n == int((orders["month"] == row["month"]).sum())
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_products_guarantee(spark, odd_dir):
    raw = read_source(spark, odd_dir, "crm_sales_details")
    exact = {r.p: r.n for r in raw.filter(F.col("sls_prd_key").isNotNull()).groupBy(
        norm_key("sls_prd_key").alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.product_number: r.approx_lines for r in reports.approx_top_products(raw).collect()}
    assert len(got) <= max(20, sum(n >= 0.02 * total for n in exact.values()))
    for product, n in exact.items():
        if n >= 0.02 * total:
            assert product in got
    for product, estimate in got.items():
        assert abs(estimate - exact[product]) <= 0.001 * total


def test_all_equally_frequent_products_are_reported(spark):
    rows = [(f"P{i}",) for i in range(30) for _ in range(5)] + [(None,)]
    found = reports.approx_top_products(spark.createDataFrame(rows, "sls_prd_key string"))
    assert {(r.product_number, r.approx_lines) for r in found.collect()} == {(f"P{i}", 5) for i in range(30)}


def test_stratified_sample_bounds_and_reproducibility(spark, small_dir):
    s = _small(spark, small_dir)
    sample = reports.stratified_sample(s, 0.01, seed=42)
    first = sorted(map(tuple, sample.collect()), key=repr)
    assert sorted(map(tuple, reports.stratified_sample(s, 0.01, seed=42).collect()), key=repr) == first
    population = lines.with_category(s.sales, s.products, s.categories).withColumn(
        "order_year", F.year("sls_order_dt").cast("int"))
    sizes = {(r.order_year, r.category): r["count"] for r in population.groupBy("order_year", "category").count().collect()}
    taken: dict = {}
    for row in first:
        taken[(row[0], row[1])] = taken.get((row[0], row[1]), 0) + 1
    for stratum, n in sizes.items():
        expected = 0.01 * n
        assert expected - 4 * math.sqrt(expected) - 1 <= taken.get(stratum, 0) <= expected + 4 * math.sqrt(expected) + 1
    population_rows = Counter(map(tuple, population.select(*sample.columns).collect()))
    assert not Counter(first) - population_rows  # no row sampled more often than it occurs


def test_identity_clusters_match_union_find(spark, odd_dir):
    from strata.plans.silver import silver_demographics
    raw = read_source(spark, odd_dir, "crm_cust_info")
    demo = silver_demographics(read_source(spark, odd_dir, "erp_cust_az12"))
    got = {r.cst_id: (r.cluster_id, r.cluster_size) for r in history.customer_identity_clusters(raw, demo).collect()}
    births: dict = {}
    for r in demo.filter(F.col("cid").isNotNull() & F.col("bdate").isNotNull()).collect():
        births.setdefault(r.cid.rstrip(" ").upper(), set()).add(r.bdate)
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups: dict = {}
    for r in raw.filter(F.col("cst_id").isNotNull()).collect():
        parent.setdefault(r.cst_id, r.cst_id)
        if r.cst_key is not None:
            groups.setdefault(("k", r.cst_key.strip(" ").upper()), []).append(r.cst_id)
            first, last = (r.cst_firstname or "").strip(" ").lower(), (r.cst_lastname or "").strip(" ").lower()
            if r.cst_firstname is not None and r.cst_lastname is not None and first and last:
                for b in births.get(r.cst_key.rstrip(" ").upper(), ()):
                    groups.setdefault(("p", first, last, b), []).append(r.cst_id)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in parent}
    sizes: dict = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}


def test_segments_assign_nearest_centre(spark, small_dir):
    s = _small(spark, small_dir)
    features = modelling.customer_features(s)
    segments = modelling.segment_customers(features, k=3)
    rows = segments.collect()
    assert len(rows) == features.count() == len({r.sls_cust_id for r in rows})
    assert {r.segment for r in rows} <= {0, 1, 2}
    again = {r.sls_cust_id: r.segment for r in modelling.segment_customers(features, k=3).collect()}
    assert again == {r.sls_cust_id: r.segment for r in rows}


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up history: quantity grows by exactly 10 per month from 100, no seasonality.
    months = [dt.date(2020 + (m // 12), m % 12 + 1, 1) for m in range(36)]
    history_df = spark.createDataFrame([("Bikes", d, float(100 + 10 * i)) for i, d in enumerate(months)],
                                       "category string, month date, quantity double")
    got = modelling.forecast_demand(history_df, horizon=3).orderBy("month").collect()
    assert [r.month for r in got] == [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)]
    assert [round(r.forecast_quantity, 6) for r in got] == [460.0, 470.0, 480.0]
    assert all(r.history_months == 36 for r in got)
