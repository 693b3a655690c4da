"""Reports over order lines keep each task's memory bounded: no hash table over a whole input split, no sorted hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import totals
from strata.plans import customers, gold, history, reports


def test_totals_and_distinct_values_of_a_group_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(totals, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([("a", "x", 1, 5), ("a", "x", 2, None), ("a", None, 2, 7), ("b", None, None, None)], "g string, v string, w int, n int")
    found = totals.group_totals(rows.unionByName(rows), 80, by={"g": F.col("g")}, distinct={"vs": F.col("v"), "ws": F.col("w")},
                                sums={"rows": F.lit(1), "n": F.col("n")}, least={"lo": F.col("n")}, greatest={"hi": F.col("n")})
    assert {tuple(r) for r in found.select("g", "vs", "ws", "rows", "n", "lo", "hi").collect()} == {("a", 1, 2, 6, 24, 5, 7), ("b", 0, 0, 2, None, None, None)}


@pytest.mark.parametrize("report", [
    lambda s: reports.order_summary(s.sales),
    reports.sales_by_month_category_country,
    reports.sales_by_country_year,
    reports.stratified_sample,
    lambda s: customers.order_summary_by_customer(s.sales),
], ids=["orders", "months", "countries", "sample", "customers"])
def test_lines_are_dealt_out_before_they_are_grouped(spark, tiny_dir, report):
    plan = report(gold.SilverFrames.from_folder(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
    dealt = plan.index("REPARTITION_BY_NUM")
    assert "Expand" not in plan
    assert not any("HashAggregate" in line and "sls_ord_num" in line for line in plan[dealt:].splitlines())


def test_lines_are_not_sorted_to_find_their_median_price(spark, tiny_dir):
    plan = reports.price_outliers(gold.SilverFrames.from_folder(spark, tiny_dir).sales)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_product_versions_are_found_without_sorting_the_lines(spark, tiny_dir):
    s = gold.SilverFrames.from_folder(spark, tiny_dir)
    products = s.catalogue.withColumn("prd_end_dt", F.lit(None).cast("date"))
    plan = history.attach_product_version(s.sales, products, 1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan and "REPARTITION_BY_NUM" in plan


def test_product_pairs_are_counted_in_tasks_of_bounded_size(spark):
    bought = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o2", "a"), ("o2", "b")], "order_number string, product string")
    pairs = reports.product_pairs(bought)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 2)]
