"""The star that keeps history: which version counts on a day, and lookups that are too large to send to every task."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from strata.config import BRONZE_SCHEMAS
from strata.plans import historical_star, silver
from strata.sources.storage import Warehouse


def test_spans_name_the_preferred_version_of_each_day(spark):
    rows = [("A", 1, date(2020, 1, 1), None), ("A", 2, date(2020, 2, 1), date(2020, 2, 10)), ("A", 3, date(2020, 2, 5), date(2020, 2, 1)),
            ("B", 4, None, None), (None, 5, date(2020, 1, 1), None)]
    versions = spark.createDataFrame(rows, "number string, version int, start date, end date")
    spans = historical_star.days_in_force(versions, F.col("number"), "start", "end", [F.col("start").desc()])
    found = {(r["_key"], r["_from"]): (r["_to"], r["version"]) for r in spans.collect()}
    assert found == {
        ("A", date(2020, 1, 1)): (date(2020, 1, 31), 1), ("A", date(2020, 2, 1)): (date(2020, 2, 1), 2), ("A", date(2020, 2, 2)): (date(2020, 2, 4), 2),
        ("A", date(2020, 2, 5)): (date(2020, 2, 10), 2), ("A", date(2020, 2, 11)): (None, 1)}


def star_lines(spark, root: str):
    """The lines of a star of made-up rows: repeated and undated lines, a frequent customer, unknown and missing keys."""
    customers = spark.createDataFrame([(1, "K1", "Ada", name, "M", "F", day) for name, day in (("Old", date(2020, 1, 1)), ("New", date(2021, 1, 1)))],
                                      BRONZE_SCHEMAS["crm_cust_info"])
    products = spark.createDataFrame([(7, "AA-BB-P1", "Pump", 5, "R", datetime(2020, 1, 1), None), (8, "AA-BB-P1", "Pump", 6, "R", datetime(2021, 1, 1), None)],
                                     BRONZE_SCHEMAS["crm_prd_info"])
    sales = [(f"SO{i // 2}", "P1" if i % 5 else None, 1 if i % 3 else i or None, (20191231, 20200601, 20210601, None)[i % 4], 20210701, 20210801, 10, 2, 5)
             for i in range(60)]
    warehouse = Warehouse(spark, root)
    historical_star.publish_historical_star(warehouse, customers, silver.silver_products(products),
                                            silver.silver_sales(spark.createDataFrame(sales + sales[:9], BRONZE_SCHEMAS["crm_sales_details"])))
    return historical_star.sales_with_history(warehouse)


def test_large_lookups_find_the_same_versions(spark, scratch, monkeypatch):
    expected = sorted(map(str, star_lines(spark, f"{scratch}/small").collect()))
    assert len(expected) == 69 and any("Old" in r and "prd_id=7" in r for r in expected) and any("New" in r and "prd_id=8" in r for r in expected)
    monkeypatch.setattr(historical_star, "MANY_KEYS", 0)
    monkeypatch.setattr(historical_star, "SENT_PRODUCTS", 0)
    assert sorted(map(str, star_lines(spark, f"{scratch}/large").collect())) == expected


def test_lines_are_shuffled_once_to_read_the_star(spark, scratch, monkeypatch):
    monkeypatch.setattr(historical_star, "MANY_KEYS", 0)
    plan = star_lines(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the lines and the customer versions
