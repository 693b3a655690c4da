"""Loads that follow each other: late records, several deliveries, appended parts, stars that fail midway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.graph import connected_components, link_components
from strata.plans import delivery, gold, quality, refresh, silver
from strata.sources.storage import Warehouse
from strata.streaming import jobs


def test_streams_read_tables_of_several_files(spark, tiny_dir, scratch):
    for table in ("crm_sales_details", "crm_cust_info"):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (jobs.stream_daily_sales_totals_job, jobs.stream_customer_latest_job):
        one, several = (job(spark, folder).count() for folder in (tiny_dir, scratch))
        assert one == several > 0


def test_a_failed_fact_leaves_the_old_star_whole(spark, tiny_dir, scratch, monkeypatch):
    frames = gold.SilverFrames.from_folder(spark, tiny_dir)
    refresh.publish_gold(spark, frames, Warehouse(spark, scratch))
    before = {t: Warehouse(spark, scratch).read("gold", t).count() for t in ("dim_customers", "dim_products", "fact_sales")}
    frames._cache["crm_cust_info"] = frames.customers.where("cst_id % 2 = 0")
    monkeypatch.setattr(gold, "fact_sales", lambda *a, **b: 1 / 0)
    with pytest.raises(refresh.RefreshError):
        refresh.publish_gold(spark, frames, Warehouse(spark, scratch))
    assert {t: Warehouse(spark, scratch).read("gold", t).count() for t in before} == before


def test_late_records_of_a_loaded_year_arrive(spark, tiny_dir, scratch):
    raw = spark.read.parquet(f"{tiny_dir}/crm_cust_info.parquet")
    warehouse = Warehouse(spark, scratch)
    delivery.incremental_customer_load(warehouse, raw.where("cst_id % 3 > 0"))
    loaded = delivery.incremental_customer_load(warehouse, raw)
    assert loaded.exceptAll(silver.silver_customers(raw)).count() == 0 and loaded.count() == silver.silver_customers(raw).count()


def test_quarantine_keeps_earlier_rejects_and_reads_every_part(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    line = lambda n: spark.createDataFrame([("a.csv", n, "bad")], "file string, line_no long, line string")
    for n in (1, 2, 2):
        delivery.quarantine(warehouse, line(n))
    assert sorted(r["line_no"] for r in Warehouse(spark, scratch).read("bronze", "rejected_lines").collect()) == [1, 2]


def test_a_sales_delivery_writes_only_its_own_rows(spark, tiny_dir, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.replace("silver", "crm_sales_details", silver.silver_sales(spark.read.parquet(f"{tiny_dir}/crm_sales_details.parquet")))
    base = warehouse.read("silver", "crm_sales_details").count()
    # Made-up delivery lines, one per file.
    line = lambda n: spark.createDataFrame([(f"source_crm/sales_details_00{n}.csv", 2, f"SO{n},P,8,20240101,20240101,20240101,1,1,1")],
                                           "file string, line_no long, line string")
    for n in (1, 2, 2):
        delivery.apply_sales_delivery(warehouse, line(n))
    added = [spark.read.parquet(path).count() for path in warehouse._current_parts("silver", "crm_sales_details")]
    assert added == [base, 1, 1, 0]
    table = Warehouse(spark, scratch).read("silver", "crm_sales_details")
    assert table.count() == base + 2 and table.where("source_file IS NOT NULL").count() == 2


def test_long_chains_form_one_component(spark):
    links = spark.range(300).select("id", (F.col("id") + 1).alias("other"))
    assert link_components(links).select("component").distinct().collect()[0][0] == 0
    members = spark.range(300).select("id", F.explode(F.array("id", F.col("id") + 1)).alias("group")).toDF("node", "group")
    assert {r["component"] for r in connected_components(spark.range(300).toDF("node"), members).collect()} == {0}


def test_distinct_timestamps_count_exactly(spark):
    start = dt.datetime(2025, 1, 1)
    frame = spark.createDataFrame([(start,), (start.replace(microsecond=100_000),)], "t timestamp_ntz")
    row = quality.profile_table("x", frame).first()
    assert (row["distinct_values"], row["min_value"]) == (2, "2025-01-01 00:00:00")
