"""Streams over files arriving in several parts, stopped and restarted, equal the batch results."""

from __future__ import annotations

import os
import random
import shutil

from pyspark.sql import functions as F

from oracle import normalise
from strata.config import BRONZE_SCHEMAS
from strata.plans import delivery, silver
from strata.sources.storage import Warehouse
from strata.sources.tables import read_source
from strata.streaming import jobs as streams
from strata.streaming.sources import table_stream


def _split_into_files(spark, source_dir, table, scratch, parts=6, seed=1):
    """Write the table as several parquet files, rows shuffled, into a staging folder."""
    staging = os.path.join(scratch, "staging")
    (read_source(spark, source_dir, table).withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
     .repartition(parts).write.parquet(staging))
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    random.Random(seed).shuffle(files)
    return staging, files


def _deliver(staging, files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(staging, f), os.path.join(landing, f))


def _two_arrivals(spark, tiny_dir, scratch, table, consume):
    """Run ``consume`` on the first half of the files, then again (same checkpoint) after the rest arrive."""
    staging, files = _split_into_files(spark, tiny_dir, table, scratch)
    landing = os.path.join(scratch, "landing")
    _deliver(staging, files[:3], landing)
    consume(table_stream(spark, landing, table, "*.parquet", max_files_per_trigger=1))
    _deliver(staging, files[3:], landing)
    return consume(table_stream(spark, landing, table, "*.parquet", max_files_per_trigger=2))


def test_daily_totals_restart(spark, tiny_dir, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    ck = os.path.join(scratch, "ck")
    got = _two_arrivals(spark, tiny_dir, scratch, "crm_sales_details",
                        lambda s: streams.maintain_daily_sales_totals(s, warehouse, ck))
    want = streams.daily_sales_totals(read_source(spark, tiny_dir, "crm_sales_details"))
    assert normalise(got.collect()) == normalise(want.collect())


def test_order_totals_restart(spark, tiny_dir, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    ck = os.path.join(scratch, "ck")
    got = _two_arrivals(spark, tiny_dir, scratch, "crm_sales_details",
                        lambda s: streams.maintain_order_totals(s, warehouse, ck))
    want = streams.order_totals(read_source(spark, tiny_dir, "crm_sales_details"))
    assert normalise(got.collect()) == normalise(want.collect())
    compacted = spark.read.parquet(streams.compact_order_totals(warehouse))
    assert normalise(compacted.collect()) == normalise(want.collect())


def test_dedup_restart_emits_each_line_once(spark, tiny_dir, scratch):
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    got = _two_arrivals(spark, tiny_dir, scratch, "crm_sales_details",
                        lambda s: streams.deduplicate_sales(s, sink, ck))
    want = read_source(spark, tiny_dir, "crm_sales_details").distinct()
    assert normalise(got.collect()) == normalise(want.collect())


def test_dedup_keeps_no_line_in_streaming_state(spark, scratch):
    schema = BRONZE_SCHEMAS["crm_sales_details"]
    source, sink, ck = (os.path.join(scratch, name) for name in ("in", "sink", "ck"))
    line, blank = ("SO1", "P", 1, 20240101, None, None, 5, 1, 5), (None,) * 9
    for arrived in ([line, line, blank], [blank, line, ("SO2", *line[1:])], [blank]):
        spark.createDataFrame(arrived, schema).write.mode("append").parquet(source)
        got = streams.deduplicate_sales(spark.readStream.schema(schema).parquet(source), sink, ck)
    assert sorted(str(r[0]) for r in got.collect()) == ["None", "SO1", "SO2"]
    assert not os.path.exists(os.path.join(ck, "state"))


def test_customer_latest_any_arrival_order(spark, odd_dir, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    ck = os.path.join(scratch, "ck")
    got = _two_arrivals(spark, odd_dir, scratch, "crm_cust_info",
                        lambda s: streams.maintain_customer_latest(s, warehouse, ck))
    want = silver.silver_customers(read_source(spark, odd_dir, "crm_cust_info"))
    assert normalise(got.collect()) == normalise(want.collect())


def test_delivery_ingest_restart(spark, tiny_dir, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    ck = os.path.join(scratch, "ck")
    got = _two_arrivals(spark, tiny_dir, scratch, "extract_lines",
                        lambda s: streams.ingest_delivery(s, warehouse, ck))
    judged = delivery.extract.judge_lines(read_source(spark, tiny_dir, "extract_lines"))
    want = judged.groupBy("source").agg(F.count(F.when(F.col("reason").isNull(), 1)).cast("long"),
                                        F.count("reason").cast("long"))
    assert normalise(got.collect()) == normalise(want.collect())


def test_weekly_windows_close_and_drop_late_lines(spark, scratch):
    # Made-up order lines: two weeks on time, then a line far beyond the lateness allowance.
    schema = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, " \
             "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    landing = os.path.join(scratch, "landing")
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    early = [("SO1", "P", 1, 20240101, 0, 0, 10, 1, 10), ("SO2", "P", 1, 20240109, 0, 0, 20, 1, 20)]
    spark.createDataFrame(early, schema).coalesce(1).write.mode("append").parquet(landing)
    streams.close_weekly_windows(table_stream(spark, landing, "crm_sales_details", "*.parquet"), sink, ck, "1 day")
    later = [("SO3", "P", 1, 20240301, 0, 0, 30, 1, 30)]
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(landing)
    streams.close_weekly_windows(table_stream(spark, landing, "crm_sales_details", "*.parquet"), sink, ck, "1 day")
    too_late = [("SO4", "P", 1, 20240102, 0, 0, 40, 1, 40)]
    spark.createDataFrame(too_late, schema).coalesce(1).write.mode("append").parquet(landing)
    weeks = streams.close_weekly_windows(table_stream(spark, landing, "crm_sales_details", "*.parquet"), sink, ck,
                                         "1 day").orderBy("week_start").collect()
    assert [(str(r.week_start), r.lines, r.sales_amount) for r in weeks] == [("2024-01-01", 1, 10), ("2024-01-08", 1, 20)]


def test_incremental_load_restarts_and_equals_full_refresh(spark, odd_dir, scratch):
    raw = read_source(spark, odd_dir, "crm_cust_info")
    warehouse = Warehouse(spark, scratch)
    delivery.incremental_customer_load(warehouse, raw, stop_after=2)
    assert len(warehouse.committed_versions("silver", delivery.CUSTOMER_STATE_TABLE)) == 2
    done = delivery.incremental_customer_load(warehouse, raw)
    want = normalise(silver.silver_customers(raw).collect())
    assert normalise(done.collect()) == want
    again = delivery.incremental_customer_load(warehouse, raw)
    assert normalise(again.collect()) == want


def test_reapplying_deliveries_changes_nothing(spark, tiny_dir, scratch):
    warehouse = Warehouse(spark, scratch)
    lines = read_source(spark, tiny_dir, "extract_lines")
    warehouse.replace("silver", "crm_cust_info", silver.silver_customers(read_source(spark, tiny_dir, "crm_cust_info")))
    warehouse.replace("silver", "crm_sales_details",
                      silver.silver_sales(read_source(spark, tiny_dir, "crm_sales_details")))
    once_c = normalise(delivery.apply_customer_delivery(warehouse, lines).collect())
    once_s = normalise(delivery.apply_sales_delivery(warehouse, lines).collect())
    assert normalise(delivery.apply_customer_delivery(warehouse, lines).collect()) == once_c
    assert normalise(delivery.apply_sales_delivery(warehouse, lines).collect()) == once_s


def test_streams_with_their_own_checkpoints_share_a_warehouse(spark, tiny_dir, scratch):
    """Two streams each bring half of the lines, and each starts with batch 0."""
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    consumers = {
        "extract_lines": [lambda s, ck: streams.ingest_delivery(s, warehouse, ck + "i")],
        "crm_sales_details": [lambda s, ck: streams.maintain_order_totals(s, warehouse, ck + "o"),
                              lambda s, ck: streams.maintain_daily_sales_totals(s, warehouse, ck + "d")],
    }
    found = {}
    for table, jobs in consumers.items():
        staging, files = _split_into_files(spark, tiny_dir, table, os.path.join(scratch, table), parts=4)
        for half, own in enumerate((files[:2], files[2:])):
            landing = os.path.join(scratch, table, f"landing{half}")
            _deliver(staging, own, landing)
            for i, job in enumerate(jobs):
                found[table, i] = job(table_stream(spark, landing, table, "*.parquet"), os.path.join(scratch, f"ck-{table}-{half}"))
    sales, lines = (read_source(spark, tiny_dir, table) for table in ("crm_sales_details", "extract_lines"))
    counted = found["extract_lines", 0].agg(F.sum("accepted") + F.sum("rejected")).first()[0]
    assert counted == streams.extract.judge_lines(lines).count()
    assert normalise(found["crm_sales_details", 0].collect()) == normalise(streams.order_totals(sales).collect())
    assert normalise(found["crm_sales_details", 1].collect()) == normalise(streams.daily_sales_totals(sales).collect())
