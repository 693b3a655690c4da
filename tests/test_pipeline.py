"""End-to-end refreshes: reruns, failures, the ten-reject limit, exports and validation."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import normalise
from strata.config import BRONZE, GOLD, SILVER, RunConfig
from strata.plans import bronze, gold, refresh, silver
from strata.plans.refresh import RefreshError
from strata.sources.storage import Warehouse
from strata.sources.tables import Sources

TABLES = [(SILVER, t) for t in silver.SILVER_STEPS] + [(GOLD, t) for t in ("dim_customers", "dim_products", "fact_sales")]


def _snapshot(warehouse: Warehouse):
    return {key: normalise(tuple(r) for r in warehouse.read(*key).collect()) for key in TABLES}


def test_refresh_rerun_gives_identical_tables(spark, tiny_dir, scratch):
    summary = refresh.warehouse_refresh(spark, tiny_dir, scratch).collect()
    assert {(r.layer, r.table_name) for r in summary} == set(TABLES)
    warehouse = Warehouse(spark, scratch)
    first = _snapshot(warehouse)
    refresh.warehouse_refresh(spark, tiny_dir, scratch)
    assert _snapshot(warehouse) == first
    audit = warehouse.audit_log().collect()
    assert len(audit) == 2 * len(TABLES) and all(r.status == "OK" for r in audit)


def test_failed_step_keeps_previous_table(spark, tiny_dir, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    sources = Sources.from_folder(spark, tiny_dir)
    refresh.load_silver(spark, sources, warehouse)
    before = warehouse.read(SILVER, "crm_sales_details").count()

    def broken(raw, as_of):
        return raw.select(F.raise_error(F.lit("simulated failure")).alias("sls_ord_num"))

    monkeypatch.setitem(silver.SILVER_STEPS, "crm_sales_details", broken)
    with pytest.raises(RefreshError):
        refresh.load_silver(spark, sources, warehouse)
    assert warehouse.read(SILVER, "crm_sales_details").count() == before
    failed = [r for r in warehouse.audit_log().collect() if r.status == "FAILED"]
    assert [r.table_name for r in failed] == ["crm_sales_details"] and "simulated failure" in failed[0].error


def test_bronze_source_over_reject_limit_fails_and_keeps_old_table(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    header = ("source_erp/LOC_A101_000.CSV", 1, "CID,CNTRY\r")
    good = [("source_erp/LOC_A101_000.CSV", i + 2, f"CS-{i:05d},DE\r") for i in range(5)]
    first = spark.createDataFrame([header] + good, "file string, line_no long, line string")
    bronze.load_bronze(spark, first, warehouse)
    assert warehouse.read(BRONZE, "erp_loc_a101").count() == 5
    # Made-up delivery lines: eleven with a third field, which the location schema does not have.
    bad = [("source_erp/LOC_A101_001.CSV", i + 2, f"CS-{i:05d},DE,extra") for i in range(11)]
    second = spark.createDataFrame([header, ("source_erp/LOC_A101_001.CSV", 1, "CID,CNTRY")] + bad + good,
                                   "file string, line_no long, line string")
    with pytest.raises(bronze.BronzeLoadError):
        bronze.load_bronze(spark, second, warehouse)
    assert warehouse.read(BRONZE, "erp_loc_a101").count() == 5
    statuses = [r.status for r in warehouse.audit_log().filter(F.col("table_name") == "erp_loc_a101").collect()]
    assert sorted(statuses) == ["FAILED", "LOADED"]
    assert warehouse.read(BRONZE, bronze.QUARANTINE_TABLE).count() == 11


def test_ten_rejects_still_load(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    # Made-up lines: ten with text in the integer id column, five good ones.
    bad = [("source_crm/cust_info_000.csv", i + 2, f"N/A,CS{i:011d},Ann,Lee,M,F,2024-01-01") for i in range(10)]
    good = [("source_crm/cust_info_000.csv", i + 20, f"{i},CS{i:011d}, Ann ,Lee,M,F,2024-01-0{i + 1}") for i in range(5)]
    lines = spark.createDataFrame([("source_crm/cust_info_000.csv", 1, "cst_id,cst_key")] + bad + good,
                                  "file string, line_no long, line string")
    summary = bronze.load_bronze(spark, lines, warehouse).collect()
    assert [(r.source, r.rows_read, r.rows_loaded, r.rows_rejected, r.status) for r in summary] == [
        ("cust_info", 15, 5, 10, "LOADED")]
    loaded = warehouse.read(BRONZE, "crm_cust_info").collect()
    assert {r.cst_firstname for r in loaded} == {" Ann "}


def test_source_with_only_a_header_empties_its_table(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    header, line = ("source_erp/LOC_A101_000.CSV", 1, "CID,CNTRY"), ("source_erp/LOC_A101_000.CSV", 2, "CS-00001,DE")
    schema = "file string, line_no long, line string"
    bronze.load_bronze(spark, spark.createDataFrame([header, line], schema), warehouse)
    summary = bronze.load_bronze(spark, spark.createDataFrame([header, ("notes.csv", 1, "unknown")], schema), warehouse).collect()
    assert [tuple(r) for r in summary] == [("LOC_A101", 0, 0, 0, "LOADED")]
    assert warehouse.read(BRONZE, "erp_loc_a101").count() == 0
    assert [r.rows_written for r in warehouse.audit_log().orderBy("started_at").collect()] == [1, 0]


def test_export_replaces_whole_and_sums_match(spark, tiny_dir, scratch):
    warehouse = Warehouse(spark, scratch)
    fact = gold.fact_sales_job(spark, tiny_dir)
    first = refresh.export_fact_by_year(fact, warehouse)
    first_path = warehouse.current_path(GOLD, "fact_sales_by_year")
    second = refresh.export_fact_by_year(fact, warehouse)
    assert warehouse.current_path(GOLD, "fact_sales_by_year") != first_path
    assert normalise(first.collect()) == normalise(second.collect())
    assert sum(r.rows for r in second.collect()) == fact.count()


def test_validation_detects_gaps_and_orphans(spark, tiny_dir):
    s = gold.SilverFrames.from_folder(spark, tiny_dir)
    dim_cust = gold.dim_customers(s.customers, s.demographics, s.locations)
    dim_prod = gold.dim_products(s.products, s.categories)
    fact = gold.fact_sales(s.sales, dim_prod, dim_cust)
    ok = {r.check_name: r for r in refresh.validate_gold(s.sales, dim_cust, dim_prod, fact).collect()}
    assert all(r.passed for r in ok.values())
    gapped = dim_cust.filter(F.col("customer_key") != 5)
    bad = {r.check_name: r for r in refresh.validate_gold(s.sales, gapped, dim_prod, fact).collect()}
    assert bad["customer_keys_gapless"].offending >= 1 and not bad["customer_keys_gapless"].passed


def _write_delivery(tiny_dir: str, folder: str) -> list[tuple]:
    """Write the delivery's lines as CSV files and return them."""
    rows = duckdb.sql(f"SELECT file, line_no, line FROM '{tiny_dir}/extract_lines.parquet' ORDER BY file, line_no").fetchall()
    by_file: dict = {}
    for file, _, line in rows:
        by_file.setdefault(file, []).append(line)
    for file, texts in by_file.items():
        path = os.path.join(folder, file)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as handle:
            handle.write("\n".join(texts) + "\n")
    return rows


@pytest.mark.parametrize("split_bytes", ["128m", "700b"])
def test_delivery_files_read_back_as_lines(spark, tiny_dir, scratch, split_bytes):
    rows = _write_delivery(tiny_dir, scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = normalise(tuple(r) for r in bronze.extract.read_delivery_folder(spark, scratch).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == normalise(rows)


def test_from_delivery_files_to_the_fact(spark, tiny_dir, scratch):
    _write_delivery(tiny_dir, os.path.join(scratch, "delivery"))
    root = os.path.join(scratch, "warehouse")
    bronze.load_delivery_folder(spark, os.path.join(scratch, "delivery"), root, RunConfig(max_rejects=1000))
    refresh.warehouse_refresh(spark, None, root, catalog=False)
    warehouse = Warehouse(spark, root)
    fact = warehouse.read(GOLD, "fact_sales")
    assert fact.count() == warehouse.read(BRONZE, "crm_sales_details").count() > 0
    assert fact.where("customer_key IS NOT NULL").count() > 0


def test_broken_star_fails_after_its_checks_are_recorded(spark, tiny_dir, scratch):
    refresh.warehouse_refresh(spark, tiny_dir, scratch, catalog=False)
    warehouse = Warehouse(spark, scratch)
    warehouse.replace(GOLD, "dim_customers", warehouse.read(GOLD, "dim_customers").where("customer_key <> 5"))
    with pytest.raises(refresh.ValidationError, match="customer_keys_gapless"):
        refresh.validate_and_record(warehouse)
    assert spark.read.parquet(f"{scratch}/_validation").where("NOT passed").count() >= 1


def test_as_written_preset_reproduces_original_gold(spark, tiny_dir, scratch):
    from strata.config import AS_WRITTEN

    raw = spark.createDataFrame([(1, "EC-01-PR-7", "n", 5, "M", None, None)],
                                "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                                "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    row = silver.silver_products(raw, preset=AS_WRITTEN).first()
    assert (row.prd_key, row.cat_id) == ("EC_01", "PR-7")
    refresh.warehouse_refresh(spark, tiny_dir, scratch, preset=AS_WRITTEN)
    warehouse = Warehouse(spark, scratch)
    customers = warehouse.read(GOLD, "dim_customers")
    assert customers.columns[0] == "key number" and "NEW_GEN" in customers.columns
    products = warehouse.read(GOLD, "dim_products")
    assert products.filter(F.col("category").isNotNull()).count() == 0
    fact = warehouse.read(GOLD, "fact_sales")
    assert fact.columns == ["order_number", "product_key", "order_date", "shipping_date", "due_date", "sales_amount",
                            "quantity", "price"]
    assert fact.filter(F.col("product_key").isNotNull()).count() == 0
    assert fact.count() == warehouse.read(SILVER, "crm_sales_details").count()


def test_as_written_fact_repeats_lines_per_version(spark):
    from strata.config import AS_WRITTEN

    sales = spark.createDataFrame([("SO1", "pr-7 ", 1, None, None, None, 10, 1, 10)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, "
                                  "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    dim_prod = spark.createDataFrame([(1, "PR-7"), (2, "PR-7"), (3, "PR-8")], "product_key long, product_number string")
    rows = gold.fact_sales(sales, dim_prod, None, AS_WRITTEN).collect()
    assert sorted(r.product_key for r in rows) == [1, 2]


def test_missing_source_is_audited_and_others_load(spark, tiny_dir, scratch):
    import shutil

    partial = os.path.join(scratch, "raw")
    os.makedirs(partial)
    for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101"):
        shutil.copy(os.path.join(tiny_dir, f"{name}.parquet"), os.path.join(partial, f"{name}.parquet"))
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(RefreshError):
        refresh.load_silver(spark, Sources.from_folder(spark, partial), warehouse)
    audit = {r.table_name: r.status for r in warehouse.audit_log().collect()}
    assert audit.pop("erp_px_cat_g1v2") == "FAILED"
    assert set(audit.values()) == {"OK"} and len(audit) == 5
    assert warehouse.read(SILVER, "crm_sales_details").count() > 0


def test_field_checks_are_whole_field(spark):
    from strata.sources import extract

    # Made-up delivery lines: a carriage return inside a field, padding, a sign, an impossible date.
    lines = spark.createDataFrame([
        ("source_erp/CUST_AZ12_000.CSV", 1, "CID,BDATE,GEN"),
        ("source_erp/CUST_AZ12_000.CSV", 2, "CU1,2024-01-01\r,F"),
        ("source_erp/CUST_AZ12_000.CSV", 3, "CU2,2024-02-30,F"),
        ("source_erp/CUST_AZ12_000.CSV", 4, "CU3,,F\r"),
        ("source_crm/sales_details_000.csv", 2, "SO1,P, 8 ,20240101,20240101,20240101,1,1,1"),
        ("source_crm/sales_details_000.csv", 3, "SO2,P,+8,20240101,20240101,20240101,1,1,1"),
        ("source_crm/sales_details_000.csv", 4, "SO3,P,-8,20240101,20240101,20240101,1,1,2147483648"),
        ("source_crm/sales_details_000.csv", 5, "SO4,P,-8,20240101,20240101,20240101,1,1,2147483647"),
    ], "file string, line_no long, line string")
    got = {(r.file[-8:], r.line_no): r.reason for r in extract.judge_lines(lines).collect()}
    assert got == {("_000.CSV", 2): "type", ("_000.CSV", 3): "type", ("_000.CSV", 4): None,
                   ("_000.csv", 2): "type", ("_000.csv", 3): "type", ("_000.csv", 4): "type",
                   ("_000.csv", 5): None}


def test_catalog_tables_follow_the_current_version(spark, tiny_dir, scratch):
    refresh.warehouse_refresh(spark, tiny_dir, scratch)
    warehouse = Warehouse(spark, scratch)
    assert spark.table("gold.fact_sales").count() == warehouse.read(GOLD, "fact_sales").count()
    first = warehouse.current_path(SILVER, "crm_sales_details")
    refresh.warehouse_refresh(spark, tiny_dir, scratch)
    second = Warehouse(spark, scratch).current_path(SILVER, "crm_sales_details")
    assert second != first
    location = [r for r in spark.sql("DESCRIBE TABLE EXTENDED silver.crm_sales_details").collect()
                if r.col_name == "Location"][0].data_type
    assert location.rstrip("/").endswith(second.rstrip("/").split("/")[-1])
    assert spark.table("silver.crm_sales_details").count() == spark.read.parquet(second).count()
