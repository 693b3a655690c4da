"""Deliveries added to a published warehouse, and loaded all the way from CSV text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import normalise
from strata.config import BRONZE, GOLD, SILVER
from strata.plans import delivery, full_load, gold, refresh, retention, silver, silver_delivery, star_delivery
from strata.plans.bronze import BronzeLoadError
from strata.sources.storage import Warehouse
from strata.sources.tables import read_source


def csv_lines(spark, files: dict[str, list[str]]):
    rows = [(file, i + 1, line) for file, lines in files.items() for i, line in enumerate(["header", *lines])]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_star_keeps_its_keys_over_deliveries(spark, tiny_dir, scratch):
    warehouse = Warehouse(spark, scratch)
    refresh.publish_gold(spark, gold.SilverFrames.from_folder(spark, tiny_dir), warehouse)
    before = {table: normalise(warehouse.read(GOLD, table).collect()) for table in ("dim_customers", "dim_products")}
    largest = {key: warehouse.read(GOLD, table).agg(F.max(key)).first()[0] for table, key in (("dim_customers", "customer_key"), ("dim_products", "product_key"))}
    lines = read_source(spark, tiny_dir, "extract_lines")
    first = normalise(star_delivery.add_delivery_to_star(warehouse, lines).collect())
    parts = len(warehouse.committed_versions(GOLD, "fact_sales"))
    assert normalise(star_delivery.add_delivery_to_star(warehouse, lines).collect()) == first
    assert len(warehouse.committed_versions(GOLD, "fact_sales")) == parts  # nothing to add, so nothing is committed
    for table, rows in before.items():
        assert not rows - normalise(warehouse.read(GOLD, table).collect())

    # A second delivery, made up for this test: one known and two new customers, a new product, and one broken line.
    known = warehouse.read(GOLD, "dim_customers").filter("cst_id IS NOT NULL").agg(F.min(F.struct("cst_id", "customer_key")).alias("c")).first()["c"]
    second = csv_lines(spark, {
        "source_crm/cust_info_900.csv": ["900000002,K2,Ann,Lee,M,F,2025-01-01", "900000001,K1,Bo,Ray,S,M,2025-01-01",
                                         "900000001,K1,Bo,Old,S,M,2024-01-01", f"{known['cst_id']},K0,New,Name,S,M,2025-12-01"],
        "source_crm/prd_info_900.csv": ["1,AC-HE-ZZ-9,Helmet,5,S,2025-01-01 00:00:00.000,"],
        "source_crm/sales_details_900.csv": ["SO1,zz-9 ,900000001,20250102,20250103,20250104,10,2,5", f"SO2,none,{known['cst_id']},0,0,0,10,2,5", "SO3,broken"],
        "source_erp/CUST_AZ12_900.csv": ["NASK1,1990-01-01,F", "K1,1991-01-01,F"],
    })
    fact = star_delivery.add_delivery_to_star(warehouse, second).filter(F.col("source_file").endswith("details_900.csv")).orderBy("source_line").collect()
    customers = {r.cst_id: r for r in warehouse.read(GOLD, "dim_customers").filter("cst_id > 900000000").collect()}
    added = len(set(customers) - {900000001, 900000002})
    assert customers[900000002].customer_key == customers[900000001].customer_key + 1 > largest["customer_key"] + added
    assert (customers[900000001].cst_lastname, customers[900000001].gender) == ("Ray", "Male")
    assert [(r.order_number, r.customer_key) for r in fact] == [("SO1", customers[900000001].customer_key), ("SO2", known["customer_key"])]
    assert fact[0].product_key == warehouse.read(GOLD, "dim_products").agg(F.max("product_key")).first()[0] > largest["product_key"]
    assert fact[1].product_key is None
    assert warehouse.read(BRONZE, "rejected_lines").filter("line = 'SO3,broken'").count() == 1


def test_delivery_without_some_sources_reaches_gold(spark, scratch):
    lines = csv_lines(spark, {"source_crm/cust_info.csv": ["7,K7,Ann,Lee,M,F,2025-01-01"],
                              "source_crm/sales_details.csv": ["SO1,P-1,7,20250102,20250103,20250104,10,2,5", "SO1,P-1,7,20250102,20250103,20250104,10,2,5"]})
    warehouse = full_load.load_delivery_to_gold(spark, lines, scratch, catalog=False)
    first = full_load.sales_report(warehouse).collect()
    assert [(r.order_number, r.cst_id, r.product_id, r.category, r.country) for r in first] == [("SO1", 7, None, None, None)] * 2
    assert warehouse.read(BRONZE, "erp_loc_a101").columns == ["cid", "cntry"] and warehouse.read(SILVER, "crm_prd_info").isEmpty()
    again = full_load.load_delivery_to_gold(spark, lines, scratch, catalog=False)
    assert full_load.sales_report(again).collect() == first
    log = warehouse.audit_log().groupBy("layer").agg(F.count("*").alias("n")).collect()
    assert {r.layer: r.n for r in log} == {BRONZE: 12, SILVER: 12, GOLD: 6}

    broken = csv_lines(spark, {"source_crm/sales_details.csv": ["not a line"] * 3})
    with pytest.raises(BronzeLoadError):
        full_load.load_delivery_to_gold(spark, broken, scratch, max_rejects=2, catalog=False)
    assert full_load.sales_report(Warehouse(spark, scratch)).collect() == first


def test_catalog_shows_a_delivery_at_once(spark, tiny_dir, scratch):
    refresh.warehouse_refresh(spark, tiny_dir, scratch)
    warehouse = Warehouse(spark, scratch)
    warehouse.create_layers()
    before = spark.table("silver.crm_sales_details").count()
    lines = read_source(spark, tiny_dir, "extract_lines")
    merged = delivery.apply_sales_delivery(warehouse, lines)
    assert normalise(spark.table("silver.crm_sales_details").collect()) == normalise(merged.collect())
    assert spark.table("silver.crm_sales_details").count() > before
    star_delivery.add_delivery_to_star(warehouse, lines)
    for table in ("dim_customers", "dim_products", "fact_sales"):
        assert normalise(spark.table(f"gold.{table}").collect()) == normalise(warehouse.read(GOLD, table).collect())
    refresh.warehouse_refresh(spark, tiny_dir, scratch)  # the view over parts becomes a table again
    assert spark.table("silver.crm_sales_details").count() == before


def test_removable_folders_spare_the_current_version(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    paths = [warehouse.replace(SILVER, "t", spark.range(n)) for n in (1, 2)]
    paths.append(warehouse.append(SILVER, "t", spark.range(3), "part"))
    assert retention.removable_folders(warehouse, SILVER, "t", "2000-01-01") == []
    assert retention.removable_folders(warehouse, SILVER, "t", "2999-01-01") == paths[:1]
    assert retention.removable_folders(warehouse, SILVER, "unknown", "2999-01-01") == []


def test_silver_takes_a_whole_delivery_at_once(spark, scratch):
    # Two deliveries, made up for this test; the second names one product and one ERP key of the first again.
    first = csv_lines(spark, {
        "source_crm/cust_info.csv": ["1,K1,Ann,Lee,M,F,2025-01-01"],
        "source_crm/prd_info.csv": ["1,AC-HE-P1,Helmet,5,S,2025-01-01 00:00:00.000,", "2,AC-HE-P2,Bell,5,S,2025-01-01 00:00:00.000,"],
        "source_crm/sales_details.csv": ["SO1,P1,1,20250102,20250103,20250104,10,2,5"],
        "source_erp/CUST_AZ12.csv": ["NASK1,1990-01-01,F", "K1,1991-01-01,F", ",1992-01-01,M"],
    })
    full_load.load_delivery_to_gold(spark, first, scratch, catalog=False)
    warehouse = Warehouse(spark, scratch)
    second = csv_lines(spark, {
        "source_crm/cust_info_2.csv": ["1,K1,Ann,Ray,M,F,2025-02-01", "2,K2,Bo,Lee,S,M,2025-02-01"],
        "source_crm/prd_info_2.csv": ["3,AC-HE-P1,Helmet II,6,S,2025-03-01 00:00:00.000,"],
        "source_crm/sales_details_2.csv": ["SO1,P1,1,20250102,20250103,20250104,10,2,5", "SO3,broken"],
        "source_erp/CUST_AZ12_2.csv": ["k1 ,1980-01-01,M", ",1981-01-01,M"],
    })

    def changes():
        report = silver_delivery.apply_delivery_to_silver(warehouse, second).collect()
        return {r.table_name: (r.rows_before, r.removed, r.added, r.rows_after) for r in report}

    assert changes() == {"crm_cust_info": (1, 1, 2, 2), "crm_prd_info": (2, 1, 2, 3), "crm_sales_details": (1, 0, 1, 2),
                         "erp_cust_az12": (3, 2, 2, 3), "erp_loc_a101": (0, 0, 0, 0), "erp_px_cat_g1v2": (0, 0, 0, 0)}
    tables = {table: normalise(warehouse.read(SILVER, table).collect()) for table in silver.SILVER_STEPS}
    assert {before: (removed, added) for before, removed, added, _ in changes().values()} == {2: (0, 0), 3: (0, 0), 0: (0, 0)}
    assert {table: normalise(warehouse.read(SILVER, table).collect()) for table in silver.SILVER_STEPS} == tables
    assert [str(r.prd_end_dt) for r in warehouse.read(SILVER, "crm_prd_info").orderBy("prd_id").collect()] == ["2025-02-28", "None", "None"]
    assert warehouse.read(BRONZE, "rejected_lines").filter("line = 'SO3,broken'").count() == 1
    refresh.publish_gold(spark, refresh.silver_from_warehouse(warehouse), warehouse)
    assert warehouse.read(GOLD, "fact_sales").count() == 2
