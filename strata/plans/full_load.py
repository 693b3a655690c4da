"""From a CSV delivery to a published star in one run.

    python -m strata.plans.full_load --delivery /data/delivery --warehouse /shared/warehouse

The delivery replaces what the bronze tables held; silver is cleaned from the stored bronze tables, and gold built from silver. Every
table is replaced whole or not at all, and a run that stopped can simply be started again.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, GOLD, RunConfig
from strata.operators.joins import frequent_keys, join_lookup
from strata.plans import bronze, gold, refresh
from strata.session import build_session, scratch_root
from strata.sources import extract
from strata.sources.storage import Warehouse, new_run_id
from strata.sources.tables import read_source


def load_delivery_to_gold(spark: SparkSession, lines: DataFrame, root: str, as_of: str = DEFAULT_AS_OF, max_rejects: int | None = None,
                          catalog: bool = True) -> Warehouse:
    """Load a delivery into bronze, silver and gold of the warehouse at ``root``, under one run id of the audit.

    Rejected lines go to the quarantine. A source that the delivery lacks leaves an empty table. With ``max_rejects``, a source
    with more rejected lines fails the run before silver and gold are touched.
    """
    warehouse, run_id = Warehouse(spark, root), new_run_id()
    if catalog:
        warehouse.create_layers()
    bronze.load_bronze(spark, lines, warehouse, RunConfig(as_of=as_of, max_rejects=max_rejects), run_id, empty_missing=True)
    refresh.warehouse_refresh(spark, None, root, as_of, run_id, catalog=catalog)
    return warehouse


def sales_report(warehouse: Warehouse) -> DataFrame:
    """Every line of the fact with the ids that its keys stand for, and the product's category and customer's country."""
    products, customers = warehouse.read(GOLD, "dim_products"), warehouse.read(GOLD, "dim_customers")
    categories = products.groupBy(F.col("product_id").alias("_id")).agg(F.min("category").alias("category"))
    countries = customers.groupBy(F.col("cst_id").alias("_id")).agg(F.min("cntry").alias("country"))
    product = products.drop("category").join(categories, F.col("product_id") == F.col("_id"), "left").select(F.col("product_key").alias("_product"), "product_id", "category")
    customer = customers.join(countries, F.col("cst_id") == F.col("_id"), "left").select(F.col("customer_key").alias("_customer"), "cst_id", "country")
    fact = warehouse.read(GOLD, "fact_sales")
    best_sellers, resellers = frequent_keys(fact, F.col("product_key"), F.col("customer_key"))
    lines = join_lookup(fact, product, F.col("product_key"), "_product", frequent=best_sellers, share_by="order_number")
    return join_lookup(lines, customer, F.col("customer_key"), "_customer", frequent=resellers, share_by="order_number").select(
        "order_number", "product_id", "cst_id", "order_date", "shipping_date", "due_date", "sales_amount", "quantity", "price", "category", "country")


def delivery_to_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivery in ``extract_lines`` into a fresh warehouse and return its order lines."""
    lines = read_source(spark, source_dir, "extract_lines")
    return sales_report(load_delivery_to_gold(spark, lines, scratch_root(spark, "full-load"), catalog=False))


def _delivered(table: str) -> str:
    return f"{table} AS (SELECT * EXCLUDE (file, line_no) FROM ({extract.accepted_rows_sql(table)}) d)"


DELIVERY_TO_GOLD_SQL = f"""WITH {extract.JUDGED_LINES_CTE_SQL.strip()},
{", ".join(_delivered(table) for table in bronze.BRONZE_SCHEMAS)},
{gold.gold_cte_sql()}
SELECT order_number, p.product_id, c.cst_id, order_date, shipping_date, due_date, sales_amount, quantity, price,
       (SELECT min(category) FROM dim_products o WHERE o.product_id = p.product_id) AS category,
       (SELECT min(cntry) FROM dim_customers o WHERE o.cst_id = c.cst_id) AS country
FROM fact_sales f LEFT JOIN dim_products p USING (product_key) LEFT JOIN dim_customers c USING (customer_key)
"""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load a folder of delivery CSV files and publish it as a star.")
    parser.add_argument("--delivery", required=True, help="folder holding source_crm/ and source_erp/ CSV files")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder (shared storage on a cluster)")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF)
    parser.add_argument("--max-rejects", type=int, default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    lines = extract.read_delivery_folder(spark, args.delivery)
    load_delivery_to_gold(spark, lines, args.warehouse, args.as_of, args.max_rejects).audit_log().orderBy("started_at").show(100, truncate=False)


if __name__ == "__main__":
    main()
