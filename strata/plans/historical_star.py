"""A star that keeps history: order lines point to the customer record and product version of their order date.

The ordinary star shows every sale under today's customer and product data. Here both dimensions hold every version, each
with a surrogate key, and the fact names the versions that were in force when the order was placed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import GOLD
from strata.functions.cleanse import norm_key
from strata.operators.dedup import keep_first
from strata.operators.joins import MANY_KEYS, frequent_keys, join_lookup
from strata.operators.sequence import surrogate_key
from strata.plans import history, silver
from strata.plans.gold import SilverFrames
from strata.session import scratch_root
from strata.sources.storage import Warehouse

# Up to so many product versions, of three numbers each, are sent to every task: about 200 MB.
SENT_PRODUCTS = 4_000_000


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Every dated customer record with its validity and a surrogate key."""
    return surrogate_key(history.customer_history_scd2(raw_customers), [F.col("cst_id"), F.col("valid_from")], "customer_version")


def product_versions(products: DataFrame) -> DataFrame:
    """Every silver product version with a surrogate key; of versions that start together, the one to prefer comes first."""
    return surrogate_key(products.drop("dwh_create_date"), history.latest_version_first(), "product_version")


def days_in_force(versions: DataFrame, key: Column, start: str, end: str, order: list[Column]) -> DataFrame:
    """Spans of days, without overlaps, and the version that counts in each: the first in ``order`` of those in force.

    Which versions are in force only changes on days when one starts or has just ended, so a span runs from one such day to the
    next. Adds ``_key``, ``_from`` and ``_to``.
    """
    keyed = versions.withColumn("_version_key", key)
    changes = keyed.select(F.col("_version_key").alias("_key"), F.explode(F.array(F.col(start), F.date_add(end, 1))).alias("_from")).dropna().distinct()
    following = F.lead("_from").over(Window.partitionBy("_key").orderBy("_from"))
    spans = changes.withColumn("_to", F.date_sub(following, 1))
    candidates = spans.join(keyed, (F.col("_key") == F.col("_version_key")) & history.in_force(F.col(start), F.col(end), F.col("_from")))
    return keep_first(candidates, ["_key", "_from"], order)


def with_version(lines: DataFrame, spans: DataFrame, key: Column, surrogate: str, frequent: list, large: bool) -> DataFrame:
    """Add the ``surrogate`` of the version in force on each line's order date, NULL when there is none."""
    day = F.col("sls_order_dt")
    return join_lookup(lines, spans.select("_key", "_from", "_to", surrogate), key, "_key", large=large, frequent=frequent, share_by="sls_ord_num",
                       where=history.in_force(F.col("_from"), F.col("_to"), day)).drop("_key", "_from", "_to")


def publish_historical_star(warehouse: Warehouse, raw_customers: DataFrame, products: DataFrame, sales: DataFrame) -> None:
    """Write both dimensions and the fact that names their rows, then make all three current at once.

    No line is lost or multiplied. Lines without an order date, and those older than all versions, have NULL keys.
    """
    spark = warehouse.spark
    paths = {"dim_customer_versions": warehouse.write_version(GOLD, "dim_customer_versions", customer_versions(raw_customers)),
             "dim_product_versions": warehouse.write_version(GOLD, "dim_product_versions", product_versions(products))}
    customers, versions = (spark.read.parquet(path) for path in paths.values())
    product, customer = norm_key("sls_prd_key"), F.col("sls_cust_id")
    best_sellers, resellers = frequent_keys(sales, product, customer)
    # A customer's versions follow each other; those of a product number may overlap.
    spans = customers.select(F.col("cst_id").alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), "customer_version")
    sold = days_in_force(versions, norm_key("prd_key"), "prd_start_dt", "prd_end_dt", [F.col("product_version")])
    lines = with_version(sales, sold, product, "product_version", best_sellers, versions.count() > MANY_KEYS)
    lines = with_version(lines, spans, customer, "customer_version", resellers, customers.count() > MANY_KEYS)
    fact = lines.select(F.col("sls_ord_num").alias("order_number"), "customer_version", "product_version", F.col("sls_order_dt").alias("order_date"),
                        F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
                        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))
    # In order of date and order number, similar lines are neighbours: files and later shuffles take less space.
    paths["fact_sales_history"] = warehouse.write_version(GOLD, "fact_sales_history", fact.sortWithinPartitions("order_date", "order_number"))
    warehouse.commit_together(GOLD, paths)


def sales_with_history(warehouse: Warehouse) -> DataFrame:
    """Every order line with the customer and product data of its order date."""
    customers = warehouse.read(GOLD, "dim_customer_versions").select(
        F.col("customer_version").alias("_customer"), "cst_id", F.col("valid_from").alias("customer_from"), "cst_lastname", "cst_material_status")
    products = warehouse.read(GOLD, "dim_product_versions").select(
        F.col("product_version").alias("_product"), "prd_id", F.col("prd_start_dt").alias("product_from"))
    fact = warehouse.read(GOLD, "fact_sales_history")
    product, customer = F.col("product_version"), F.col("customer_version")
    best_sellers, resellers = frequent_keys(fact, product, customer)
    # Sending the products to every task saves a shuffle of all lines.
    if products.count() <= SENT_PRODUCTS:
        lines = fact.join(F.broadcast(products), product == F.col("_product"), "left")
    else:
        lines = join_lookup(fact, products, product, "_product", large=True, frequent=best_sellers, share_by="order_number")
    return join_lookup(lines, customers, customer, "_customer", large=customers.count() > MANY_KEYS, frequent=resellers, share_by="order_number").select(
        "order_number", "order_date", "cst_id", "customer_from", "cst_lastname", "cst_material_status", "prd_id", "product_from", "quantity",
        "sales_amount")


def historical_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SilverFrames.from_folder(spark, source_dir)
    warehouse = Warehouse(spark, scratch_root(spark, "historical-star"))
    publish_historical_star(warehouse, s.sources.crm_cust_info, s.products, s.sales)
    return sales_with_history(warehouse)


HISTORICAL_STAR_SQL = f"""WITH {silver.silver_cte_sql()},{history.BEST_VERSION_CTE_SQL},
versions AS ({history.CUSTOMER_HISTORY_SCD2_SQL})
SELECT s.sls_ord_num AS order_number, s.sls_order_dt AS order_date, v.cst_id, v.valid_from AS customer_from, v.cst_lastname, v.cst_material_status,
       b.prd_id, b.prd_start_dt AS product_from, s.sls_quantity AS quantity, s.sls_sales AS sales_amount
FROM silver_sales s
LEFT JOIN versions v ON v.cst_id = s.sls_cust_id AND v.valid_from <= s.sls_order_dt AND (v.valid_to IS NULL OR v.valid_to >= s.sls_order_dt)
LEFT JOIN best b ON upper(rtrim(s.sls_prd_key, ' ')) = b.pn AND s.sls_order_dt = b.sls_order_dt
"""
