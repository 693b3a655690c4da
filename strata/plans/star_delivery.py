"""Adding a delivery to the published star.

A full refresh numbers all dimension rows anew. Here, known customers and products keep their surrogate keys, new
ones get keys that count on from the largest, and only order lines that the fact does not hold yet are
added. What is new becomes one more part of each table. A single commit record makes the three parts
current, so readers never see a key without its dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, GOLD
from strata.functions.cleanse import norm_key
from strata.operators.dedup import keep_first
from strata.operators.sequence import assign_positions
from strata.plans import gold, refresh, silver
from strata.plans.delivery import SALES_SOURCE_COLUMNS, quarantine
from strata.session import scratch_root
from strata.sources import extract
from strata.sources.storage import Warehouse
from strata.sources.tables import read_source


def _count_on(rows: DataFrame, order: list[str], known: DataFrame, key: str) -> DataFrame:
    """Number rows in ``order`` (NULLs first), starting after the largest ``key`` of the ``known`` rows."""
    largest = known.agg(F.max(key)).first()[0] or 0
    placed = assign_positions(rows, [F.col(c).asc_nulls_first() for c in order], "_place")
    return placed.withColumn(key, F.col("_place") + largest)


def new_customers(staged: extract.StagedDelivery, dim_customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dimension rows for delivered customer ids that the dimension lacks, one for each id, numbered by id.

    Of repeated records the newest counts, as in silver. Birth date, gender and country come from the delivery's own ERP rows;
    where a customer has several, one of them is taken, as each id gets a single key.
    """
    delivered = keep_first(staged.accepted("crm_cust_info").filter(F.col("cst_id").isNotNull()), ["cst_id"], silver.customer_order())
    unknown = silver.clean_customer_columns(delivered, as_of).join(dim_customers.select("cst_id"), "cst_id", "left_anti")
    rows = gold.dimension_customer_rows(unknown, silver.silver_demographics(staged.accepted("erp_cust_az12"), as_of),
                                        silver.silver_locations(staged.accepted("erp_loc_a101"), as_of))
    single = keep_first(rows, ["cst_id"], [F.col(c).asc_nulls_last() for c in ("bdate", "gender", "cntry")])
    return _count_on(single, ["cst_id"], dim_customers, "customer_key").select(*gold.DIM_CUSTOMER_COLUMNS)


def new_products(staged: extract.StagedDelivery, dim_products: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dimension rows for delivered product numbers that the dimension lacks, one for each number.

    They are numbered by earliest start, then number. Of several versions the latest counts, which is the one that order
    lines take. Categories are those that the dimension or the delivery names.
    """
    versions = silver.product_catalogue(staged.accepted("crm_prd_info"), as_of).filter(F.col("prd_key").isNotNull())
    known = dim_products.filter(F.col("product_number").isNotNull()).select(norm_key("product_number").alias("_number"))
    unknown = versions.withColumn("_number", norm_key("prd_key")).join(known, "_number", "left_anti")
    starts = unknown.groupBy("_number").agg(F.min("prd_start_dt").alias("_earliest"))
    latest = keep_first(unknown, ["_number"], [F.col("prd_start_dt").desc_nulls_last(), F.col("prd_id").desc_nulls_last(),
                                               *[F.col(c).asc_nulls_first() for c in ("prd_key", "prd_nm", "prd_cost", "prd_line", "cat_id")]])
    named = dim_products.filter(F.col("category_id").isNotNull()).select(
        F.col("category_id").alias("id"), F.col("category").alias("cat"), F.col("subcategory").alias("subcat"), "maintenance", F.lit(1).alias("_rank"))
    delivered = staged.accepted("erp_px_cat_g1v2").filter(F.col("id").isNotNull()).withColumn("_rank", F.lit(0))
    categories = keep_first(delivered.unionByName(named).withColumn("_id", norm_key("id")), ["_id"],
                            [F.col("_rank"), *[F.col(c).asc_nulls_last() for c in ("cat", "subcat", "maintenance")]])
    rows = gold.dimension_product_rows(latest, categories).withColumn("_number", norm_key("product_number")).join(starts, "_number")
    return _count_on(rows, ["_earliest", "_number"], dim_products, "product_key").select(*gold.DIM_PRODUCT_COLUMNS)


def new_lines(staged: extract.StagedDelivery, fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fact rows for delivered order lines that the fact does not hold yet, with the file and line they came from."""
    sales = silver.silver_sales(staged.accepted("crm_sales_details", keep=("file", "line_no")), as_of, keep=("file", "line_no"))
    if SALES_SOURCE_COLUMNS[0] in fact.columns:
        held = fact.filter(F.col("source_file").isNotNull()).select(F.col("source_file").alias("file"), F.col("source_line").alias("line_no"))
        sales = sales.join(held, ["file", "line_no"], "left_anti")
    return gold.fact_sales(sales, dim_products, dim_customers, keep=("file", "line_no")).withColumnsRenamed(
        dict(zip(("file", "line_no"), SALES_SOURCE_COLUMNS)))


def add_delivery_to_star(warehouse: Warehouse, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add a delivery's new customers, products and order lines to the gold tables; returns the fact.

    Rejected lines go to the quarantine, however many there are. Adding the same delivery again adds nothing.
    """
    staged = extract.StagedDelivery(lines)
    quarantine(warehouse, staged.rejected())
    spark = warehouse.spark
    dim_customers, dim_products, fact = (warehouse.read(GOLD, table) for table in ("dim_customers", "dim_products", "fact_sales"))
    paths = {"dim_customers": warehouse.write_version(GOLD, "dim_customers", new_customers(staged, dim_customers, as_of)),
             "dim_products": warehouse.write_version(GOLD, "dim_products", new_products(staged, dim_products, as_of))}
    # The fact looks keys up in what was written, so that they match whatever is computed again.
    written = {table: spark.read.parquet(path) for table, path in paths.items()}
    rows = new_lines(staged, fact, dim_products.unionByName(written["dim_products"]), dim_customers.unionByName(written["dim_customers"]), as_of)
    paths["fact_sales"] = warehouse.write_version(GOLD, "fact_sales", rows)
    added = {table: path for table, path in paths.items() if not spark.read.parquet(path).isEmpty()}
    if added:
        warehouse.commit_together(GOLD, added, appended=added)
    return warehouse.read(GOLD, "fact_sales")


def add_delivery_to_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star of the raw tables, add the delivery in ``extract_lines`` and return the lines that it brought."""
    warehouse = Warehouse(spark, scratch_root(spark, "star-delivery"))
    refresh.publish_gold(spark, gold.SilverFrames.from_folder(spark, source_dir), warehouse)
    fact = add_delivery_to_star(warehouse, read_source(spark, source_dir, "extract_lines"))
    if SALES_SOURCE_COLUMNS[0] not in fact.columns:  # the delivery has no order lines
        fact = fact.withColumns({"source_file": F.lit(None).cast("string"), "source_line": F.lit(None).cast("long")})
    return fact.filter(F.col("source_file").isNotNull()).select(
        F.col("source_file").alias("file"), F.col("source_line").alias("line_no"), "order_number", "product_key", "customer_key", "order_date",
        "sales_amount", "quantity")


STAR_DELIVERY_SQL = f"""WITH {gold.gold_cte_sql()}, {extract.JUDGED_LINES_CTE_SQL.strip()},
delivered_customers AS ({extract.accepted_rows_sql("crm_cust_info")}),
delivered_products AS (SELECT upper(rtrim(substr(prd_key, 7), ' ')) AS number, prd_start_dt FROM ({extract.accepted_rows_sql("crm_prd_info")}) p),
delivered_sales AS ({extract.accepted_rows_sql("crm_sales_details")}),
new_customers AS (
    SELECT cst_id, row_number() OVER (ORDER BY cst_id) + (SELECT coalesce(max(customer_key), 0) FROM dim_customers) AS customer_key
    FROM (SELECT DISTINCT cst_id FROM delivered_customers WHERE cst_id IS NOT NULL AND cst_id NOT IN (SELECT cst_id FROM customer_lookup)) n
),
new_products AS (
    SELECT number, row_number() OVER (ORDER BY CAST(first_start AS DATE) NULLS FIRST, number)
               + (SELECT coalesce(max(product_key), 0) FROM dim_products) AS product_key
    FROM (SELECT number, min(prd_start_dt) AS first_start FROM delivered_products
          WHERE number IS NOT NULL AND number NOT IN (SELECT k FROM product_lookup) GROUP BY number) n
)
SELECT s.file, s.line_no, sls_ord_num AS order_number, coalesce(p.product_key, np.product_key) AS product_key,
       coalesce(c.customer_key, nc.customer_key) AS customer_key,
       CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sales_amount,
       sls_quantity AS quantity
FROM delivered_sales s
LEFT JOIN product_lookup p ON upper(rtrim(s.sls_prd_key, ' ')) = p.k LEFT JOIN new_products np ON upper(rtrim(s.sls_prd_key, ' ')) = np.number
LEFT JOIN customer_lookup c ON s.sls_cust_id = c.cst_id LEFT JOIN new_customers nc ON s.sls_cust_id = nc.cst_id
"""
