"""Gold layer: customer and product dimensions around the sales fact.

Surrogate keys are numbered 1..N without a single-partition window (see
``strata.operators.sequence``). The fact looks each product and customer up in
the dimension rows built in the same run, through lookup tables that hold one
row per key, so no order line is ever multiplied. Joins are equi-joins on
normalised keys: Spark's adaptive execution broadcasts a side only when its
measured size is under the broadcast threshold and otherwise sort-merges, with
the lines of a hot customer or product dealt out to several tasks by order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import AS_WRITTEN, DEFAULT_AS_OF, STANDARD
from strata.functions.cleanse import norm_key, prefer_source
from strata.operators.dedup import keep_first
from strata.operators.joins import frequent_keys, join_lookup
from strata.operators.sequence import surrogate_key
from strata.plans import silver
from strata.sources.tables import Sources

DIM_CUSTOMER_COLUMNS = ("customer_key", "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status",
                        "cst_create_date", "bdate", "gender", "cntry")
DIM_PRODUCT_COLUMNS = ("product_key", "product_id", "product_number", "product_name", "category_id", "category",
                       "subcategory", "maintenance", "cost", "product_line", "start_date")
FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
                "sales_amount", "quantity", "price")


def lookup(left: DataFrame, right: DataFrame, left_key, right_key: str, cols: list[str], how: str = "left") -> DataFrame:
    """Left-join ``cols`` of ``right`` on normalised keys; NULL keys never match, repeated keys multiply."""
    r = right.select(norm_key(right_key).alias("_lookup_key"), *cols)
    return left.join(r, norm_key(left_key) == F.col("_lookup_key"), how).drop("_lookup_key")


def dimension_customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers merged with ERP birth date, gender and country, before numbering."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    merged = lookup(customers, demo, "cst_key", "_demo_cid", ["bdate", "_erp_gen"])
    merged = lookup(merged, loc, "cst_key", "_loc_cid", ["cntry"])
    return merged.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_create_date", "bdate",
        prefer_source("cst_gndr", "_erp_gen").alias("gender"), "cntry",
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  preset: str = STANDARD) -> DataFrame:
    """Customers with ERP birth date, gender and country, numbered by customer id."""
    rows = dimension_customer_rows(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    keyed = surrogate_key(rows, order, "customer_key")
    if preset == AS_WRITTEN:
        keyed = keyed.withColumnRenamed("customer_key", "key number").withColumnRenamed("gender", "NEW_GEN")
    return keyed


def dimension_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its category, before numbering."""
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    merged = lookup(products, cats, "cat_id", "_cat_id", ["cat", "subcat", "maintenance"])
    return merged.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its category, numbered by start date, product number and id."""
    rows = dimension_product_rows(products, categories)
    first = ["start_date", "product_number", "product_id"]
    order = [F.col(c).asc_nulls_first() for c in first + [c for c in rows.columns if c not in first]]
    return surrogate_key(rows, order, "product_key")


def product_key_lookup(dim_prod: DataFrame) -> DataFrame:
    """One row per normalised product number: the latest version's surrogate key."""
    keyed = dim_prod.filter(F.col("product_number").isNotNull()).select(
        norm_key("product_number").alias("_prd_lookup"), "start_date", "product_id", "product_key"
    )
    latest = keep_first(keyed, ["_prd_lookup"], [F.col("start_date").desc_nulls_last(),
                                                 F.col("product_id").desc_nulls_last(), F.col("product_key").asc()])
    return latest.select("_prd_lookup", "product_key")


def customer_key_lookup(dim_cust: DataFrame) -> DataFrame:
    """One row per customer id: its smallest surrogate key."""
    return (dim_cust.filter(F.col("cst_id").isNotNull())
            .groupBy(F.col("cst_id").alias("_cust_lookup")).agg(F.min("customer_key").alias("customer_key")))


def fact_sales(sales: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame, preset: str = STANDARD,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Every silver order line with its product and customer surrogate keys, and any ``keep`` columns."""
    if preset == AS_WRITTEN:
        return fact_sales_as_written(sales, dim_prod)
    product, customer = norm_key("sls_prd_key"), F.col("sls_cust_id")
    best_sellers, resellers = frequent_keys(sales, product, customer)
    with_product = join_lookup(sales, product_key_lookup(dim_prod), product, "_prd_lookup", frequent=best_sellers, share_by="sls_ord_num")
    with_customer = join_lookup(with_product, customer_key_lookup(dim_cust), customer, "_cust_lookup", frequent=resellers, share_by="sls_ord_num")
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *keep,
    )


def fact_sales_as_written(sales: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """The original fact: each line joined to every product version with its product number, no customer key.

    A line whose product number has several versions appears once per version.
    """
    versions = dim_prod.select(norm_key("product_number").alias("_prd_lookup"), "product_key")
    joined = sales.join(versions, norm_key("sls_prd_key") == F.col("_prd_lookup"), "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


class SilverFrames:
    """The six silver results of one run, built lazily from the bronze sources."""

    def __init__(self, sources: Sources | None, as_of: str = DEFAULT_AS_OF, preset: str = STANDARD):
        self.sources = sources
        self.as_of = as_of
        self.preset = preset
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, step, source: str | None = None) -> DataFrame:
        if name not in self._cache:
            if name == "_catalogue" and "crm_prd_info" in self._cache and self.sources is None:
                self._cache[name] = self._cache["crm_prd_info"].drop("prd_end_dt")
            elif name in ("_catalogue", "crm_prd_info"):
                self._cache[name] = step(getattr(self.sources, "crm_prd_info"), self.as_of, self.preset)
            else:
                self._cache[name] = step(getattr(self.sources, source or name), self.as_of)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self._get("crm_cust_info", silver.silver_customers)

    @property
    def products(self) -> DataFrame:
        return self._get("crm_prd_info", silver.silver_products)

    @property
    def catalogue(self) -> DataFrame:
        """Silver product rows without the validity end date (no shuffle to build)."""
        return self._get("_catalogue", silver.product_catalogue, source="crm_prd_info")

    @property
    def sales(self) -> DataFrame:
        return self._get("crm_sales_details", silver.silver_sales)

    @property
    def demographics(self) -> DataFrame:
        return self._get("erp_cust_az12", silver.silver_demographics)

    @property
    def locations(self) -> DataFrame:
        return self._get("erp_loc_a101", silver.silver_locations)

    @property
    def categories(self) -> DataFrame:
        return self._get("erp_px_cat_g1v2", silver.silver_categories)

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                    preset: str = STANDARD) -> SilverFrames:
        return cls(Sources.from_folder(spark, source_dir), as_of, preset)


def dim_customers_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    s = SilverFrames.from_folder(spark, source_dir, as_of)
    return dim_customers(s.customers, s.demographics, s.locations)


def dim_products_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    s = SilverFrames.from_folder(spark, source_dir, as_of)
    return dim_products(s.catalogue, s.categories)


def fact_sales_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The fact built from dimensions numbered once in this run (the numbering is checkpointed)."""
    s = SilverFrames.from_folder(spark, source_dir, as_of)
    dim_prod = dim_products(s.catalogue, s.categories)
    dim_cust = dim_customers(s.customers, s.demographics, s.locations)
    return fact_sales(s.sales, dim_prod, dim_cust)


# -- the same results in DuckDB SQL over the raw tables ---------------------------
def _silver_with(extra: str) -> str:
    return f"WITH {silver.silver_cte_sql()},\n{extra}"


DIM_CUSTOMERS_BODY_SQL = """
dim_customers AS (
    SELECT row_number() OVER (ORDER BY cst_id NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
               cst_lastname NULLS FIRST, cst_material_status NULLS FIRST, cst_create_date NULLS FIRST,
               bdate NULLS FIRST, gender NULLS FIRST, cntry NULLS FIRST) AS customer_key, *
    FROM (
        SELECT c.cst_id, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_material_status, c.cst_create_date,
               d.bdate,
               CASE WHEN c.cst_gndr <> 'N/A' THEN c.cst_gndr ELSE coalesce(d.gen, 'N/A') END AS gender,
               l.cntry
        FROM silver_customers c
        LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
        LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
    ) m
)"""

DIM_PRODUCTS_BODY_SQL = """
dim_products AS (
    SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
               product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
               maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST) AS product_key, *
    FROM (
        SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
               p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
               p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
        FROM silver_products p
        LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
    ) m
)"""

FACT_SALES_BODY_SQL = """
product_lookup AS (
    SELECT k, product_key FROM (
        SELECT upper(rtrim(product_number, ' ')) AS k, product_key,
               row_number() OVER (PARTITION BY upper(rtrim(product_number, ' '))
                                  ORDER BY start_date DESC NULLS LAST, product_id DESC NULLS LAST, product_key) AS rn
        FROM dim_products WHERE product_number IS NOT NULL
    ) t WHERE rn = 1
),
customer_lookup AS (
    SELECT cst_id, min(customer_key) AS customer_key FROM dim_customers WHERE cst_id IS NOT NULL GROUP BY cst_id
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
           s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN product_lookup p ON upper(rtrim(s.sls_prd_key, ' ')) = p.k
    LEFT JOIN customer_lookup c ON s.sls_cust_id = c.cst_id
)"""


def gold_cte_sql() -> str:
    """WITH-clause naming silver results and the three gold tables."""
    return f"{silver.silver_cte_sql()},\n{DIM_CUSTOMERS_BODY_SQL},\n{DIM_PRODUCTS_BODY_SQL},\n{FACT_SALES_BODY_SQL}"


DIM_CUSTOMERS_SQL = _silver_with(DIM_CUSTOMERS_BODY_SQL + "\nSELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _silver_with(DIM_PRODUCTS_BODY_SQL + "\nSELECT * FROM dim_products")
FACT_SALES_SQL = f"WITH {gold_cte_sql()}\nSELECT * FROM fact_sales"
