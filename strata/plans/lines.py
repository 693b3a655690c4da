"""Per-line attributes shared by the sales reports: category and customer country.

A line's category comes from its product number's latest version (latest
start, then largest version id) and that version's category id; its country
from the silver customer with the line's customer id and that customer's
location rows. Both lookups are tables with one row per key, so attaching them
never multiplies order lines; Spark broadcasts them only when their measured
size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import norm_key
from strata.operators.dedup import keep_first
from strata.operators.joins import MANY_KEYS, join_lookup

UNKNOWN = "Unknown"


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per normalised product number: ``_prd_norm``, ``category`` (NULL when unknown)."""
    versions = products.filter(F.col("prd_key").isNotNull()).select(
        norm_key("prd_key").alias("_prd_norm"), "prd_start_dt", "prd_id", "cat_id"
    )
    latest = keep_first(versions, ["_prd_norm"], [F.col("prd_start_dt").desc_nulls_last(),
                                                  F.col("prd_id").desc_nulls_last(), F.col("cat_id").asc_nulls_first()])
    cat_names = (categories.filter(F.col("id").isNotNull())
                 .groupBy(norm_key("id").alias("_cat_norm")).agg(F.min("cat").alias("category")))
    return (latest.join(cat_names, norm_key("cat_id") == F.col("_cat_norm"), "left")
            .select("_prd_norm", "category"))


def customer_countries(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per silver customer id: ``_cust_id`` and ``country`` (smallest match, NULL when none)."""
    countries = (locations.filter(F.col("cid").isNotNull())
                 .groupBy(norm_key("cid").alias("_loc_norm")).agg(F.min("cntry").alias("country")))
    return (customers.filter(F.col("cst_id").isNotNull())
            .join(countries, norm_key("cst_key") == F.col("_loc_norm"), "left")
            .select(F.col("cst_id").alias("_cust_id"), "country"))


def with_category(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category`` to each line ('Unknown' when its product or category is unknown)."""
    lookup = product_categories(products, categories)
    return (join_lookup(sales, lookup, norm_key("sls_prd_key"), "_prd_norm", large=products.count() > MANY_KEYS)
            .withColumn("category", F.coalesce("category", F.lit(UNKNOWN))).drop("_prd_norm"))


def with_country(sales: DataFrame, customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``country`` to each line ('Unknown' when the customer or its location is unknown)."""
    lookup = customer_countries(customers, locations)
    many = locations.count() > MANY_KEYS  # about one per customer, and quicker to count than cleaned customers
    return (join_lookup(sales, lookup, F.col("sls_cust_id"), "_cust_id", large=many)
            .withColumn("country", F.coalesce("country", F.lit(UNKNOWN))).drop("_cust_id"))


# The same lookups in DuckDB SQL, over the silver CTEs.
LINE_LOOKUPS_CTE_SQL = """
product_category AS (
    SELECT v.k, c.category FROM (
        SELECT upper(rtrim(prd_key, ' ')) AS k, cat_id,
               row_number() OVER (PARTITION BY upper(rtrim(prd_key, ' '))
                                  ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, cat_id NULLS FIRST) AS rn
        FROM silver_products WHERE prd_key IS NOT NULL
    ) v
    LEFT JOIN (SELECT upper(rtrim(id, ' ')) AS ck, min(cat) AS category FROM silver_categories
               WHERE id IS NOT NULL GROUP BY 1) c ON upper(rtrim(v.cat_id, ' ')) = c.ck
    WHERE v.rn = 1
),
customer_country AS (
    SELECT c.cst_id, l.country FROM silver_customers c
    LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS lk, min(cntry) AS country FROM silver_locations
               WHERE cid IS NOT NULL GROUP BY 1) l ON upper(rtrim(c.cst_key, ' ')) = l.lk
    WHERE c.cst_id IS NOT NULL
),
report_lines AS (
    SELECT s.*, coalesce(pc.category, 'Unknown') AS category, coalesce(cc.country, 'Unknown') AS country
    FROM silver_sales s
    LEFT JOIN product_category pc ON upper(rtrim(s.sls_prd_key, ' ')) = pc.k
    LEFT JOIN customer_country cc ON s.sls_cust_id = cc.cst_id
)"""
