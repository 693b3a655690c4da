"""Silver layer: six cleansing steps, one per bronze table.

Each step is a single projection over its bronze table, except customers (one
row per id: a window with a group limit) and products (validity intervals from
the next version's start, computed without a per-key window so one very large
key group cannot overload a task). No step reads another step's output, so the
six can run in any order.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import AS_WRITTEN, DEFAULT_AS_OF, STANDARD, as_of_date, as_of_timestamp
from strata.functions.cleanse import (
    COUNTRY_CODE_NAMES,
    COUNTRY_MISSING,
    CRM_CODE_LABELS,
    ERP_GENDER_SPELLINGS,
    PRODUCT_LINE_LABELS,
    category_id,
    decode,
    derive_price,
    fill_default,
    map_synonyms,
    norm_key,
    null_after,
    parse_int_date,
    product_number,
    repair_amount,
    standardize,
    strip_chars,
    strip_prefix,
    to_calendar_date,
    trim_spaces,
)
from strata.operators.dedup import keep_first, newest_first
from strata.operators.sequence import next_in_group
from strata.sources.tables import read_source

# Tie order among customer records with the same id and date.
CUSTOMER_TIE_COLUMNS = ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr")
# Tie order among product versions with the same key and start.
PRODUCT_TIE_COLUMNS = ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def customer_order() -> list:
    """Newest record first (NULL dates last), then the tie columns ascending with NULLs first."""
    return newest_first("cst_create_date", CUSTOMER_TIE_COLUMNS)


def clean_customer_columns(df: DataFrame, as_of: str) -> DataFrame:
    """Trim names, decode status and gender, stamp the load time."""
    return df.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_material_status", CRM_CODE_LABELS).alias("cst_material_status"),
        decode("cst_gndr", CRM_CODE_LABELS).alias("cst_gndr"),
        "cst_create_date",
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


def silver_customers(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest record per customer id (NULL ids form one group), cleaned."""
    return clean_customer_columns(keep_first(raw, ["cst_id"], customer_order()), as_of)


def product_version_order() -> list:
    return [F.col("prd_start_dt").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in PRODUCT_TIE_COLUMNS]]


def with_derived_end(raw: DataFrame) -> DataFrame:
    """Add ``_next_start``: the next version's start among rows sharing the raw key."""
    return next_in_group(raw, norm_key("prd_key"), product_version_order(), "prd_start_dt", "_next_start")


def _product_columns(with_end: bool, preset: str = STANDARD) -> list:
    # The as-written output stores the two key parts in each other's columns.
    cat_value, key_value = category_id("prd_key"), product_number("prd_key")
    if preset == AS_WRITTEN:
        cat_value, key_value = key_value, cat_value
    cols = [
        "prd_id",
        cat_value.alias("cat_id"),
        key_value.alias("prd_key"),
        "prd_nm",
        fill_default("prd_cost", 0).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE_LABELS).alias("prd_line"),
        to_calendar_date("prd_start_dt").alias("prd_start_dt"),
    ]
    if with_end:
        cols.append(F.date_sub(to_calendar_date("_next_start"), 1).alias("prd_end_dt"))
    return cols


def silver_products(raw: DataFrame, as_of: str = DEFAULT_AS_OF, preset: str = STANDARD) -> DataFrame:
    """Split keys, default costs, decode lines and derive each version's validity dates."""
    return with_derived_end(raw).select(*_product_columns(True, preset), as_of_timestamp(as_of).alias("dwh_create_date"))


def product_catalogue(raw: DataFrame, as_of: str = DEFAULT_AS_OF, preset: str = STANDARD) -> DataFrame:
    """Silver product rows without the validity end: a plain projection, no shuffle.

    Lookups by product number or category (the product dimension, line
    categories, orphan checks, cost histories) never read the end date, so they
    use this instead of ``silver_products``.
    """
    return raw.select(*_product_columns(False, preset), as_of_timestamp(as_of).alias("dwh_create_date"))


def silver_sales(raw: DataFrame, as_of: str = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the three dates and repair amount and price; one row per input row, no shuffle.

    ``keep`` names extra columns (such as the delivery file and line) carried through unchanged.
    """
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        derive_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_demographics(raw: DataFrame, as_of: str = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform keys to CRM keys, clear future birth dates, normalise gender spellings."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of_date(as_of)).alias("bdate"),
        map_synonyms("gen", ERP_GENDER_SPELLINGS).alias("gen"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_locations(raw: DataFrame, as_of: str = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform keys by removing dashes; expand country codes and label blanks."""
    return raw.select(
        strip_chars("cid", "-").alias("cid"),
        standardize("cntry", COUNTRY_CODE_NAMES, COUNTRY_MISSING).alias("cntry"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
        *keep,
    )


def silver_categories(raw: DataFrame, as_of: str = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Copy the category table unchanged, with its load time."""
    return raw.select("id", "cat", "subcat", "maintenance", as_of_timestamp(as_of).alias("dwh_create_date"), *keep)


def silver_steps(preset: str = STANDARD) -> dict:
    """The silver step of each bronze table for a preset, each a function of (raw, as_of)."""
    steps = dict(SILVER_STEPS)
    if preset == AS_WRITTEN:
        steps["crm_prd_info"] = lambda raw, as_of: silver_products(raw, as_of, AS_WRITTEN)
    return steps


# Silver step of each bronze table.
SILVER_STEPS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


# -- jobs over a folder of raw tables -------------------------------------------
def silver_customers_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return silver_customers(read_source(spark, source_dir, "crm_cust_info"), as_of)


def silver_products_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return silver_products(read_source(spark, source_dir, "crm_prd_info"), as_of)


def silver_sales_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return silver_sales(read_source(spark, source_dir, "crm_sales_details"), as_of)


def silver_demographics_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return silver_demographics(read_source(spark, source_dir, "erp_cust_az12"), as_of)


def silver_locations_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return silver_locations(read_source(spark, source_dir, "erp_loc_a101"), as_of)


def silver_categories_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return silver_categories(read_source(spark, source_dir, "erp_px_cat_g1v2"), as_of)


# -- the same results in DuckDB SQL over the raw tables ---------------------------
_TS = f"TIMESTAMP '{DEFAULT_AS_OF}'"
_DAY = f"DATE '{DEFAULT_AS_OF[:10]}'"

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'Male' ELSE 'N/A' END
           AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date,
       {_TS} AS dwh_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                 cst_lastname ASC NULLS FIRST, cst_material_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
    ) AS rn
    FROM crm_cust_info
) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Sales'
            WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(next_start AS DATE) - 1 AS prd_end_dt,
       {_TS} AS dwh_create_date
FROM (
    SELECT *, lead(prd_start_dt) OVER (
        PARTITION BY upper(rtrim(prd_key, ' '))
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
                 prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
    ) AS next_start
    FROM crm_prd_info
) t
"""


def _int_date_sql(c: str) -> str:
    return (f"CASE WHEN length(CAST({c} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS INTEGER) ELSE sls_price END AS sls_price,
       {_TS} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN cid ILIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= {_DAY} THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen,
       {_TS} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry,
       {_TS} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {_TS} AS dwh_create_date FROM erp_px_cat_g1v2
"""


def silver_cte_sql() -> str:
    """WITH-clause bodies naming the six silver results, for report SQL built on them."""
    return (
        f"silver_customers AS ({SILVER_CUSTOMERS_SQL}),\n"
        f"silver_products AS ({SILVER_PRODUCTS_SQL}),\n"
        f"silver_sales AS ({SILVER_SALES_SQL}),\n"
        f"silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),\n"
        f"silver_locations AS ({SILVER_LOCATIONS_SQL}),\n"
        f"silver_categories AS ({SILVER_CATEGORIES_SQL})"
    )
