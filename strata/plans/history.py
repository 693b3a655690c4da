"""Version history: point-in-time product lookups, cost histories, a type-2 customer
history and identity clusters of customer records.

Product versions carry validity intervals derived in silver (start, and the day
before the next version's start). Point-in-time questions are answered on
distinct (product, date) pairs first and joined back to the lines, so the
interval condition is evaluated once per pair instead of once per line and a
best-selling product is not expanded line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, GOLD
from strata.functions.cleanse import CRM_CODE_LABELS, decode, norm_key, trim_spaces
from strata.operators.dedup import keep_first
from strata.operators.graph import connected_components
from strata.operators.totals import deal
from strata.plans import silver
from strata.plans.gold import SilverFrames
from strata.plans.lines import LINE_LOOKUPS_CTE_SQL, with_category
from strata.session import scratch_root
from strata.sources.storage import Warehouse
from strata.sources.tables import read_source

# The date the point-in-time product lookup answers for unless told otherwise.
DEFAULT_LOOKUP_DATE = "2025-01-01"

def latest_version_first() -> list:
    """Latest start first, then largest id; remaining columns break ties."""
    return [F.col("prd_start_dt").desc_nulls_last(), F.col("prd_id").desc_nulls_last(),
            F.col("prd_key").asc_nulls_first(), F.col("prd_nm").asc_nulls_first(),
            F.col("prd_cost").asc_nulls_first(), F.col("prd_line").asc_nulls_first(),
            F.col("cat_id").asc_nulls_first()]


def in_force(start: F.Column, end: F.Column, day: F.Column) -> F.Column:
    """A version is in force on a day when it started on or before it and has not ended before it."""
    return (start <= day) & (end.isNull() | (end >= day))


def category_names(categories: DataFrame) -> DataFrame:
    """Smallest category name per normalised category id."""
    return (categories.filter(F.col("id").isNotNull()).groupBy(norm_key("id").alias("_cat_norm"))
            .agg(F.min("cat").alias("category")))


def products_as_of(products: DataFrame, categories: DataFrame, day: str = DEFAULT_LOOKUP_DATE) -> DataFrame:
    """Per product number: the version in force on ``day`` (latest start, then largest id), with its category."""
    d = F.lit(day).cast("date")
    live = products.filter(F.col("prd_key").isNotNull() & in_force(F.col("prd_start_dt"), F.col("prd_end_dt"), d))
    chosen = keep_first(live.withColumn("_pn", norm_key("prd_key")), ["_pn"], latest_version_first())
    return chosen.join(category_names(categories), norm_key("cat_id") == F.col("_cat_norm"), "left").select(
        F.col("prd_key").alias("product_number"), "prd_id", F.col("prd_nm").alias("product_name"),
        F.col("prd_cost").alias("cost"), F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"), F.col("prd_end_dt").alias("end_date"), "category")


def attach_product_version(lines: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Add ``prd_id`` and ``unit_cost`` of the version in force on each line's order date (NULL when none).

    The interval condition is evaluated on distinct (product number, order date)
    pairs; the chosen version is then looked up by that pair, a table with one
    row per key, so lines are never multiplied. ``count`` is about the number of
    lines; it decides how many tasks share the pairs.
    """
    keyed = lines.withColumn("_pn", norm_key("sls_prd_key"))
    dated = keyed.filter(F.col("_pn").isNotNull() & F.col("sls_order_dt").isNotNull()).select("_pn", "sls_order_dt")
    pairs = deal(dated, count, "_pn", "sls_order_dt").distinct()
    versions = products.filter(F.col("prd_key").isNotNull()).select(
        norm_key("prd_key").alias("_vpn"), "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "cat_id",
        "prd_start_dt", "prd_end_dt")
    candidates = pairs.join(versions.hint("shuffle_hash"), (F.col("_pn") == F.col("_vpn")) & in_force(
        F.col("prd_start_dt"), F.col("prd_end_dt"), F.col("sls_order_dt")))
    best = keep_first(deal(candidates, count, "_pn", "sls_order_dt"), ["_pn", "sls_order_dt"], latest_version_first()).select(
        F.col("_pn").alias("_mpn"), F.col("sls_order_dt").alias("_mdt"), "prd_id", F.col("prd_cost").alias("unit_cost"))
    # Each pair is one row of the lookup: it is hashed, and lines need not be sorted.
    joined = keyed.join(best.hint("shuffle_hash"), (F.col("_pn") == F.col("_mpn")) & (F.col("sls_order_dt") == F.col("_mdt")), "left")
    return joined.drop("_pn", "_mpn", "_mdt")


def line_margin() -> F.Column:
    """Revenue minus quantity times unit cost; NULL when any part is NULL."""
    return F.col("sls_sales").cast("long") - F.col("sls_quantity").cast("long") * F.col("unit_cost").cast("long")


def sales_with_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with the product version in force on its order date, its unit cost and the line margin."""
    return attach_product_version(sales, products, sales.count()).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales", "prd_id", "unit_cost",
        line_margin().alias("margin"))


def monthly_margin_by_category(s: SilverFrames) -> DataFrame:
    """Per order month and category: revenue, cost at the version in force, margin and margin rate.

    Cost and margin cover the lines whose product version (and so unit cost) is
    known on the order date; ``costed_lines`` counts them and ``margin_rate`` is
    margin over the revenue of those lines.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    dated = s.sales.filter(F.col("sls_order_dt").isNotNull()).withColumn("sls_prd_key", norm_key("sls_prd_key"))
    # A product's lines of one day share their category and unit cost.
    count = s.sales.count()
    per_day = deal(dated, count, "sls_prd_key", "sls_order_dt").groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("sales_amount"), F.count(F.when(whole, 1)).alias("_whole"),
        F.sum(F.when(whole, F.col("sls_sales"))).alias("_sales"), F.sum(F.when(whole, F.col("sls_quantity"))).alias("_quantity"))
    costed = attach_product_version(with_category(per_day, s.catalogue, s.categories), s.products, count)
    known = F.col("unit_cost").isNotNull()
    cost = F.col("_quantity") * F.col("unit_cost")
    agg = costed.groupBy(F.trunc("sls_order_dt", "month").alias("month"), "category").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(known, F.col("_whole")).otherwise(F.lit(0))).alias("costed_lines"),
        F.sum("sales_amount").alias("sales_amount"), F.sum(cost).alias("cost"), F.sum(F.col("_sales") - cost).alias("margin"),
        F.sum(F.when(known, F.col("_sales"))).alias("_costed_sales"))
    return agg.select("month", "category", "lines", "costed_lines", "sales_amount", "cost", "margin",
                      F.when(F.col("_costed_sales") != 0, F.col("margin") / F.col("_costed_sales")).alias("margin_rate"))


def product_sales_summary(s: SilverFrames) -> DataFrame:
    """Per product number sold: category, sale dates, orders, customers, quantity, revenue, average price and margin.

    Lines are first added up per product and order date. The version in force, whose cost the margin needs, is then looked up
    once for each of those rows, so a best seller takes part in the lookup with one row a day. Distinct orders and customers come
    from a second grouping that starts from the distinct pairs.
    """
    sold = s.sales.filter(F.col("sls_prd_key").isNotNull()).withColumn("sls_prd_key", norm_key("sls_prd_key"))
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    per_day = sold.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_quantity").alias("quantity"), F.sum("sls_sales").alias("sales_amount"),
        F.sum(F.when(whole, F.col("sls_sales"))).alias("_sales"), F.sum(F.when(whole, F.col("sls_quantity"))).alias("_quantity"))
    costed = attach_product_version(per_day, s.products, s.sales.count())
    totals = costed.groupBy("sls_prd_key").agg(
        F.sum("lines").alias("lines"), F.min("sls_order_dt").alias("first_sale"), F.max("sls_order_dt").alias("last_sale"),
        F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount"),
        F.sum(F.col("_sales") - F.col("_quantity") * F.col("unit_cost")).alias("margin"))

    def distinct(value: Column, name: str) -> DataFrame:
        pairs = sold.select("sls_prd_key", value.alias("_value")).distinct()
        return pairs.groupBy(F.col("sls_prd_key").alias("_of")).agg(F.count("_value").alias(name))

    for counted in (distinct(F.trim("sls_ord_num"), "orders"), distinct(F.col("sls_cust_id"), "customers")):
        totals = totals.join(counted, F.col("sls_prd_key") == F.col("_of")).drop("_of")
    return with_category(totals, s.catalogue, s.categories).select(
        F.col("sls_prd_key").alias("product_number"), "category", "lines", "orders", "customers", "first_sale", "last_sale",
        "quantity", "sales_amount", F.when(F.col("quantity") != 0, F.col("sales_amount") / F.col("quantity")).alias("avg_price"), "margin")


def product_cost_history(products: DataFrame) -> DataFrame:
    """Per product number: versions, first and latest start and cost, cost change, same-day versions.

    Versions are ordered by start date, then id. Rows sharing a start date are
    adjacent in that order, so the number of versions starting on the same day
    as their predecessor is (dated versions) - (distinct start dates): a plain
    aggregation, with no per-product window.
    """
    order_cols = ["prd_start_dt", "prd_id", "prd_cost", "prd_key", "prd_nm", "prd_line"]
    version = F.struct(*[F.col(c) for c in order_cols])
    hist = (products.filter(F.col("prd_key").isNotNull()).groupBy(norm_key("prd_key").alias("_pn"))
            .agg(F.min("prd_key").alias("product_number"), F.count(F.lit(1)).cast("long").alias("versions"),
                 F.min(version).alias("_first"), F.max(version).alias("_last"),
                 (F.count("prd_start_dt") - F.count_distinct("prd_start_dt")).cast("long").alias("same_day_versions")))
    return hist.select(
        "product_number", "versions", F.col("_first.prd_start_dt").alias("first_start"),
        F.col("_last.prd_start_dt").alias("latest_start"), F.col("_first.prd_cost").alias("first_cost"),
        F.col("_last.prd_cost").alias("latest_cost"),
        (F.col("_last.prd_cost") - F.col("_first.prd_cost")).alias("cost_change"), "same_day_versions")


def unsold_products(products: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Catalogue product numbers that no order line refers to."""
    catalogue = products.withColumn("product_number", norm_key("prd_key")).filter(
        F.col("product_number").isNotNull() & (F.col("product_number") != ""))
    sold = raw_sales.filter(F.col("sls_prd_key").isNotNull()).select(norm_key("sls_prd_key").alias("product_number")).distinct()
    unsold = catalogue.join(sold, "product_number", "left_anti")
    stats = unsold.groupBy("product_number").agg(
        F.count(F.lit(1)).cast("long").alias("versions"), F.min("prd_start_dt").alias("first_start"))
    newest = keep_first(unsold, ["product_number"], [F.col("prd_start_dt").desc_nulls_last(),
                                                     F.col("prd_id").desc_nulls_last(),
                                                     F.col("prd_cost").asc_nulls_first()]).select(
        "product_number", F.col("prd_cost").alias("latest_cost"))
    return stats.join(newest, "product_number").select("product_number", "versions", "first_start", "latest_cost")


def customer_history_scd2(raw_customers: DataFrame) -> DataFrame:
    """Type-2 history: one cleaned record per customer and create date, valid until the next date.

    The window runs over one customer's distinct create dates, which the
    calendar bounds, so no customer can grow a task beyond that.
    """
    dated = raw_customers.filter(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    per_day = keep_first(dated, ["cst_id", "cst_create_date"],
                         [F.col(c).asc_nulls_first() for c in silver.CUSTOMER_TIE_COLUMNS])
    following = F.lead("cst_create_date").over(Window.partitionBy("cst_id").orderBy("cst_create_date"))
    return per_day.select(
        "cst_id", "cst_key", trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_material_status", CRM_CODE_LABELS).alias("cst_material_status"),
        decode("cst_gndr", CRM_CODE_LABELS).alias("cst_gndr"),
        F.col("cst_create_date").alias("valid_from"), following.alias("_next"),
    ).select("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr", "valid_from",
             F.date_sub("_next", 1).alias("valid_to"), F.col("_next").isNull().alias("is_current"))


def customer_identity_clusters(raw_customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Group customer ids linked by a shared business key or by identical names and birth date."""
    records = raw_customers.filter(F.col("cst_id").isNotNull())
    nodes = records.select(F.col("cst_id").alias("node")).distinct()
    by_key = records.filter(F.col("cst_key").isNotNull()).select(
        F.col("cst_id").alias("node"), F.concat(F.lit("k:"), F.upper(F.trim("cst_key"))).alias("group"))
    births = (demographics.filter(F.col("cid").isNotNull() & F.col("bdate").isNotNull())
              .select(norm_key("cid").alias("_dk"), "bdate").distinct())
    first, last = F.lower(F.trim("cst_firstname")), F.lower(F.trim("cst_lastname"))
    named = records.filter((first != "") & (last != "") & F.col("cst_key").isNotNull()).select(
        F.col("cst_id").alias("node"), first.alias("_f"), last.alias("_l"), norm_key("cst_key").alias("_ck"))
    by_person = named.join(births, F.col("_ck") == F.col("_dk")).select(
        "node", F.concat_ws("\u001f", F.lit("p"), "_f", "_l", F.col("bdate").cast("string")).alias("group"))
    labels = connected_components(nodes, by_key.unionByName(by_person))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("cst_id"), F.col("component").alias("cluster_id"), "cluster_size")


# -- jobs over a folder of raw tables -------------------------------------------------
def _silver(spark: SparkSession, source_dir: str) -> SilverFrames:
    return SilverFrames.from_folder(spark, source_dir, DEFAULT_AS_OF)


def products_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return products_as_of(s.products, s.categories)


def sales_with_product_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales_with_product_version(s.sales, s.products)


def monthly_margin_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_margin_by_category(_silver(spark, source_dir))


def product_sales_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_sales_summary(_silver(spark, source_dir))


def product_cost_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_cost_history(_silver(spark, source_dir).catalogue)


def unsold_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unsold_products(_silver(spark, source_dir).catalogue, read_source(spark, source_dir, "crm_sales_details"))


def customer_history_scd2_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history as a gold table of a fresh warehouse and return it."""
    warehouse = Warehouse(spark, scratch_root(spark, "customer-history"))
    warehouse.replace(GOLD, "customer_history", customer_history_scd2(read_source(spark, source_dir, "crm_cust_info")))
    return warehouse.read(GOLD, "customer_history")


def customer_identity_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_identity_clusters(read_source(spark, source_dir, "crm_cust_info"),
                                      _silver(spark, source_dir).demographics)


# -- the same results in DuckDB SQL over the raw tables ---------------------------
_WITH = f"WITH {silver.silver_cte_sql()},"
_LATEST_SQL = ("prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, prd_key NULLS FIRST, prd_nm NULLS FIRST, "
               "prd_cost NULLS FIRST, prd_line NULLS FIRST, cat_id NULLS FIRST")
_CAT_NAMES_SQL = ("(SELECT upper(rtrim(id, ' ')) AS ck, min(cat) AS category FROM silver_categories "
                  "WHERE id IS NOT NULL GROUP BY 1)")

PRODUCTS_AS_OF_SQL = f"""{_WITH}
live AS (SELECT *, row_number() OVER (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY {_LATEST_SQL}) AS rn
         FROM silver_products
         WHERE prd_key IS NOT NULL AND prd_start_dt <= DATE '{DEFAULT_LOOKUP_DATE}'
           AND (prd_end_dt IS NULL OR prd_end_dt >= DATE '{DEFAULT_LOOKUP_DATE}'))
SELECT l.prd_key AS product_number, l.prd_id, l.prd_nm AS product_name, l.prd_cost AS cost, l.prd_line AS product_line,
       l.prd_start_dt AS start_date, l.prd_end_dt AS end_date, c.category
FROM live l LEFT JOIN {_CAT_NAMES_SQL} c ON upper(rtrim(l.cat_id, ' ')) = c.ck
WHERE l.rn = 1
"""

BEST_VERSION_CTE_SQL = f"""
pairs AS (SELECT DISTINCT upper(rtrim(sls_prd_key, ' ')) AS pn, sls_order_dt FROM silver_sales
          WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL),
best AS (
    SELECT pn, sls_order_dt, prd_id, prd_cost, prd_start_dt FROM (
        SELECT p.pn, p.sls_order_dt, v.*, row_number() OVER (PARTITION BY p.pn, p.sls_order_dt ORDER BY {_LATEST_SQL}) AS rn
        FROM pairs p JOIN silver_products v
          ON upper(rtrim(v.prd_key, ' ')) = p.pn AND v.prd_start_dt <= p.sls_order_dt
         AND (v.prd_end_dt IS NULL OR v.prd_end_dt >= p.sls_order_dt)
    ) t WHERE rn = 1
)"""

SALES_WITH_PRODUCT_VERSION_SQL = f"""{_WITH}{BEST_VERSION_CTE_SQL}
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_quantity, s.sls_sales, b.prd_id, b.prd_cost AS unit_cost,
       CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * CAST(b.prd_cost AS BIGINT) AS margin
FROM silver_sales s
LEFT JOIN best b ON upper(rtrim(s.sls_prd_key, ' ')) = b.pn AND s.sls_order_dt = b.sls_order_dt
"""


def _margin_sql() -> str:
    return f"""{_WITH}{LINE_LOOKUPS_CTE_SQL},{BEST_VERSION_CTE_SQL},
costed AS (
    SELECT r.*, b.prd_cost AS unit_cost,
           CAST(r.sls_sales AS BIGINT) - CAST(r.sls_quantity AS BIGINT) * CAST(b.prd_cost AS BIGINT) AS m
    FROM report_lines r
    LEFT JOIN best b ON upper(rtrim(r.sls_prd_key, ' ')) = b.pn AND r.sls_order_dt = b.sls_order_dt
    WHERE r.sls_order_dt IS NOT NULL
)
SELECT date_trunc('month', sls_order_dt)::DATE AS month, category, count(*) AS lines,
       count(*) FILTER (WHERE m IS NOT NULL) AS costed_lines, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
       CAST(sum(CAST(sls_quantity AS BIGINT) * unit_cost) FILTER (WHERE m IS NOT NULL) AS BIGINT) AS cost,
       CAST(sum(m) AS BIGINT) AS margin,
       CASE WHEN sum(sls_sales) FILTER (WHERE m IS NOT NULL) <> 0
            THEN sum(m) / sum(sls_sales) FILTER (WHERE m IS NOT NULL) END AS margin_rate
FROM costed GROUP BY 1, 2
"""


MONTHLY_MARGIN_BY_CATEGORY_SQL = _margin_sql()

PRODUCT_SALES_SUMMARY_SQL = f"""{_WITH}{LINE_LOOKUPS_CTE_SQL},{BEST_VERSION_CTE_SQL}
SELECT upper(rtrim(r.sls_prd_key, ' ')) AS product_number, min(category) AS category, count(*) AS lines,
       count(DISTINCT trim(sls_ord_num, ' ')) AS orders, count(DISTINCT sls_cust_id) AS customers,
       min(r.sls_order_dt) AS first_sale, max(r.sls_order_dt) AS last_sale,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
       sum(sls_sales) / nullif(sum(sls_quantity), 0) AS avg_price,
       CAST(sum(CAST(sls_sales AS BIGINT) - CAST(sls_quantity AS BIGINT) * b.prd_cost) AS BIGINT) AS margin
FROM report_lines r LEFT JOIN best b ON upper(rtrim(r.sls_prd_key, ' ')) = b.pn AND r.sls_order_dt = b.sls_order_dt
WHERE r.sls_prd_key IS NOT NULL GROUP BY 1
"""

PRODUCT_COST_HISTORY_SQL = f"""{_WITH}
o AS (SELECT *, upper(rtrim(prd_key, ' ')) AS pn,
             row_number() OVER (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
                 prd_cost NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_line NULLS FIRST) AS rn_first,
             row_number() OVER (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt DESC NULLS LAST,
                 prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST, prd_key DESC NULLS LAST, prd_nm DESC NULLS LAST,
                 prd_line DESC NULLS LAST) AS rn_last
      FROM silver_products WHERE prd_key IS NOT NULL)
SELECT min(prd_key) AS product_number, count(*) AS versions,
       any_value(prd_start_dt) FILTER (WHERE rn_first = 1) AS first_start,
       any_value(prd_start_dt) FILTER (WHERE rn_last = 1) AS latest_start,
       any_value(prd_cost) FILTER (WHERE rn_first = 1) AS first_cost,
       any_value(prd_cost) FILTER (WHERE rn_last = 1) AS latest_cost,
       any_value(prd_cost) FILTER (WHERE rn_last = 1) - any_value(prd_cost) FILTER (WHERE rn_first = 1) AS cost_change,
       count(prd_start_dt) - count(DISTINCT prd_start_dt) AS same_day_versions
FROM o GROUP BY pn
"""

UNSOLD_PRODUCTS_SQL = f"""{_WITH}
cat AS (SELECT *, upper(rtrim(prd_key, ' ')) AS product_number FROM silver_products
        WHERE prd_key IS NOT NULL AND upper(rtrim(prd_key, ' ')) <> ''),
unsold AS (SELECT * FROM cat WHERE product_number NOT IN
           (SELECT upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_number
                  ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, prd_cost NULLS FIRST) AS rn FROM unsold)
SELECT product_number, count(*) AS versions, min(prd_start_dt) AS first_start,
       any_value(prd_cost) FILTER (WHERE rn = 1) AS latest_cost
FROM ranked GROUP BY product_number
"""

CUSTOMER_HISTORY_SCD2_SQL = """
WITH d AS (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key NULLS FIRST,
             cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_material_status NULLS FIRST,
             cst_gndr NULLS FIRST) AS rn FROM d) t WHERE rn = 1)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'Male' ELSE 'N/A' END
           AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current
FROM k
"""
