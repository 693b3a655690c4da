"""Applying a complete delivery to the six stored silver tables.

A delivery brings customers, products, order lines and ERP rows that belong together, so readers should get them together:
each table's new state is written first, and one commit record makes all of them current. Order lines, by far the largest
table, are only added. The others are rewritten, and only if the delivery has rows for them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import BRONZE, BRONZE_SCHEMAS, DEFAULT_AS_OF, SILVER
from strata.functions.cleanse import norm_key
from strata.plans import refresh, silver
from strata.plans.delivery import MERGE_CUSTOMER_DELIVERY_SQL, MERGE_SALES_DELIVERY_SQL, SALES_SOURCE_COLUMNS, quarantine, unseen_lines, upsert_customers
from strata.session import scratch_root
from strata.sources import extract
from strata.sources.storage import Warehouse
from strata.sources.tables import Sources, read_source

SALES = "crm_sales_details"
ERP_KEYS = {"erp_cust_az12": "cid", "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id"}
UNCOMPARED = ("dwh_create_date", "origin", *SALES_SOURCE_COLUMNS)  # when and whence a row was loaded, not what it says


def replace_by_key(current: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """``delivered`` rows in place of all ``current`` ones with the same key, ignoring case and trailing spaces.

    Rows without a key replace nothing, but for those that came from the same line of the same file. Both frames name
    the line that a row came from; ``current`` may lack those columns.
    """
    keys = delivered.filter(F.col(key).isNotNull()).select(norm_key(key).alias("_key")).distinct()
    kept = current.withColumn("_key", norm_key(key)).join(keys, "_key", "left_anti").drop("_key")
    if SALES_SOURCE_COLUMNS[0] in current.columns:
        keyless = delivered.filter(F.col(key).isNull()).select(*SALES_SOURCE_COLUMNS)
        kept = kept.join(keyless, list(SALES_SOURCE_COLUMNS), "left_anti")
    return delivered.unionByName(kept, allowMissingColumns=True)


def row_changes(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows of ``before`` are gone and how many of ``after`` are new; repeated rows count each.

    Rows are added up by content with opposite signs, so one aggregation finds both.
    """
    columns = [c for c in before.columns if c not in UNCOMPARED]
    signed = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    counted = signed.groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    return _change_row(counted, table, F.sum("_before"), F.sum(F.greatest(F.col("_before") - F.col("_after"), F.lit(0))),
                       F.sum(F.greatest(F.col("_after") - F.col("_before"), F.lit(0))))


def _change_row(rows: DataFrame, table: str, before, removed, added) -> DataFrame:
    sums = rows.agg(*[F.coalesce(value, F.lit(0)).cast("long").alias(name)
                      for name, value in (("rows_before", before), ("removed", removed), ("added", added))])
    return sums.select(F.lit(table).alias("table_name"), "*", (F.col("rows_before") - F.col("removed") + F.col("added")).alias("rows_after"))


def keep_delivered_products(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Add product rows to the bronze table, each line once, and return the whole table.

    A version ends where the next one starts, so every later delivery needs the raw rows of this one.
    """
    held = warehouse.read(BRONZE, "crm_prd_info")
    new = unseen_lines(delivered, held)
    if not new.isEmpty():
        warehouse.append(BRONZE, "crm_prd_info", new, f"{time.time_ns():020d}")
    return warehouse.read(BRONZE, "crm_prd_info")


def apply_delivery_to_silver(warehouse: Warehouse, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Merge a delivery into all silver tables at once; returns one row per table with what changed.

    The newest record of each customer wins, products get their validity anew over all versions, order lines are added, and
    ERP rows replace those with the same key. Rejected lines go to the quarantine, however many there are. Applying the delivery
    again changes nothing, and after a failure all tables are as they were. The warehouse holds silver and the bronze products.
    """
    staged = extract.StagedDelivery(lines)
    quarantine(warehouse, staged.rejected())
    delivered = {table: staged.accepted(table, keep=("file", "line_no")).withColumnsRenamed(dict(zip(("file", "line_no"), SALES_SOURCE_COLUMNS)))
                 for table in BRONZE_SCHEMAS}
    delivered = {table: rows for table, rows in delivered.items() if not rows.isEmpty()}
    before = {table: warehouse.read(SILVER, table) for table in silver.SILVER_STEPS}
    after = {}
    for table, rows in delivered.items():
        if table == "crm_cust_info":
            after[table] = upsert_customers(before[table], rows, as_of)
        elif table == "crm_prd_info":
            after[table] = silver.silver_products(keep_delivered_products(warehouse, rows), as_of)
        elif table == SALES:
            after[table] = unseen_lines(silver.silver_sales(rows, as_of, keep=SALES_SOURCE_COLUMNS), before[table])
        else:
            cleaned = silver.SILVER_STEPS[table](rows, as_of, keep=SALES_SOURCE_COLUMNS)
            after[table] = replace_by_key(before[table], cleaned, ERP_KEYS[table])
    paths = {table: warehouse.write_version(SILVER, table, rows) for table, rows in after.items()}
    written = {table: warehouse.spark.read.parquet(path) for table, path in paths.items()}
    if SALES in written and written[SALES].isEmpty():
        del paths[SALES]
    if paths:
        warehouse.commit_together(SILVER, paths, appended=(SALES,))

    report = None
    for table, old in before.items():
        if table == SALES:  # nothing is taken away, so the new part holds all that changed
            added = written[table].count() if table in written else 0
            changes = _change_row(old, table, F.count(F.lit(1)), F.lit(0), F.lit(added))
        else:
            changes = row_changes(table, old, written.get(table, old))
        report = changes if report is None else report.unionByName(changes)
    return report


def apply_delivery_to_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver from the raw tables, then apply the delivery in ``extract_lines``."""
    warehouse = Warehouse(spark, scratch_root(spark, "silver-delivery"))
    sources = Sources.from_folder(spark, source_dir)
    warehouse.replace(BRONZE, "crm_prd_info", sources.crm_prd_info)
    refresh.load_silver(spark, sources, warehouse)
    return apply_delivery_to_silver(warehouse, read_source(spark, source_dir, "extract_lines"))


# -- the same result in DuckDB SQL over the raw tables ----------------------------
def _over(sql: str, table: str, rows: str) -> str:
    """A silver step's SQL reading ``rows`` instead of its bronze table."""
    return sql.replace(f"FROM {table}", f"FROM ({rows}) source_rows")


def _changes_sql(table: str, before: str, after: str) -> str:
    old, new = (f"SELECT COLUMNS(lambda c: c NOT IN {UNCOMPARED}) FROM {name}" for name in (before, after))
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {before}) AS rows_before,
       (SELECT count(*) FROM ({old} EXCEPT ALL {new}) gone) AS removed, (SELECT count(*) FROM ({new} EXCEPT ALL {old}) new_rows) AS added,
       (SELECT count(*) FROM {after}) AS rows_after"""


def _replaced_sql(table: str, name: str, step: str) -> str:
    key = f"upper(rtrim({ERP_KEYS[table]}, ' '))"
    return f"""delivered_{name} AS ({_over(step, table, extract.accepted_rows_sql(table))}),
after_{name} AS (
    SELECT * FROM delivered_{name}
    UNION ALL SELECT * FROM silver_{name} WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM delivered_{name} WHERE {key} IS NOT NULL)
)"""


_ALL_PRODUCTS_SQL = f"SELECT * FROM crm_prd_info UNION ALL BY NAME {extract.accepted_rows_sql('crm_prd_info')}"

SILVER_DELIVERY_SQL = f"""WITH {silver.silver_cte_sql()}, {extract.JUDGED_LINES_CTE_SQL.strip()},
after_customers AS ({MERGE_CUSTOMER_DELIVERY_SQL}),
after_products AS ({_over(silver.SILVER_PRODUCTS_SQL, "crm_prd_info", _ALL_PRODUCTS_SQL)}),
after_sales AS ({MERGE_SALES_DELIVERY_SQL}),
{_replaced_sql("erp_cust_az12", "demographics", silver.SILVER_DEMOGRAPHICS_SQL)},
{_replaced_sql("erp_loc_a101", "locations", silver.SILVER_LOCATIONS_SQL)},
{_replaced_sql("erp_px_cat_g1v2", "categories", silver.SILVER_CATEGORIES_SQL)}
{_changes_sql("crm_cust_info", "silver_customers", "after_customers")}
UNION ALL {_changes_sql("crm_prd_info", "silver_products", "after_products")}
UNION ALL {_changes_sql("crm_sales_details", "silver_sales", "after_sales")}
UNION ALL {_changes_sql("erp_cust_az12", "silver_demographics", "after_demographics")}
UNION ALL {_changes_sql("erp_loc_a101", "silver_locations", "after_locations")}
UNION ALL {_changes_sql("erp_px_cat_g1v2", "silver_categories", "after_categories")}
"""
