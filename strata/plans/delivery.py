"""Incremental loads: applying a CSV delivery to silver tables, and batched customer loads.

Without a transactional table format an upsert is a rewrite: the new version
of a table is computed from the current version and the delivery, written to a
new folder and committed (``Warehouse.replace``). Sales lines are only ever
added, so a delivery's lines become one more part of their table
(``Warehouse.append``). Every step is idempotent, so
applying the same delivery or batch twice, or rerunning after a stop, leaves
the same table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import BRONZE, DEFAULT_AS_OF, SILVER
from strata.operators.dedup import keep_first
from strata.plans import silver
from strata.session import scratch_root
from strata.sources import extract
from strata.sources.storage import Warehouse
from strata.sources.tables import read_source

QUARANTINE_TABLE = "rejected_lines"
SALES_SOURCE_COLUMNS = ("source_file", "source_line")


def delivery_rows(lines: DataFrame, table: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Accepted typed rows of one bronze table from a delivery, and the delivery's rejected lines.

    There is no limit on rejects here: an incremental delivery loads its good
    lines and quarantines the rest.
    """
    judged = extract.judge_lines(lines)
    return extract.accepted_rows(judged, table, keep), extract.rejected_lines(judged)


def upsert_customers(current: DataFrame, delivered_raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Merge delivered raw customer records into a cleaned customer table.

    ``current`` has the silver customer columns and optionally ``origin``. Per
    customer id (NULL ids one group) the newest record wins, NULL dates last; on
    equal dates the delivered record beats the stored one, and delivered
    records tie-break as in silver. Reapplying a delivery changes nothing.
    """
    best_delivered = silver.clean_customer_columns(
        keep_first(delivered_raw, ["cst_id"], silver.customer_order()), as_of
    ).withColumn("origin", F.lit("delivery")).withColumn("_rank", F.lit(0))
    stored = current if "origin" in current.columns else current.withColumn("origin", F.lit("base"))
    stored = stored.withColumn("_rank", F.lit(1))
    merged = best_delivered.unionByName(stored.select(*best_delivered.columns))
    winners = keep_first(merged, ["cst_id"], [F.col("cst_create_date").desc_nulls_last(), F.col("_rank").asc()])
    return winners.drop("_rank").withColumn("dwh_create_date", F.lit(as_of).cast("timestamp_ntz"))


def merge_customer_delivery(base_raw: DataFrame, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver customers of the base records with the delivery's customer records upserted."""
    delivered, _ = delivery_rows(lines, "crm_cust_info")
    return upsert_customers(silver.silver_customers(base_raw, as_of), delivered, as_of)


def quarantine(warehouse: Warehouse, rejected: DataFrame) -> None:
    """Add a delivery's rejected lines to those of earlier deliveries, each line once."""
    if warehouse.exists(BRONZE, QUARANTINE_TABLE):
        rejected = rejected.join(warehouse.read(BRONZE, QUARANTINE_TABLE).select("file", "line_no"), ["file", "line_no"], "left_anti").select(*rejected.columns)
    warehouse.append(BRONZE, QUARANTINE_TABLE, rejected, f"{time.time_ns():020d}")


def apply_customer_delivery(warehouse: Warehouse, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine the delivery's rejected lines and upsert its customers into silver; returns the new table."""
    delivered, rejected = delivery_rows(lines, "crm_cust_info")
    quarantine(warehouse, rejected)
    path = warehouse.replace(SILVER, "crm_cust_info", upsert_customers(warehouse.read(SILVER, "crm_cust_info"),
                                                                         delivered, as_of))
    return warehouse.spark.read.parquet(path)


def unseen_lines(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Delivered ``rows`` whose file and line ``current`` does not hold yet.

    ``current`` has the source columns once a delivery was added. Only rows that came from a delivery take part in the
    anti-join, so the check costs one pass over those.
    """
    if SALES_SOURCE_COLUMNS[0] not in current.columns:
        return rows
    seen = current.filter(F.col("source_file").isNotNull()).select(*SALES_SOURCE_COLUMNS).distinct()
    return rows.join(seen, list(SALES_SOURCE_COLUMNS), "left_anti")


def new_sales(current: DataFrame, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The delivery's accepted sales lines, cleaned, that ``current`` does not hold yet by (file, line).

    ``current`` has the silver sales columns and, once a delivery was added, the source columns.
    """
    delivered, _ = delivery_rows(lines, "crm_sales_details", keep=("file", "line_no"))
    rows = silver.silver_sales(delivered, as_of, keep=("file", "line_no")).withColumnRenamed(
        "file", "source_file").withColumnRenamed("line_no", "source_line")
    return unseen_lines(rows, current).select(*[c for c in current.columns if c not in SALES_SOURCE_COLUMNS], *SALES_SOURCE_COLUMNS)


def merge_sales_delivery(base_raw: DataFrame, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver sales of the base lines with the delivery's lines added; base lines have no source file."""
    base = silver.silver_sales(base_raw, as_of)
    return base.unionByName(new_sales(base, lines, as_of), allowMissingColumns=True)


def apply_sales_delivery(warehouse: Warehouse, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine rejected lines and add the delivery's sales to silver exactly once, as a part of their own.

    Rows already in the table are not written again and keep their load time.
    """
    _, rejected = delivery_rows(lines, "crm_sales_details")
    quarantine(warehouse, rejected)
    added = new_sales(warehouse.read(SILVER, "crm_sales_details"), lines, as_of)
    warehouse.append(SILVER, "crm_sales_details", added, f"{time.time_ns():020d}")
    return warehouse.read(SILVER, "crm_sales_details")


# -- batched customer load ---------------------------------------------------------
CUSTOMER_STATE_TABLE = "crm_cust_info_state"
NULL_BATCH = "undated"


def customer_batches(raw: DataFrame) -> list[tuple[str, str]]:
    """Label and content mark of each batch in load order: each create year ascending, then the undated records.

    The mark changes when records of a year arrive later, so that the year is loaded again.
    """
    marks = (F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)")).alias("sum"))
    found = raw.groupBy(F.year("cst_create_date").alias("year")).agg(*marks).collect()  # a row per year
    ordered = sorted(found, key=lambda r: (r["year"] is None, r["year"]))
    return [(NULL_BATCH if r["year"] is None else str(r["year"]), f"{r['n']}.{int(r['sum']) % (1 << 64):x}") for r in ordered]


def _batch_rows(raw: DataFrame, label: str) -> DataFrame:
    if label == NULL_BATCH:
        return raw.filter(F.col("cst_create_date").isNull())
    year = int(label)  # a range of dates, which the scan can use to skip row groups
    return raw.filter(F.col("cst_create_date").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))))


def incremental_customer_load(warehouse: Warehouse, raw: DataFrame, as_of: str = DEFAULT_AS_OF,
                              stop_after: int | None = None) -> DataFrame:
    """Upsert customer records batch by batch; restartable after any batch.

    The stored state holds the best raw record per id so far, so each upsert
    ranks records exactly as silver does. Each committed state version is named
    after its batch; a restart skips batches already committed, and reapplying
    a batch changes nothing. Returns the cleaned table after the last batch.
    """
    batches = customer_batches(raw)
    done = {v.split("-", 1)[1] for v in warehouse.committed_versions(SILVER, CUSTOMER_STATE_TABLE)}
    applied = 0
    has_state = bool(done)
    for seq, (label, mark) in enumerate(batches):
        if f"{label}-{mark}" in done:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        batch = _batch_rows(raw, label)
        state = warehouse.read(SILVER, CUSTOMER_STATE_TABLE).unionByName(batch) if has_state else batch
        best = keep_first(state, ["cst_id"], silver.customer_order())
        warehouse.replace(SILVER, CUSTOMER_STATE_TABLE, best, version=f"{seq:04d}-{label}-{mark}", known_new=True)
        applied += 1
        has_state = True
    if not has_state:
        return silver.clean_customer_columns(raw.limit(0), as_of)
    return silver.clean_customer_columns(warehouse.read(SILVER, CUSTOMER_STATE_TABLE), as_of)


# -- jobs over a folder of raw tables -------------------------------------------------
def merge_customer_delivery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, scratch_root(spark, "customer-delivery"))
    warehouse.replace(SILVER, "crm_cust_info", silver.silver_customers(read_source(spark, source_dir, "crm_cust_info")))
    return apply_customer_delivery(warehouse, read_source(spark, source_dir, "extract_lines"))


def merge_sales_delivery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, scratch_root(spark, "sales-delivery"))
    warehouse.replace(SILVER, "crm_sales_details", silver.silver_sales(read_source(spark, source_dir, "crm_sales_details")))
    return apply_sales_delivery(warehouse, read_source(spark, source_dir, "extract_lines"))


def incremental_customer_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, scratch_root(spark, "customer-batches"))
    return incremental_customer_load(warehouse, read_source(spark, source_dir, "crm_cust_info"))


# -- the same results in DuckDB SQL over the raw tables ---------------------------
def _delivery_customers_sql() -> str:
    return extract.accepted_rows_sql("crm_cust_info")


_TS = f"TIMESTAMP '{DEFAULT_AS_OF}'"
_CLEAN_COLUMNS_SQL = """cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'Male' ELSE 'N/A' END
           AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date"""

MERGE_CUSTOMER_DELIVERY_SQL = f"""WITH {extract.JUDGED_LINES_CTE_SQL},
delivered AS ({_delivery_customers_sql()}),
allrec AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date,
           1 AS r, 'base' AS origin FROM crm_cust_info
    UNION ALL
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date,
           0, 'delivery' FROM delivered
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, r,
               cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
               cst_material_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn FROM allrec)
SELECT {_CLEAN_COLUMNS_SQL}, {_TS} AS dwh_create_date, origin FROM ranked WHERE rn = 1
"""

MERGE_SALES_DELIVERY_SQL = f"""WITH {silver.silver_cte_sql()}, {extract.JUDGED_LINES_CTE_SQL.strip()},
delivered AS ({extract.accepted_rows_sql("crm_sales_details")})
SELECT *, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS source_line FROM silver_sales
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END,
       CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END,
       CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS INTEGER) ELSE sls_price END,
       {_TS}, file, line_no
FROM delivered
"""

INCREMENTAL_CUSTOMER_LOAD_SQL = silver.SILVER_CUSTOMERS_SQL
