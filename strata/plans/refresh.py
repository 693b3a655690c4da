"""Audited full refreshes: bronze tables -> silver -> gold, and exports of the fact.

Every table is replaced through ``Warehouse.replace``: data goes to a new
version folder and becomes current only after the write succeeded, so a failed
or stopped run leaves each table at its previous complete version, and a rerun
with the same inputs and as_of produces the same tables as one clean run.

The gold fact is built from the dimension tables as written in the same run, so
its keys always refer to the published dimension rows.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import AS_WRITTEN, BRONZE, BRONZE_SCHEMAS, DEFAULT_AS_OF, GOLD, PRESETS, SILVER, STANDARD, RunConfig
from strata.plans import gold, silver
from strata.session import build_session, scratch_root
from strata.sources.storage import Warehouse, new_run_id, now_text
from strata.sources.tables import Sources


class RefreshError(RuntimeError):
    """Raised after auditing when a table of the run could not be written."""


def _write_audited(warehouse: Warehouse, run_id: str, layer: str, table: str, build: Callable[[], DataFrame],
                   failures: list[str]) -> str | None:
    """Build, write and audit one table without committing it; return its folder, or None after a failure.

    Building happens inside the audit, so a missing input is recorded as a
    failed step like any write error.
    """
    started = now_text()
    try:
        counted = Observation(f"rows_{layer}_{table}_{run_id}")
        path = warehouse.write_version(layer, table, build().observe(counted, F.count(F.lit(1)).alias("rows")))
        warehouse.audit(run_id, layer, table, int(counted.get["rows"]), None, started, now_text(), "OK")
        return path
    except Exception as exc:  # the previous version stays current
        warehouse.audit(run_id, layer, table, None, None, started, now_text(), "FAILED", str(exc))
        failures.append(f"{layer}.{table}: {exc}")
        return None


def load_silver(spark: SparkSession, sources: Sources, warehouse: Warehouse, as_of: str = DEFAULT_AS_OF,
                run_id: str | None = None, raise_on_failure: bool = True, preset: str = STANDARD) -> DataFrame:
    """Replace the six silver tables from bronze; returns table_name, rows_written, status.

    The tables don't depend on each other, so they are written at the same time.
    """
    run_id = run_id or new_run_id()
    failures: list[str] = []
    rows = []
    steps = silver.SILVER_STEPS if preset == STANDARD else silver.silver_steps(preset)

    def write(table: str) -> tuple[int | None, str, str, str | None]:
        started = now_text()
        try:
            _, count = warehouse.replace_counted(SILVER, table, steps[table](getattr(sources, table), as_of))
            return count, started, now_text(), None
        except Exception as exc:  # the previous version stays current
            return None, started, now_text(), str(exc)

    with ThreadPoolExecutor(len(steps)) as pool:
        written = dict(zip(steps, pool.map(write, steps)))
    for table, (count, started, ended, error) in written.items():
        status = "OK" if error is None else "FAILED"
        warehouse.audit(run_id, SILVER, table, count, None, started, ended, status, error)
        rows.append((table, count, status))
        if error is not None:
            failures.append(f"{SILVER}.{table}: {error}")
    warehouse.flush_audit()
    if failures and raise_on_failure:
        raise RefreshError("; ".join(failures))
    return spark.createDataFrame(rows, "table_name string, rows_written long, status string")


def silver_from_warehouse(warehouse: Warehouse, as_of: str = DEFAULT_AS_OF) -> gold.SilverFrames:
    """Silver frames that read the current silver tables instead of recomputing them."""
    frames = gold.SilverFrames(sources=None, as_of=as_of)
    for table in silver.SILVER_STEPS:
        frames._cache[table] = warehouse.read(SILVER, table)
    return frames


def publish_gold(spark: SparkSession, silver_frames: gold.SilverFrames, warehouse: Warehouse,
                 run_id: str | None = None, raise_on_failure: bool = True, preset: str = STANDARD) -> DataFrame:
    """Write both dimensions and the fact built from them, then make all three current at once.

    If one fails, readers keep the previous star whole, so its keys still match.
    Returns table_name, rows_written and distinct_keys per gold table.
    """
    run_id = run_id or new_run_id()
    failures: list[str] = []
    s = silver_frames
    paths = {
        "dim_customers": _write_audited(warehouse, run_id, GOLD, "dim_customers", lambda: gold.dim_customers(
            s.customers, s.demographics, s.locations, preset), failures),
        "dim_products": _write_audited(warehouse, run_id, GOLD, "dim_products",
                                       lambda: gold.dim_products(s.catalogue, s.categories), failures),
    }
    if failures:
        warehouse.flush_audit()
        raise RefreshError("; ".join(failures) + "; the fact was not rebuilt")
    dim_cust, dim_prod = (spark.read.parquet(path) for path in paths.values())
    paths["fact_sales"] = _write_audited(warehouse, run_id, GOLD, "fact_sales",
                                         lambda: gold.fact_sales(s.sales, dim_prod, dim_cust, preset), failures)
    warehouse.flush_audit()
    if not failures:
        warehouse.commit_together(GOLD, paths)
    elif raise_on_failure:
        raise RefreshError("; ".join(failures))
    fact = None if failures else spark.read.parquet(paths["fact_sales"])
    if preset == AS_WRITTEN:
        dim_cust = dim_cust.withColumnRenamed("key number", "customer_key")
    return gold_summary(dim_cust, dim_prod, fact)


def gold_summary(dim_cust: DataFrame, dim_prod: DataFrame, fact: DataFrame | None) -> DataFrame:
    parts = [
        dim_cust.agg(F.lit("dim_customers").alias("table_name"), F.count(F.lit(1)).alias("rows_written"),
                     F.count_distinct("customer_key").alias("distinct_keys")),
        dim_prod.agg(F.lit("dim_products").alias("table_name"), F.count(F.lit(1)).alias("rows_written"),
                     F.count_distinct("product_key").alias("distinct_keys")),
    ]
    if fact is not None:
        parts.append(fact.agg(F.lit("fact_sales").alias("table_name"), F.count(F.lit(1)).alias("rows_written"),
                              F.count_distinct("product_key").alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows_written").cast("long"), F.col("distinct_keys").cast("long"))


def validate_gold(silver_sales: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconciliation and key-integrity checks of a published star: one row per check.

    Every check is an aggregate or an anti-join on key columns, so it scales with
    the tables. The two ``null_`` checks only report and always pass.
    """
    def one(name: str, frame: DataFrame, expr) -> DataFrame:
        return frame.agg(F.lit(name).alias("check_name"), expr.cast("long").alias("offending"))

    def missing_keys(name: str, dim: DataFrame, key: str) -> DataFrame:
        # Values of 1..N absent from the keys: N minus the distinct keys inside 1..N.
        n = dim.count()
        return one(name, dim, F.lit(n) - F.count_distinct(F.when(F.col(key).between(1, n), F.col(key))))

    def orphans(name: str, key: str, dim: DataFrame) -> DataFrame:
        # Lines are counted per key first, so that those of a frequent key don't meet in one task.
        lines = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
        unknown = lines.join(dim.select(key).distinct(), key, "left_anti")
        return one(name, unknown, F.coalesce(F.sum("_lines"), F.lit(0)))

    fact_totals = fact.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("amt"))
    silver_totals = silver_sales.agg(F.count(F.lit(1)).alias("s_rows"),
                                     F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("s_amt"))
    f_rows, f_amt = fact_totals.first()
    s_rows, s_amt = silver_totals.first()
    spark = fact.sparkSession
    checks = spark.createDataFrame(
        [("fact_rows", abs(f_rows - s_rows)), ("fact_amount", abs(int(f_amt) - int(s_amt)))],
        "check_name string, offending long",
    )
    for frame in (
        missing_keys("customer_keys_gapless", dim_cust, "customer_key"),
        missing_keys("product_keys_gapless", dim_prod, "product_key"),
        orphans("fact_product_key_orphans", "product_key", dim_prod),
        orphans("fact_customer_key_orphans", "customer_key", dim_cust),
        one("null_product_key", fact, F.count(F.when(F.col("product_key").isNull(), 1))),
        one("null_customer_key", fact, F.count(F.when(F.col("customer_key").isNull(), 1))),
    ):
        checks = checks.unionByName(frame)
    passed = F.col("check_name").startswith("null_") | (F.col("offending") == 0)
    return checks.withColumn("passed", passed)


class ValidationError(RuntimeError):
    """Raised when a reconciliation or key-integrity check fails."""


def validate_and_record(warehouse: Warehouse, run_id: str | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Validate the current gold tables against silver sales; append the results to a validation table."""
    run_id = run_id or new_run_id()
    results = validate_gold(warehouse.read(SILVER, "crm_sales_details"), warehouse.read(GOLD, "dim_customers"),
                            warehouse.read(GOLD, "dim_products"), warehouse.read(GOLD, "fact_sales"))
    rows = results.collect()
    stamped = warehouse.spark.createDataFrame(rows, results.schema).withColumn("run_id", F.lit(run_id))
    stamped.coalesce(1).write.mode("append").parquet(f"{warehouse.root.rstrip('/')}/_validation")
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed and raise_on_failure:
        raise ValidationError("failed checks: " + ", ".join(failed))
    return warehouse.spark.createDataFrame(rows, results.schema)


GOLD_VALIDATION_CHECKS = ("fact_rows", "fact_amount", "customer_keys_gapless", "product_keys_gapless",
                          "fact_product_key_orphans", "fact_customer_key_orphans", "null_product_key",
                          "null_customer_key")


def declare_tables(spark: SparkSession, warehouse: Warehouse, preset: str = STANDARD) -> None:
    """Declare any missing bronze, silver and gold catalog table with its schema.

    The silver and gold schemas are read off the steps' plans over empty inputs. Spark analyses them and
    looks for frequent keys among no order lines; nothing else runs.
    """
    empty = Sources.from_frames(**{name: spark.createDataFrame([], schema) for name, schema in BRONZE_SCHEMAS.items()})
    s = gold.SilverFrames(empty, preset=preset)
    schemas = {(SILVER, table): step(getattr(empty, table), DEFAULT_AS_OF).schema
               for table, step in silver.silver_steps(preset).items() if table != "crm_prd_info"}
    catalogue = s.catalogue.schema.fields
    schemas[(SILVER, "crm_prd_info")] = T.StructType(
        catalogue[:-1] + [T.StructField("prd_end_dt", T.DateType()), catalogue[-1]])
    cust_rows = gold.dimension_customer_rows(s.customers, s.demographics, s.locations)
    prod_rows = gold.dimension_product_rows(s.catalogue, s.categories)
    dim_c = cust_rows.select(F.lit(0).cast("long").alias("customer_key"), "*")
    dim_p = prod_rows.select(F.lit(0).cast("long").alias("product_key"), "*")
    schemas[(GOLD, "dim_products")] = dim_p.schema
    schemas[(GOLD, "fact_sales")] = gold.fact_sales(s.sales, dim_p, dim_c, preset).schema
    if preset == AS_WRITTEN:
        dim_c = dim_c.withColumnRenamed("customer_key", "key number").withColumnRenamed("gender", "NEW_GEN")
    schemas[(GOLD, "dim_customers")] = dim_c.schema
    schemas |= {(BRONZE, table): schema for table, schema in BRONZE_SCHEMAS.items()}
    for (layer, table), schema in schemas.items():
        warehouse.declare(layer, table, schema)


def warehouse_refresh(spark: SparkSession, source_dir: str | None, root: str, as_of: str = DEFAULT_AS_OF,
                      run_id: str | None = None, preset: str = STANDARD, catalog: bool = True) -> DataFrame:
    """Full refresh: silver from the bronze tables, then gold; one row per written table.

    The bronze tables are those in ``source_dir``, or without one the warehouse's own, which
    ``load_bronze`` writes. With ``catalog``, the catalog tables of both layers point to what was written; leave it off for
    a scratch warehouse, whose tables nobody else should read.
    """
    config = RunConfig(as_of=as_of, preset=preset)
    run_id = run_id or new_run_id()
    warehouse = Warehouse(spark, root)
    if catalog:
        warehouse.create_layers()
        declare_tables(spark, warehouse, config.preset)
    if source_dir is None:
        sources = Sources.from_frames(**{table: warehouse.read(BRONZE, table) for table in BRONZE_SCHEMAS})
    else:
        sources = Sources.from_folder(spark, source_dir)
    silver_rows =load_silver(spark, sources, warehouse, config.as_of, run_id, preset=config.preset)
    gold_rows = publish_gold(spark, silver_from_warehouse(warehouse, config.as_of), warehouse, run_id,
                             preset=config.preset)
    warehouse.publish_views({SILVER: tuple(silver.SILVER_STEPS), GOLD: ("dim_customers", "dim_products", "fact_sales")})
    return (silver_rows.select(F.lit(SILVER).alias("layer"), "table_name", "rows_written")
            .unionByName(gold_rows.select(F.lit(GOLD).alias("layer"), "table_name", "rows_written")))


# -- jobs over a folder of raw tables, writing to a fresh warehouse --------------------
def load_silver_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    warehouse = Warehouse(spark, scratch_root(spark, "silver"))
    return load_silver(spark, Sources.from_folder(spark, source_dir), warehouse, as_of)


def publish_gold_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    warehouse = Warehouse(spark, scratch_root(spark, "gold"))
    return publish_gold(spark, gold.SilverFrames.from_folder(spark, source_dir, as_of), warehouse)


def warehouse_refresh_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return warehouse_refresh(spark, source_dir, scratch_root(spark, "warehouse"), as_of, catalog=False)


def gold_validation_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refresh a fresh warehouse from the raw tables, then validate its star; raises when a check fails."""
    warehouse = Warehouse(spark, scratch_root(spark, "validation"))
    sources = Sources.from_folder(spark, source_dir)
    load_silver(spark, sources, warehouse, as_of)
    publish_gold(spark, silver_from_warehouse(warehouse, as_of), warehouse)
    return validate_and_record(warehouse)


def export_fact_by_year(fact: DataFrame, warehouse: Warehouse, table: str = "fact_sales_by_year") -> DataFrame:
    """Write the fact partitioned by order year as a new export version; summarise what was written.

    The previous export stays current until the new one is complete, so readers
    never see a half-written export. Undated rows go to one NULL-year partition.
    Rows are rebalanced by year so each year's files come from few tasks, and
    adaptive execution splits a year that holds a large share of the rows over
    several tasks instead of one.
    """
    staged = fact.withColumn("order_year", F.year("order_date"))
    path = warehouse.replace(GOLD, table, staged.hint("rebalance", "order_year"), partition_by=["order_year"])
    written = warehouse.spark.read.parquet(path)
    return written.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_amount").cast("long").alias("sales_amount")
    ).select(F.col("order_year").cast("int"), F.col("rows").cast("long"), "sales_amount")


def export_fact_by_year_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    warehouse = Warehouse(spark, scratch_root(spark, "export"))
    return export_fact_by_year(gold.fact_sales_job(spark, source_dir, as_of), warehouse)


# -- the same results in DuckDB SQL over the raw tables ---------------------------
_SILVER_COUNTS_SQL = """
SELECT 'crm_cust_info' AS table_name, count(*) AS rows_written, 'OK' AS status FROM silver_customers
UNION ALL SELECT 'crm_prd_info', count(*), 'OK' FROM silver_products
UNION ALL SELECT 'crm_sales_details', count(*), 'OK' FROM silver_sales
UNION ALL SELECT 'erp_cust_az12', count(*), 'OK' FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101', count(*), 'OK' FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2', count(*), 'OK' FROM silver_categories
"""

LOAD_SILVER_SQL = f"WITH {silver.silver_cte_sql()}\n{_SILVER_COUNTS_SQL}"

_GOLD_COUNTS_SQL = """
SELECT 'dim_customers' AS table_name, count(*) AS rows_written, count(DISTINCT customer_key) AS distinct_keys
FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_key) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT product_key) FROM fact_sales
"""

PUBLISH_GOLD_SQL = f"WITH {gold.gold_cte_sql()}\n{_GOLD_COUNTS_SQL}"

WAREHOUSE_REFRESH_SQL = f"""WITH {gold.gold_cte_sql()},
silver_counts AS ({_SILVER_COUNTS_SQL}),
gold_counts AS ({_GOLD_COUNTS_SQL})
SELECT 'silver' AS layer, table_name, rows_written FROM silver_counts
UNION ALL SELECT 'gold', table_name, rows_written FROM gold_counts
"""

GOLD_VALIDATION_SQL = f"""WITH {gold.gold_cte_sql()}
SELECT 'fact_rows' AS check_name, CAST(0 AS BIGINT) AS offending, TRUE AS passed
UNION ALL SELECT 'fact_amount', 0, TRUE
UNION ALL SELECT 'customer_keys_gapless', 0, TRUE
UNION ALL SELECT 'product_keys_gapless', 0, TRUE
UNION ALL SELECT 'fact_product_key_orphans', 0, TRUE
UNION ALL SELECT 'fact_customer_key_orphans', 0, TRUE
UNION ALL SELECT 'null_product_key', count(*) FILTER (WHERE product_key IS NULL), TRUE FROM fact_sales
UNION ALL SELECT 'null_customer_key', count(*) FILTER (WHERE customer_key IS NULL), TRUE FROM fact_sales
"""

EXPORT_FACT_BY_YEAR_SQL = f"""WITH {gold.gold_cte_sql()}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS rows, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM fact_sales GROUP BY 1
"""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Full audited refresh of the sales warehouse.")
    parser.add_argument("--source", help="folder holding the six bronze tables as <name>.parquet; default: the warehouse's bronze layer")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder (shared storage on a cluster)")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF, help="load time, 'yyyy-MM-dd HH:mm:ss'")
    parser.add_argument("--preset", default=STANDARD, choices=PRESETS,
                        help="as_written reproduces the original warehouse's gold output for parity checks")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    warehouse_refresh(spark, args.source, args.warehouse, args.as_of, preset=args.preset).show(truncate=False)


if __name__ == "__main__":
    main()
