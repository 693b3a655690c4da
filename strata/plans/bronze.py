"""Bronze layer: load a raw CSV delivery into six typed tables, with a quarantine and an audit.

The delivery is judged once, in one map-only pass that stores the lines by table
and outcome. Each table is then written from its own lines alone, and counts and
tables come from the same parse, also after a lost executor. A source with more than ``max_rejects`` rejected
lines loads nothing and keeps its previous table; every source gets an audit
row, and the load raises afterwards when any source failed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import BRONZE, BRONZE_SCHEMAS, RunConfig
from strata.session import scratch_root
from strata.sources import extract
from strata.sources.storage import Warehouse, new_run_id, now_text
from strata.sources.tables import read_source

QUARANTINE_TABLE = "rejected_lines"


class BronzeLoadError(RuntimeError):
    """Raised after auditing when at least one source failed to load."""


def load_summary(counts: DataFrame, max_rejects: int | None = 10) -> DataFrame:
    """One row per source from its line counts: lines read, rows loaded, lines rejected and LOADED or FAILED."""
    failed = F.lit(False) if max_rejects is None else F.col("rows_rejected") > max_rejects
    return counts.select(
        "source",
        F.col("rows_read").cast("long").alias("rows_read"),
        F.when(failed, F.lit(0)).otherwise(F.col("rows_read") - F.col("rows_rejected")).cast("long").alias("rows_loaded"),
        F.col("rows_rejected").cast("long").alias("rows_rejected"),
        F.when(failed, "FAILED").otherwise("LOADED").alias("status"),
    )


def load_bronze(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, config: RunConfig = RunConfig(),
                run_id: str | None = None, raise_on_failure: bool = True, empty_missing: bool = False) -> DataFrame:
    """Load every source of a delivery; returns the per-source summary.

    The tables don't depend on each other, so they are written at the same time. With ``empty_missing``, tables that no
    file of the delivery feeds become empty instead of keeping what they held.
    """
    run_id = run_id or new_run_id()
    staged = extract.StagedDelivery(lines)
    counts = staged.counts().collect()  # one row per source: a handful of rows
    summary = load_summary(spark.createDataFrame(counts, "source string, table_name string, rows_read long, "
                                                         "rows_rejected long"), config.max_rejects)
    outcome = {r["source"]: r for r in summary.collect()}
    sources = {r["table_name"]: r["source"] for r in counts}

    def write(table: str) -> tuple[int, str, str, str | None]:
        started, rejected = now_text(), outcome[sources[table]]["rows_rejected"]
        if outcome[sources[table]]["status"] == "FAILED":
            return 0, started, now_text(), f"{rejected} rejected lines exceed the limit of {config.max_rejects}"
        try:
            _, written = warehouse.replace_counted(BRONZE, table, staged.accepted(table))
            return written, started, now_text(), None
        except Exception as exc:  # the previous version stays current
            return 0, started, now_text(), str(exc)

    failures = []
    with ThreadPoolExecutor(len(BRONZE_SCHEMAS)) as pool:
        results = dict(zip(sorted(sources), pool.map(write, sorted(sources))))
    for table, (written, started, ended, error) in results.items():
        rejected = outcome[sources[table]]["rows_rejected"]
        warehouse.audit(run_id, BRONZE, table, written, rejected, started, ended, "LOADED" if error is None else "FAILED", error)
        if error is not None:
            failures.append(f"{sources[table]}: {error}")
    for table in set(BRONZE_SCHEMAS) - set(sources) if empty_missing else ():
        started = now_text()
        warehouse.replace(BRONZE, table, spark.createDataFrame([], BRONZE_SCHEMAS[table]))
        warehouse.audit(run_id, BRONZE, table, 0, 0, started, now_text(), "LOADED")
    warehouse.replace(BRONZE, QUARANTINE_TABLE, staged.rejected())
    warehouse.flush_audit()
    if failures and raise_on_failure:
        raise BronzeLoadError("; ".join(failures))
    return summary


def load_delivery_folder(spark: SparkSession, folder: str, warehouse_root: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Load delivery CSV files from a folder into the warehouse's bronze tables."""
    return load_bronze(spark, extract.read_delivery_folder(spark, folder), Warehouse(spark, warehouse_root), config)


def load_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivery in ``extract_lines`` into a fresh warehouse; return the load summary."""
    warehouse = Warehouse(spark, scratch_root(spark, "bronze"))
    lines = read_source(spark, source_dir, "extract_lines")
    return load_bronze(spark, lines, warehouse, raise_on_failure=False)


def bronze_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery line that cannot load, with the reason."""
    return extract.rejected_lines(extract.judge_lines(read_source(spark, source_dir, "extract_lines")))


LOAD_BRONZE_SQL = f"""WITH {extract.JUDGED_LINES_CTE_SQL},
counted AS (
    SELECT source, 1 AS data, reason FROM judged
    UNION ALL
    SELECT source, NULL, NULL FROM ({extract.HEADER_SOURCES_SQL}) headers
)
SELECT source,
       count(data) AS rows_read,
       CASE WHEN count(reason) > 10 THEN 0 ELSE count(data) - count(reason) END AS rows_loaded,
       count(reason) AS rows_rejected,
       CASE WHEN count(reason) > 10 THEN 'FAILED' ELSE 'LOADED' END AS status
FROM counted GROUP BY source
"""

BRONZE_REJECTS_SQL = extract.BRONZE_REJECTS_SQL


def main(argv: list[str] | None = None) -> None:
    import argparse

    from strata.session import build_session

    parser = argparse.ArgumentParser(description="Load a folder of delivery CSV files into the bronze tables.")
    parser.add_argument("--delivery", required=True, help="folder holding source_crm/ and source_erp/ CSV files")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder (shared storage on a cluster)")
    parser.add_argument("--max-rejects", type=int, default=10)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    load_delivery_folder(spark, args.delivery, args.warehouse, RunConfig(max_rejects=args.max_rejects)).show(truncate=False)


if __name__ == "__main__":
    main()
