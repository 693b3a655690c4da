"""Which table versions are superseded long enough to be removed.

Every successful load makes a new version of its table, and readers may still use the one before. A version can go once its
successor is older than a grace period; the current version never can. Nothing is deleted here: the
folders are listed for whoever owns the storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, as_of_text, as_of_timestamp
from strata.operators.sequence import next_in_group
from strata.sources.storage import Warehouse
from strata.sources.tables import read_source

GRACE_DAYS = 30


def loaded_versions(audit: DataFrame, as_of: str = DEFAULT_AS_OF, grace_days: int = GRACE_DAYS) -> DataFrame:
    """One row per version that a past load made: when it was superseded, and whether it may be removed.

    A source's loads are put in order across tasks, as a source may have any number of them.
    """
    made = audit.filter(F.col("status") == "LOADED").select("run_id", "source", "started", "rows_loaded")
    ordered = next_in_group(made, F.col("source"), [F.col("started").asc(), F.col("run_id").asc()], "started", "superseded_at")
    oldest = as_of_timestamp(as_of) - F.expr(f"INTERVAL {grace_days} DAYS")
    return ordered.withColumn("removable", F.coalesce(F.col("superseded_at") < oldest, F.lit(False))).select(
        "run_id", "source", "started", "rows_loaded", "superseded_at", "removable")


def removable_folders(warehouse: Warehouse, layer: str, table: str, as_of: str, grace_days: int = GRACE_DAYS) -> list[str]:
    """Folders of a warehouse table that no reader needs: its parts from before a full version older than the grace period."""
    oldest = datetime.fromisoformat(as_of_text(as_of)).replace(tzinfo=timezone.utc).timestamp() - grace_days * 86400
    commits = warehouse.commits(layer, table)  # oldest first
    replaced = [c["committed_ns"] for c in commits if (c["kind"] or "replace") == "replace" and c["committed_ns"] < oldest * 1e9]
    return [c["path"] for c in commits if replaced and c["committed_ns"] < replaced[-1]]


def table_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_versions(read_source(spark, source_dir, "load_audit"))


TABLE_VERSIONS_SQL = f"""
SELECT run_id, source, started, rows_loaded, superseded_at,
       coalesce(superseded_at < TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL {GRACE_DAYS} DAY, false) AS removable
FROM (SELECT *, lead(started) OVER (PARTITION BY source ORDER BY started, run_id) AS superseded_at FROM load_audit WHERE status = 'LOADED') v
"""
