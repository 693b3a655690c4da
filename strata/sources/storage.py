"""A warehouse of versioned Parquet tables with commit records and an audit log.

Parquet has no transactions and a failed ``INSERT OVERWRITE`` deletes the old
files. Each write therefore goes to a new version folder; only after the write
has succeeded is a commit record added that points at it. Readers follow the
newest commit, so they see either the previous table or the new one, never a
half-written mix, and a failed or stopped run leaves the previous version
readable. Everything goes through Spark readers and writers, so the warehouse
root can be any shared file system the cluster can reach.

Layout under the warehouse root::

    <layer>/<table>/v_<version>/...       data of one version
    <layer>/<table>/_commits/<version>/   one-row JSON commit record
    <layer>/_commits/<version>/           one record that commits several tables at once
    _audit/                               load audit rows (append only)
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import BRONZE, GOLD, SILVER

_COMMIT_SCHEMA = "version string, path string, committed_ns long, kind string"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _now_text() -> str:
    return time.strftime("%Y-%m-%d %H:%M:%S")


@dataclass
class Warehouse:
    """Versioned tables under one root folder."""

    spark: SparkSession
    root: str
    layers: tuple[str, ...] = field(default=(BRONZE, SILVER, GOLD))
    _written: dict = field(default_factory=dict, repr=False)
    _pending_audit: list = field(default_factory=list, repr=False)
    _catalog: bool = field(default=False, repr=False)

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def create_layers(self) -> None:
        """Declare one catalog namespace per layer, located under the warehouse root (idempotent).

        From then on every committed version is also published as the catalog
        table ``<layer>.<table>``, repointed with ``ALTER TABLE ... SET LOCATION``.
        """
        for layer in self.layers:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{self.root.rstrip('/')}/{layer}'")
        self._catalog = True

    def declare(self, layer: str, table: str, schema: T.StructType) -> None:
        """Make sure the catalog table ``<layer>.<table>`` exists (after ``create_layers``).

        A table with no committed version is declared with its schema over a
        folder that its first version will replace; it reads as empty until
        then, and nothing is written to declare it.
        """
        if not self._catalog:
            return
        parts = self._current_parts(layer, table)
        name = f"{layer}.{table}"
        if parts:
            self._publish(layer, table, parts)
        elif not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(name, path=f"{self.table_dir(layer, table)}/v_declared", source="parquet",
                                           schema=schema)

    def _publish(self, layer: str, table: str, parts: list[str]) -> None:
        """Let the catalog's ``<layer>.<table>`` show all current parts: a table over one folder, or a view over several."""
        if len(parts) == 1:
            return self._register(layer, table, parts[0])
        columns = self.spark.read.parquet(parts[-1]).schema.fields
        selects = []
        for part in parts:
            own = set(self.spark.read.parquet(part).columns)
            chosen = [f"`{c.name}`" if c.name in own else f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in columns]
            selects.append(f"SELECT {', '.join(chosen)} FROM parquet.`{part}`")
        if not self._is_view(layer, table):
            self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")  # its files stay
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS {' UNION ALL '.join(selects)}")

    def _is_view(self, layer: str, table: str) -> bool:
        name = f"{layer}.{table}"
        return self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType == "VIEW"

    def _register(self, layer: str, table: str, path: str) -> None:
        name = f"{layer}.{table}"
        if self._is_view(layer, table):
            self.spark.sql(f"DROP VIEW {name}")
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    # -- writing ---------------------------------------------------------
    def replace(self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None,
                version: str | None = None, known_new: bool = False) -> str:
        """Write ``df`` as a new version and commit it; returns the version folder.

        The commit record is written only after the data write succeeded, so a
        failure keeps the previous version current. With an explicit ``version``
        the call is idempotent: when that version is already committed nothing
        is written again (a re-executed streaming batch, a restarted job).
        ``known_new`` skips that lookup when the caller has just listed the
        committed versions itself.
        """
        if version is not None and not known_new:
            existing = self._commit_path(layer, table, version)
            if existing is not None:
                return existing
        version = version or f"{time.time_ns():020d}"
        path = self.write_version(layer, table, df, partition_by, version)
        self._commit(layer, table, version, path, "replace")
        self._written[(layer, table)] = path
        if self._catalog:
            self._register(layer, table, path)
        return path

    def write_version(self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None,
                      version: str | None = None) -> str:
        """Write ``df`` to a new version folder that no reader sees until it is committed."""
        path = f"{self.table_dir(layer, table)}/v_{version or f'{time.time_ns():020d}'}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit_together(self, layer: str, paths: dict[str, str], appended: Collection[str] = ()) -> None:
        """Make written versions of several tables of one layer current at once, with a single record.

        Those of ``appended`` tables are added to the current parts, the others replace them.
        """
        version, now = f"{time.time_ns():020d}", time.time_ns()
        rows = [(table, version, path, now, "append" if table in appended else "replace") for table, path in paths.items()]
        self.spark.createDataFrame(rows, f"table string, {_COMMIT_SCHEMA}").coalesce(1).write.mode("errorifexists").json(
            f"{self.root.rstrip('/')}/{layer}/_commits/{version}")
        for table, path in paths.items():
            if table in appended:
                self._written.pop((layer, table), None)
            else:
                self._written[(layer, table)] = path
            if self._catalog:
                self._publish(layer, table, self._current_parts(layer, table))

    def replace_counted(self, layer: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, int]:
        """``replace`` that also returns the number of rows written, counted during the write itself."""
        observation = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        path = self.replace(layer, table, df.observe(observation, F.count(F.lit(1)).alias("rows")), partition_by)
        return path, int(observation.get["rows"])

    def append(self, layer: str, table: str, df: DataFrame, version: str) -> str:
        """Add ``df`` as one committed part of the table (idempotent per version); ``read`` returns all parts."""
        existing = self._commit_path(layer, table, version)
        if existing is not None:
            return existing
        path = self.write_version(layer, table, df, version=version)
        self._commit(layer, table, version, path, "append")
        self._written.pop((layer, table), None)
        if self._catalog:
            self._publish(layer, table, self._current_parts(layer, table))
        return path

    def _commit(self, layer: str, table: str, version: str, path: str, kind: str) -> None:
        record = self.spark.createDataFrame([(version, path, time.time_ns(), kind)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.table_dir(layer, table)}/_commits/{version}")

    def _commits(self, layer: str, table: str) -> DataFrame | None:
        found = None
        for folder in (self.table_dir(layer, table), f"{self.root.rstrip('/')}/{layer}"):
            try:
                records = self.spark.read.schema(f"table string, {_COMMIT_SCHEMA}").json(f"{folder}/_commits/*")
            except AnalysisException:  # nothing committed there yet
                continue
            records = records.where(F.coalesce("table", F.lit(table)) == table).drop("table")
            found = records if found is None else found.unionByName(records)
        return found

    def _commit_path(self, layer: str, table: str, version: str) -> str | None:
        commits = self._commits(layer, table)
        if commits is None:
            return None
        found = commits.filter(F.col("version") == version).select("path").limit(1).collect()
        return found[0]["path"] if found else None

    def publish_views(self, tables: dict[str, tuple[str, ...]]) -> None:
        """Name the current version of each table as a temporary view ``<layer>_<table>``."""
        for layer, names in tables.items():
            for table in names:
                self.read(layer, table).createOrReplaceTempView(f"{layer}_{table}")

    # -- reading ---------------------------------------------------------
    def current_path(self, layer: str, table: str) -> str | None:
        """Folder of the newest committed version, or None when the table has none.

        A version this object committed itself is known without reading the
        commit records again.
        """
        if (layer, table) in self._written:
            return self._written[(layer, table)]
        commits = self._commits(layer, table)
        if commits is None:
            return None
        newest = commits.orderBy(F.col("committed_ns").desc(), F.col("version").desc()).limit(1).collect()
        return newest[0]["path"] if newest else None

    def _current_parts(self, layer: str, table: str) -> list[str]:
        """Folders of the last full version and of all parts appended since."""
        if (layer, table) in self._written:
            return [self._written[(layer, table)]]
        commits = self._commits(layer, table)
        if commits is None:
            return []
        full = commits.where(F.coalesce("kind", F.lit("replace")) == "replace").agg(F.max("committed_ns")).first()[0] or 0
        return [r["path"] for r in commits.where(F.col("committed_ns") >= full).orderBy("committed_ns").select("path").collect()]

    def committed_versions(self, layer: str, table: str) -> list[str]:
        """Version names of all commits of a table, oldest first."""
        commits = self._commits(layer, table)
        if commits is None:
            return []
        return [r["version"] for r in commits.orderBy("committed_ns", "version").select("version").collect()]

    def commits(self, layer: str, table: str) -> list:
        """Version, path, time and kind of all commits of a table, oldest first."""
        found = self._commits(layer, table)
        return [] if found is None else found.orderBy("committed_ns", "version").collect()

    def read_appended(self, layer: str, table: str, schema) -> DataFrame:
        """All committed parts of an append-only table (empty when there are none)."""
        commits = self._commits(layer, table)
        paths = [r["path"] for r in commits.select("path").collect()] if commits is not None else []
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        paths = self._current_parts(layer, table)
        if not paths:
            raise FileNotFoundError(f"table {layer}.{table} has no committed version under {self.root}")
        if len(paths) == 1:
            return self.spark.read.parquet(paths[0])
        # Later parts may have columns that earlier ones lack, never fewer.
        return self.spark.read.schema(self.spark.read.parquet(paths[-1]).schema).parquet(*paths)

    # -- auditing --------------------------------------------------------
    def audit(self, run_id: str, layer: str, table: str, rows_written: int | None, rows_rejected: int | None,
              started_at: str, ended_at: str, status: str, error: str | None = None, flush: bool = False) -> None:
        """Record one audit row; rows are written in one append by ``flush_audit`` (at once for failures)."""
        self._pending_audit.append((run_id, layer, table, rows_written, rows_rejected, started_at, ended_at, status,
                                    error))
        if flush or status != "OK" and status != "LOADED":
            self.flush_audit()

    def flush_audit(self) -> None:
        """Append the recorded audit rows to the audit table."""
        if not self._pending_audit:
            return
        text_schema = "run_id string, layer string, table_name string, rows_written long, rows_rejected long, " \
                      "started_at string, ended_at string, status string, error string"
        frame = self.spark.createDataFrame(self._pending_audit, text_schema).select(
            "run_id", "layer", "table_name", "rows_written", "rows_rejected",
            F.col("started_at").cast("timestamp_ntz").alias("started_at"),
            F.col("ended_at").cast("timestamp_ntz").alias("ended_at"), "status", "error",
        )
        frame.coalesce(1).write.mode("append").parquet(f"{self.root.rstrip('/')}/_audit")
        self._pending_audit = []

    def audit_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(f"{self.root.rstrip('/')}/_audit")
        except AnalysisException:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)


now_text = _now_text
