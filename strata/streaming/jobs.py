"""Structured Streaming versions of the warehouse loads and aggregates.

Each job reads a table as a stream, keeps its progress in a checkpoint folder
and writes through ``foreachBatch`` into the versioned table store, committing
each micro-batch under the stream's own id, which its checkpoint keeps, and its
batch id. A batch that is executed again after a failure finds its commit and writes
nothing, so output is exactly once across restarts. Streams with checkpoints of their
own may feed the same tables: each adds its lines to those of the others. ``run`` drives a query with the available-now trigger: it processes
everything that has arrived, in as many micro-batches as the source limits
allow, and stops.

State stays bounded where the data allows it: daily totals hold one row per
calendar day, the weekly windows are closed by a watermark. Per-order totals
must remember every order ever seen, which is what the state store (RocksDB on a
cluster) is for; exact de-duplication looks into the lines it has written. Tables keyed by order or customer are
kept as append-only change tables read newest-row-per-key, so a micro-batch
writes only what it changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from strata.config import BRONZE, BRONZE_SCHEMAS, DEFAULT_AS_OF, SILVER
from strata.operators.dedup import keep_first
from strata.plans import silver
from strata.session import scratch_root
from strata.sources import extract
from strata.sources.storage import Warehouse
from strata.streaming.sources import stored_table_stream

STREAM_TABLES = {
    "daily_totals": "sales_daily_totals",
    "order_totals": "sales_order_totals",
    "customer_state": "crm_cust_info_stream_state",
    "quarantine": "stream_rejected_lines",
    "distinct_sales": "crm_sales_details_distinct",
}


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input with the given writer, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _stream_id(batch: DataFrame) -> str:
    """The id of the stream that a micro-batch belongs to, the same after a restart from its checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _version(batch: DataFrame, batch_id: int) -> str:
    return f"{batch_id:012d}-{_stream_id(batch)}"


def _summed_over_streams(totals: DataFrame, key: str) -> DataFrame:
    return totals.groupBy(key).agg(*[F.sum(c).cast("long").alias(c) for c in ("lines", "quantity", "sales_amount")])


# -- daily sales totals ---------------------------------------------------------------
def daily_sales_totals(stream: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lines, quantity and repaired revenue per parsed order date (one row for NULL dates)."""
    return silver.silver_sales(stream, as_of).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("sls_quantity").cast("long").alias("quantity"),
        F.sum("sls_sales").cast("long").alias("sales_amount"))


def maintain_daily_sales_totals(stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Keep the daily totals table current; every line counts, however late it arrives.

    The aggregate runs in complete mode: its state has one row per calendar day,
    and each micro-batch publishes the whole (small) table as a new version, with
    one row per day and stream.
    """
    table = STREAM_TABLES["daily_totals"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = _stream_id(batch)
        totals = batch.withColumn("_stream", F.lit(own))
        if warehouse.exists(SILVER, table):
            totals = totals.unionByName(warehouse.read(SILVER, table).filter(F.col("_stream") != own))
        warehouse.replace(SILVER, table, totals, version=_version(batch, batch_id))

    run(daily_sales_totals(stream, as_of).writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return _summed_over_streams(warehouse.read(SILVER, table), "order_date")


# -- per-order totals -----------------------------------------------------------------
def order_totals(stream: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lines, quantity and revenue per trimmed order number (NULL numbers left out)."""
    cleaned = silver.silver_sales(stream, as_of).filter(F.col("sls_ord_num").isNotNull())
    return cleaned.groupBy(F.trim("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("sls_quantity").cast("long").alias("quantity"),
        F.sum("sls_sales").cast("long").alias("sales_amount"))


def maintain_order_totals(stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Keep per-order totals current; an order whose lines arrive late is updated.

    The running totals live in the streaming state store; each micro-batch
    emits only the orders it changed (update mode) and appends them, tagged with
    the batch id, to a change table. Appending costs the size of the batch, not
    of the table; the current totals are the newest row per order
    (``current_order_totals``), and ``compact_order_totals`` folds the changes
    into one version when the change table grows.
    """
    table = STREAM_TABLES["order_totals"]

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("_batch", F.lit(batch_id).cast("long")).withColumn("_stream", F.lit(_stream_id(batch)))
        warehouse.append(SILVER, table, changed, _version(batch, batch_id))

    run(order_totals(stream, as_of).writeStream.outputMode("update").foreachBatch(append_changes), checkpoint)
    return current_order_totals(warehouse)


_ORDER_TOTALS_SCHEMA = "order_number string, lines long, quantity long, sales_amount long, _batch long, _stream string"


def current_order_totals(warehouse: Warehouse) -> DataFrame:
    """The newest totals of every order from the change table (one row per order), added up over the streams that feed it."""
    changes = warehouse.read_appended(SILVER, STREAM_TABLES["order_totals"], _ORDER_TOTALS_SCHEMA)
    return _summed_over_streams(keep_first(changes, ["_stream", "order_number"], [F.col("_batch").desc()]), "order_number")


def compact_order_totals(warehouse: Warehouse) -> str:
    """Write the current totals as one version of the compacted table; returns its folder."""
    return warehouse.replace(SILVER, STREAM_TABLES["order_totals"] + "_compacted", current_order_totals(warehouse))


# -- newest customer record -------------------------------------------------------------
def maintain_customer_latest(stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Upsert arriving customer records: a record replaces the stored one only when it ranks above it.

    Each micro-batch appends its best raw record per id (idempotent per batch
    id). Because "best record" is an associative choice, the newest cleaned
    record of every customer is the best of the appended records, whatever the
    arrival order; ``current_customers`` computes it with a group-limited
    window, so a micro-batch never rewrites the whole table.
    """
    table = STREAM_TABLES["customer_state"]

    def append_best(batch: DataFrame, batch_id: int) -> None:
        warehouse.append(SILVER, table, keep_first(batch, ["cst_id"], silver.customer_order()), _version(batch, batch_id))

    run(stream.writeStream.foreachBatch(append_best), checkpoint)
    return current_customers(warehouse, as_of)


def current_customers(warehouse: Warehouse, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned newest record per customer id from the appended batches."""
    appended = warehouse.read_appended(SILVER, STREAM_TABLES["customer_state"], BRONZE_SCHEMAS["crm_cust_info"])
    return silver.silver_customers(appended, as_of)


# -- exact de-duplication ---------------------------------------------------------------
def deduplicate_sales(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Write each distinct raw order line once, however long ago its copy arrived.

    The lines written so far are the memory of what was seen: a micro-batch is grouped together with them over all columns
    (NULLs equal), and groups without a written line are new. Nothing is kept in a state store, which would handle line by
    line and hold every line in memory. Each micro-batch reads the written lines once, so large ones are cheaper than many small ones.
    """
    warehouse, schema = Warehouse(stream.sparkSession, sink), BRONZE_SCHEMAS["crm_sales_details"]
    table = STREAM_TABLES["distinct_sales"]

    def write_new(batch: DataFrame, batch_id: int) -> None:
        written = warehouse.read_appended(BRONZE, table, schema).withColumn("_written", F.lit(True))
        lines = batch.withColumn("_written", F.lit(False)).unionByName(written)
        new = lines.groupBy(*schema.names).agg(F.max("_written").alias("_written")).where(~F.col("_written")).drop("_written")
        warehouse.append(BRONZE, table, new, _version(batch, batch_id))

    run(stream.writeStream.foreachBatch(write_new), checkpoint)
    return warehouse.read_appended(BRONZE, table, schema)


# -- delivery ingest ---------------------------------------------------------------------
def ingest_delivery(stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> DataFrame:
    """Judge arriving delivery lines; append accepted rows to their bronze tables and rejects to a quarantine.

    Returns accepted and rejected line counts per source, read back from what
    was written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = extract.judge_lines(batch).persist()
        try:
            for table in BRONZE_SCHEMAS:
                warehouse.append(BRONZE, table, extract.accepted_rows(judged, table, keep=("source",)),
                                 _version(batch, batch_id))
            warehouse.append(BRONZE, STREAM_TABLES["quarantine"], extract.rejected_lines(judged), _version(batch, batch_id))
        finally:
            judged.unpersist()

    run(stream.writeStream.foreachBatch(write), checkpoint)
    accepted = None
    for table, schema in BRONZE_SCHEMAS.items():
        with_source = T.StructType(schema.fields + [T.StructField("source", T.StringType())])
        rows = warehouse.read_appended(BRONZE, table, with_source)
        counted = rows.groupBy("source").agg(F.count(F.lit(1)).alias("accepted"))
        accepted = counted if accepted is None else accepted.unionByName(counted)
    quarantine_schema = "file string, line_no long, source string, reason string, line string"
    rejected = warehouse.read_appended(BRONZE, STREAM_TABLES["quarantine"], quarantine_schema).groupBy("source").agg(
        F.count(F.lit(1)).alias("rejected"))
    return accepted.join(rejected, "source", "full").select(
        "source", F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))


# -- weekly windows with a watermark ---------------------------------------------------------
def weekly_sales_windows(stream: DataFrame, lateness: str = "14 days", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue per week of order date; a week closes once the watermark passes it, later lines drop."""
    timed = silver.silver_sales(stream, as_of).filter(F.col("sls_order_dt").isNotNull()).withColumn(
        "event_time", F.col("sls_order_dt").cast("timestamp"))
    return (timed.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "7 days", startTime="4 days").alias("w"))
            .agg(F.count(F.lit(1)).cast("long").alias("lines"), F.sum("sls_sales").cast("long").alias("sales_amount"))
            .select(F.col("w.start").cast("date").alias("week_start"), F.col("w.end").cast("date").alias("week_end"),
                    "lines", "sales_amount"))


def close_weekly_windows(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "14 days") -> DataFrame:
    """Append each week to the sink once it is closed; returns the closed weeks written so far."""
    run(weekly_sales_windows(stream, lateness).writeStream.outputMode("append").format("parquet").option("path", sink),
        checkpoint)
    return stream.sparkSession.read.schema(
        "week_start date, week_end date, lines long, sales_amount long").parquet(sink)


# -- jobs over a folder of raw tables ------------------------------------------------------
def _job(spark: SparkSession, purpose: str) -> tuple[Warehouse, Callable[[str], str]]:
    root = scratch_root(spark, purpose)
    return Warehouse(spark, root), lambda name: f"{root}/_streams/{name}"


def stream_daily_sales_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse, place = _job(spark, "stream-daily")
    stream = stored_table_stream(spark, source_dir, "crm_sales_details")
    return maintain_daily_sales_totals(stream, warehouse, place("checkpoint"))


def stream_order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse, place = _job(spark, "stream-orders")
    stream = stored_table_stream(spark, source_dir, "crm_sales_details")
    return maintain_order_totals(stream, warehouse, place("checkpoint"))


def stream_customer_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse, place = _job(spark, "stream-customers")
    stream = stored_table_stream(spark, source_dir, "crm_cust_info")
    return maintain_customer_latest(stream, warehouse, place("checkpoint"))


def stream_sales_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, place = _job(spark, "stream-dedup")
    stream = stored_table_stream(spark, source_dir, "crm_sales_details")
    return deduplicate_sales(stream, place("distinct_sales"), place("checkpoint"))


def stream_delivery_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse, place = _job(spark, "stream-ingest")
    stream = stored_table_stream(spark, source_dir, "extract_lines")
    return ingest_delivery(stream, warehouse, place("checkpoint"))


def stream_weekly_sales_watermark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, place = _job(spark, "stream-weekly")
    stream = stored_table_stream(spark, source_dir, "crm_sales_details")
    return close_weekly_windows(stream, place("weekly"), place("checkpoint"))


# -- the same final results in DuckDB SQL over the raw tables ------------------------------
STREAM_DAILY_SALES_TOTALS_SQL = f"""WITH {silver.silver_cte_sql()}
SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM silver_sales GROUP BY sls_order_dt
"""

STREAM_ORDER_TOTALS_SQL = f"""WITH {silver.silver_cte_sql()}
SELECT trim(sls_ord_num, ' ') AS order_number, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY 1
"""

STREAM_CUSTOMER_LATEST_SQL = silver.SILVER_CUSTOMERS_SQL

STREAM_SALES_DEDUP_SQL = "SELECT DISTINCT * FROM crm_sales_details"

STREAM_DELIVERY_INGEST_SQL = f"""WITH {extract.JUDGED_LINES_CTE_SQL}
SELECT source, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(reason) AS rejected
FROM judged GROUP BY source
"""
