"""History of bronze loads, from the audit of past runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_source


def _second_of_day(time: str) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def load_history(audit: DataFrame) -> DataFrame:
    """Per run and source: lines read, loaded and rejected, seconds taken, and what the table holds since.

    Every load is a full refresh, so a table holds the rows of its latest successful load. Runs are
    ordered within a day, and days within a source, which the calendar bounds: no task gets all runs
    of one source.
    """
    in_day = Window.partitionBy("source", "_day").orderBy("started", "run_id")
    runs = audit.withColumn("_day", F.to_date("started")).withColumn("_n", F.row_number().over(in_day))
    days = runs.groupBy("source", "_day").agg(
        F.count(F.lit(1)).alias("_runs"), F.max(F.when(F.col("status") == "LOADED", F.struct("_n", "rows_loaded"))).alias("_last"))
    earlier = Window.partitionBy("source").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_runs").over(earlier), F.lit(0)))
    last = F.when(F.col("_last").isNotNull(), F.struct((F.col("_before") + F.col("_last._n")).alias("at"), F.col("_last.rows_loaded").alias("rows")))
    days = days.withColumn("_at_end", last).select("source", "_day", "_before", F.max("_at_end").over(earlier).alias("_carried"))

    placed = runs.join(days, ["source", "_day"]).withColumn("_at", F.col("_before") + F.col("_n"))
    own = F.when(F.col("status") == "LOADED", F.struct(F.col("_at").alias("at"), F.col("rows_loaded").alias("rows")))
    placed = placed.withColumn("_own", own).withColumn("_load", F.coalesce(F.max("_own").over(in_day), "_carried"))
    seconds = F.datediff("ended", "started").cast("long") * 86400 + _second_of_day("ended") - _second_of_day("started")
    return placed.select(
        "run_id", "source", "started", seconds.alias("seconds"), "rows_read", "rows_loaded", "rows_rejected",
        F.when(F.col("rows_read") != 0, F.col("rows_rejected") / F.col("rows_read")).alias("reject_share"), "status",
        F.col("_load.rows").alias("table_rows"), (F.col("_at") - F.col("_load.at")).alias("runs_since_load"))


def load_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_history(read_source(spark, source_dir, "load_audit"))


LOAD_HISTORY_SQL = """
WITH runs AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY started, run_id) AS pos FROM load_audit),
placed AS (SELECT *, max(CASE WHEN status = 'LOADED' THEN pos END) OVER (PARTITION BY source ORDER BY pos) AS load_pos FROM runs)
SELECT p.run_id, p.source, p.started, date_diff('second', date_trunc('second', p.started), date_trunc('second', p.ended)) AS seconds,
       p.rows_read, p.rows_loaded, p.rows_rejected, CASE WHEN p.rows_read <> 0 THEN p.rows_rejected / p.rows_read END AS reject_share,
       p.status, l.rows_loaded AS table_rows, p.pos - p.load_pos AS runs_since_load
FROM placed p LEFT JOIN runs l ON l.source = p.source AND l.pos = p.load_pos
"""
