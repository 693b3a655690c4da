"""Streaming sources: files landing in a folder, read as an unbounded table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.config import BRONZE_SCHEMAS

EXTRACT_LINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def schema_of(table: str) -> T.StructType:
    return EXTRACT_LINE_SCHEMA if table == "extract_lines" else BRONZE_SCHEMAS[table]


def stored_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``<folder>/<table>.parquet`` as a stream, be it one file or a folder of part files."""
    return spark.readStream.schema(schema_of(table)).parquet(f"{folder}/{table}[.]parquet")


def table_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of one table arriving in ``folder`` (those matching ``file_glob``).

    The schema is declared, never inferred, so a stream starts the same way on
    an empty folder. ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema_of(table)).option("pathGlobFilter", file_glob or f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
