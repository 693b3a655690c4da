"""Read the raw source tables of one delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.config import SOURCE_TABLES


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """The six bronze inputs of a warehouse run.

    Tables are opened on first use, so a job touching one table does not list
    and read the schemas of the other five.
    """

    def __init__(self, frames: dict[str, DataFrame] | None = None, spark: SparkSession | None = None,
                 source_dir: str | None = None):
        self._frames = dict(frames or {})
        self._spark = spark
        self._source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._spark is None:
                raise AttributeError(f"no frame given for {name}")
            self._frames[name] = read_source(self._spark, self._source_dir, name)
        return self._frames[name]

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Sources:
        return cls(spark=spark, source_dir=source_dir)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Sources:
        return cls(frames=frames)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_TABLES}
