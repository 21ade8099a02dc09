"""Reading tables for the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurestream.session import new_run_dir, settle

__all__ = ["read", "settle", "unused", "written"]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, with whatever columns it has."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame as a table, whose size Spark knows when it chooses how to join it."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.parquet(path)


def unused(frame: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name
