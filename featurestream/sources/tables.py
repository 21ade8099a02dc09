"""Landed Parquet tables, read with their fixed schemas.

A table ``name`` lives at ``<tables_dir>/<name>.parquet``. Reading with the
declared schema keeps the plan free of inference and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from featurestream.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other problem is raised: a damaged table must not pass for an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of the Parquet files of table ``name`` landing in ``folder``.

    New files are picked up as they land; the stream's checkpoint remembers
    which were consumed. ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_landed_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of the landed table ``name`` of a table folder.

    The table is one file or a folder of part files. A stream's path must not
    be a plain file, so it is given as a pattern that only the table matches.
    """
    pattern = table_path(tables_dir, name)[:-1] + "[t]"
    return read_table_stream(spark, pattern, name, max_files_per_trigger)
