"""Parquet tables: one declared-schema reader per table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, row_key: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``row_key`` the frame gains ``row_key``: file path within the table and row position,
    a stable identity for rows that are otherwise identical (repeated survey
    rows), used to derive ids that do not change between runs.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
    if row_key:
        df = df.withColumn(
            "row_key",
            F.concat_ws(":", F.substring_index("_metadata.file_path", f"/{name}.parquet", -1), F.col("_metadata.row_index").cast("string")))
    return df


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read a table folder or file as a stream of new files, with its declared schema."""
    path = table_path(tables_dir, name)
    # A single-file table is addressed through a glob so the file source treats
    # its folder as the base path.
    base, _, leaf = path.rpartition("/")
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base}/{{{leaf}}}")
