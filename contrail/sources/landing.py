"""Landing folders of raw files: feed responses and batch archives.

Each file is one row (``wholetext``), so a response or an archive file is
never split or merged.  The file's path and modification time come from
Spark's file metadata column.  The shapes match the landed tables:
responses give ``landed_file, landed_at, body``, archive files give
``path, content``, so every decoder reads either form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _responses(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("landed_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_response_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Every response file under ``folder`` as one snapshot row."""
    return _responses(spark.read.text(folder, wholetext=True, pathGlobFilter=pattern))


def stream_response_files(
    spark: SparkSession, folder: str, pattern: str = "*.json", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Response files as they land, oldest first, one snapshot row each."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _responses(reader.text(folder, wholetext=True, pathGlobFilter=pattern))


def read_archive_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Every archive file under ``folder`` (searched recursively) as ``path, content``."""
    df = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
