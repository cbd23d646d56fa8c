"""Landed tables read as streams."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.tables import is_file


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landed table, oldest first.

    ``path`` is a folder of landed files, or one file (then its folder is
    watched for that name only).  The schema is taken from the table itself.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
