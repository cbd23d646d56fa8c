"""Tables that operators write between their steps.

A written table cuts the lineage: when an executor is lost later, Spark
reads the files again instead of recomputing every earlier step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import workspace


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the session's shared folder."""
    return f"{workspace(spark)}/llm/{name}-{uuid.uuid4().hex}"


# Rows of a small table that go to one task and one file.
ROWS_PER_FILE = 50_000


def saved(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    ``rows`` is about how many rows it has, where known: a small table then
    takes few tasks and files, whatever the number of shuffle partitions.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    if rows is not None:
        df = df.coalesce(1 + rows // ROWS_PER_FILE)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_identity(text: str = "text"):
    """64-bit hash that, with the document's id, tells rows apart."""
    return F.xxhash64(F.col(text))
