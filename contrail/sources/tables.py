"""Reading landed tables and writing the report tables.

Tables are Parquet folders (or single Parquet files) under a root folder,
named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import RAW_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Read ``flights_raw`` projected to the declared 16 columns and types."""
    df = read_table(spark, root, "flights_raw")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def to_raw_schema(df: DataFrame) -> DataFrame:
    """Project a decoded frame to the 16 raw columns under the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


# Raw and log tables that loaders share have one folder per load: the loader's
# name and the run or micro-batch.  A repeated load replaces only its own folder.
LOAD_COLUMN = "load"


def load_folder(table: str, loader: str, part: int | str) -> str:
    """Folder of one loader's run or micro-batch in a shared table."""
    return f"{table}/{LOAD_COLUMN}={loader}-{part}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system, by default the cluster's."""
    p, fs = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table (file or folder) exists at ``path``."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    p, fs = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []


def ensure_table(spark: SparkSession, path: str, schema) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` if none exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def append_raw(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append rows to a raw table under the declared schema, creating it if missing.

    The caller checks required columns first: Parquet does not enforce them.
    """
    ensure_table(spark, path, RAW_SCHEMA)
    to_raw_schema(rows).write.mode("append").parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table, or an empty frame with ``schema`` when it does not exist yet."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


VERSION_PREFIX = "v_"


def replace_table(df: DataFrame, table_root: str, version: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a new version of the table at ``table_root``; returns its folder.

    Versions are sibling folders; a version counts once its write commits
    (Spark's ``_SUCCESS`` marker).  Readers of ``read_current`` keep seeing
    the previous version until then, so a failed run leaves the table
    readable and whole, and no write ever touches a folder being read.
    ``mode="overwrite"`` lets a replay rewrite its own version (readers fall
    back to the previous version while it is rewritten).  Versions compare
    as text, so name them to sort in time order.
    """
    folder = f"{table_root.rstrip('/')}/{VERSION_PREFIX}{version}"
    df.write.mode(mode).parquet(folder)
    return folder


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest committed version of a versioned table, if any."""
    p, fs = _fs(spark, table_root)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append(str(status.getPath()))
    return max(done) if done else None


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """Read the newest committed version of a versioned table."""
    folder = current_version(spark, table_root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.parquet(folder)
