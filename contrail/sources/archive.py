"""The batch archive: one JSON array file of decoded records per load.

Writing groups nothing: a load is one snapshot row, whose decoded records
are already one array on that row, so each load's file is written by the
task holding its row.  Reading parses each file's text once and reads
records by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import json as J
from contrail.schemas import RAW_COLUMNS
from contrail.sources.records import lacks_required, report_struct, text_schema

ARCHIVE_FOLDER = "batch"


def archive_record(r: Column) -> Column:
    """A raw record as the archive writes it: epoch-second times, ISO stamp."""
    fields = []
    for c in RAW_COLUMNS:
        if c in ("time_position", "last_contact"):
            fields.append(F.unix_seconds(r[c]).alias(c))
        elif c == "ingestion_timestamp":
            fields.append(J.iso_text(r[c]).alias(c))
        else:
            fields.append(r[c].alias(c))
    return F.struct(*fields)


def archive_texts(loads: DataFrame) -> DataFrame:
    """One JSON array text per load that decoded at least one record.

    ``loads`` has ``landed_file`` and ``records`` (``array<struct>`` of raw
    fields), as built by ``snapshots.landed_loads``.
    """
    return loads.where(F.size("records") > 0).select(
        "landed_file",
        F.to_json(F.transform("records", archive_record), J.JSON_OPTIONS).alias("value"),
    )


def write_archive(spark: SparkSession, loads: DataFrame, folder: str, run_name: str) -> DataFrame:
    """Write one archive file per load under ``folder/<run_name>/`` and list them.

    ``folder`` is replaced as a whole, so rewriting a run's archive leaves no
    files of an earlier attempt.  Returns ``landed_file``, ``path`` (the file
    written, whose folders carry ``run_name``) and ``record_count``, read back
    from the files themselves.
    """
    texts = archive_texts(loads).withColumn("run_time", F.lit(run_name))
    texts.write.mode("overwrite").partitionBy("run_time", "landed_file").text(folder)
    written = spark.read.text(folder)
    return written.select(
        "landed_file",
        F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B"))).alias("path"),
        F.json_array_length("value").cast("bigint").alias("record_count"),
    )


def read_archive(archive_files: DataFrame) -> DataFrame:
    """Per archive file: ``path``, ``readable`` (a JSON array), decoded ``records`` and ``violations``."""
    doc = J.parse("content")
    texts = F.from_json("content", f"array<{text_schema(with_ingestion=True)}>")
    parsed = archive_files.select("path", doc.alias("doc"), texts.alias("texts"))
    elements = F.when(J.is_array(F.col("doc")), J.as_array(F.col("doc")))
    empty_texts = F.array().cast(f"array<{text_schema(with_ingestion=True)}>")
    zipped = F.arrays_zip(elements.alias("e"), F.coalesce(F.col("texts"), empty_texts).alias("t"))
    records = F.transform(zipped, lambda z: report_struct(z["e"], with_ingestion=True, texts=z["t"]))
    return parsed.select(
        "path",
        J.is_array(F.col("doc")).alias("readable"),
        F.coalesce(records, F.array()).alias("records"),
    ).withColumn("violations", F.size(F.filter("records", lambda r: lacks_required(r, with_ingestion=True))))


def backfill_rows(archive: DataFrame) -> DataFrame:
    """Raw rows of every readable archive file whose records all have required values."""
    ok = archive.where(F.col("readable") & (F.col("violations") == 0))
    return ok.select(F.inline("records")).select(*RAW_COLUMNS)


def backfill_failures(archive: DataFrame) -> DataFrame:
    """Archive files that are unreadable or fail the required-column check."""
    return archive.where(~F.col("readable") | (F.col("violations") > 0)).select(
        "path",
        F.when(~F.col("readable"), F.lit("unreadable")).otherwise(F.lit("missing_required")).alias("reason"),
        F.col("violations").cast("bigint").alias("violations"),
    )
