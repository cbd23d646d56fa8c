"""Table sinks: versioned replacement, required columns, CSV export."""

import pytest
from pyspark.sql import functions as F

from contrail.sources.export import export_csv, read_csv
from contrail.sources.tables import append_raw, read_current, replace_table
from contrail.schemas import RAW_SCHEMA


def test_failed_replacement_keeps_previous_version(spark, scratch):
    table = f"{scratch}/cleaned"
    replace_table(spark.range(3), table, "20250101_000000")
    assert read_current(spark, table).count() == 3
    failing = spark.range(5).withColumn("x", F.assert_true(F.col("id") < 2))
    with pytest.raises(Exception):
        replace_table(failing, table, "20250102_000000")
    assert read_current(spark, table).count() == 3
    replace_table(spark.range(7), table, "20250103_000000")
    assert read_current(spark, table).count() == 7


def test_raw_table_created_with_declared_schema(spark, scratch):
    path = f"{scratch}/flights_raw"
    append_raw(spark, spark.createDataFrame([], RAW_SCHEMA), path)
    assert spark.read.parquet(path).schema == RAW_SCHEMA


def test_csv_keeps_null_and_empty_apart(spark, scratch):
    # Made-up rows: a null, an empty string, non-ASCII text and edge spaces.
    df = spark.createDataFrame(
        [(None, 1.5), ("", 2.0), ("Türkiye, \"Republic\"", -0.25), (" FL1 ", 3.0)], "name string, v double"
    )
    path = f"{scratch}/out"
    export_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_catalog_lists_every_job():
    from contrail.plans.catalog import jobs

    names = set(jobs())
    assert {"top_countries", "batch_ingest", "stream_ingest", "clean_refresh", "kmeans_train"} <= names
    assert "stored_model" not in names


def test_command_line_lists_jobs(capsys):
    from contrail.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_countries" in listed and "stream_ingest" in listed
