"""The operators applied to the landed tables, with their production settings.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<table>.parquet``, and works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    byte_bpe,
    decontamination,
    filter_audit,
    language,
    licences,
    mixing,
    near_dups,
    neighbours,
    quality_model,
    quality_rules,
    secret_scan,
    warc,
    whitening,
)
from contrail.sources.tables import read_table


def token_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Chance and outcome of the draw for every document, with tempered shares."""
    return mixing.mixture(read_table(spark, root, "documents"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model score of every document."""
    return quality_model.score_quality(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, by a checksum of the id, is held out from
    training so that accuracy can be measured on it.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of all documents, by paragraph."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.digests(read_table(spark, root, "documents"), default_ranks())


def default_ranks() -> dict[bytes, int]:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, read back from the archives that the pages were written to."""
    return warc.archive_round_trip(read_table(spark, root, "pages"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the voting rules for every document."""
    return quality_rules.judge(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, scanned with a new ledger."""
    found = secret_scan.scan_documents(read_table(spark, root, "documents"), secret_scan.new_ledger(spark))
    return found.drop("text_hash")


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies for every document."""
    return near_dups.near_duplicates(read_table(spark, root, "documents")).drop("text_hash")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each language, in every order of applying them."""
    return filter_audit.audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words and items that every document shares with the benchmark."""
    found = decontamination.benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the four leading principal components of all, with unit variance."""
    return whitening.whiten(read_table(spark, root, "embeddings"))
