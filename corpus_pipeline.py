"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns token ids.  ``run`` writes
every stage's result as Parquet and hands the next stage what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import byte_bpe, language, mixing, near_dups, secret_scan
from contrail.llm.queries import default_ranks
from contrail.llm.tables import saved
from contrail.sources.tables import read_table

SURE = 0.5  # least probability of the predicted language


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language, and name it where the table does not.

    Texts that are null or have no letter, and texts whose likeliest language
    is less than half sure, are rejected.  When no document names its language
    there is nothing to learn from: every text with a letter is then kept, its
    language still unknown.
    """
    model = language.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language.identify(docs, model).where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= SURE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_dups.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with their secrets replaced."""
    return secret_scan.redact(docs, secret_scan.new_ledger(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards even shares of sources, languages and topics."""
    return mixing.sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; a text that does not decode to itself stops the job."""
    ranks = default_ranks()
    encoded = byte_bpe.token_counts(byte_bpe.encode(docs.select("doc_id", "source", "lang", "text"), ranks))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("a text does not decode to itself")))
    return byte_bpe.decode(encoded, ranks).select("doc_id", "source", "lang", "n_tokens", checked.alias("token_ids"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
