"""Language identification by multinomial naive Bayes over character n-grams.

The model is one matrix of log probabilities, hashed n-gram by language.  It
has a fixed number of rows and as many columns as languages, so it is sent to
every task; texts are scored whole, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from contrail.llm import text as tx

SIZES = (1, 2, 3)
BUCKETS = 1 << 15
# Labelled documents to learn from, for each language; fewer are all used.
SAMPLE_PER_LANGUAGE = 4000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # n-gram bucket by language
    log_prior: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return tx.character_grams(pc.utf8_lower(texts.cast(pa.large_string())), SIZES, BUCKETS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, stop in tx.slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            gram, owner = _grams(part.column("text"))
            labels = np.array(part.column("lang").to_pylist(), object)
            for lang in set(labels):
                held = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                held += np.bincount(gram[(labels == lang)[owner]], minlength=BUCKETS)
    for lang, held in counts.items():
        bucket = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(bucket), pa.string()), pa.array(bucket), pa.array(held[bucket])], ["lang", "bucket", "seen"]
        )


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of the labelled documents.

    At most about ``per_language`` documents of each language are read in
    full, chosen by a hash of their text; the languages' shares come from all
    rows.  Rows with a null text or language are ignored.  Returns None when
    nothing is left to learn from.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    shares = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    languages = sorted(shares)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    rate = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / shares[lang])])
    sample = labelled.where(draw < rate[F.col("lang")])
    seen = sample.mapInArrow(_count, "lang string, bucket long, seen long").groupBy("lang", "bucket").agg(F.sum("seen").alias("seen"))
    counts = np.ones((BUCKETS, len(languages)))
    for row in seen.toLocalIterator():
        counts[row["bucket"], languages.index(row["lang"])] += row["seen"]
    totals = np.array([shares[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(totals / totals.sum()))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document.

    ``score`` is the posterior probability of the predicted language, from 0
    to 1.  A text that is null or has no letter, and any text when there is
    no model, is ``und`` with score 0.  Only the text decides: repeated texts
    get the same answer, and ties go to the first language by name.  ``docs``
    needs ``text``; its columns are returned unchanged, but for older columns
    named like the two results, which are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column("text")
            for start, stop in tx.slices(texts):
                part = batch.slice(start, stop - start)
                predicted, sure = _classify(part.column("text"), known)
                columns = [part.column(i) for i in range(part.num_columns)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(predicted, pa.string()), pa.array(sure, pa.float64())], [*names, "lang_pred", "score"]
                )

    results = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *results]))


def _classify(texts: pa.Array, model: LanguageModel | None) -> tuple[list[str], np.ndarray]:
    lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist(), bool)
    if model is None or not len(texts):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    gram, owner = _grams(texts)
    total = np.stack(
        [np.bincount(owner, model.log_likelihood[:, i][gram], len(texts)) for i in range(len(model.languages))], axis=1
    )
    total += model.log_prior
    best = total.argmax(axis=1)
    sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    names = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered, strict=True)]
    return names, np.where(lettered, sure, 0.0)
