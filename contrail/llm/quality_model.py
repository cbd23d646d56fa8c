"""Quality scores from a linear model trained without hand-made labels.

Overlapping heuristic labellers vote on every document.  The estimated
accuracies of the labellers (``weak_labels``) turn votes into a probability of
good quality, and a linear model over hashed character trigrams learns to
reproduce it.  The model then scores whole texts, also where labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import text as tx
from contrail.llm.weak_labels import VoteModel, fit_votes

FEATURES = 1 << 11
# Documents that the linear model learns from; votes are counted over all.
TRAINING_DOCUMENTS = 6000
STEPS, RATE, DECAY = 400, 4.0, 1e-4
KEEP = 0.5
BLOCK = 100  # words; variety is counted within blocks, since a whole text's share of distinct words falls with its length
# Trigrams of a short text: it counts half as much as a long one, so that a few odd letters don't decide.
LITTLE = 100

_SYMBOL = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_SPACE = np.array([b in b" \t\n\r\x0b\x0c" for b in range(256)])
_MARK = np.array([b == 33 for b in range(256)])

# Each labeller sees one or two of these: share of symbols, capitals and exclamation marks in the
# characters, share of distinct words in each hundred and of repeated five-word runs, bytes per word, words.
LABELLERS = {
    "symbols": lambda x: (x["symbols"] > 0.03, x["symbols"] < 0.003),
    "symbols_per_word": lambda x: (x["symbols"] * x["word_bytes"] > 0.15, x["symbols"] * x["word_bytes"] < 0.02),
    "capitals": lambda x: (x["capitals"] > 0.4, x["capitals"] < 0.2),
    "exclamation": lambda x: (x["marks"] > 0.03, x["marks"] < 0.005),
    "repeats": lambda x: ((x["repeats"] > 0.2) & (x["words"] > 5), (x["repeats"] < 0.02) & (x["words"] >= 50)),
    "variety": lambda x: ((x["distinct"] < 0.4) & (x["words"] >= 20), (x["distinct"] > 0.6) & (x["words"] >= 50)),
    "word_length": lambda x: ((x["word_bytes"] < 2.5) | (x["word_bytes"] > 25), (x["word_bytes"] > 3) & (x["word_bytes"] < 14)),
}


def _share(mask: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(mask[data]))
    return total[bounds[1:]] - total[bounds[:-1]]


def label_votes(texts: pa.Array) -> np.ndarray:
    """Votes of every labeller on every text: 1 good, 0 bad, -1 abstains."""
    data, bounds = tx.flat(texts)
    words, starts = tx.word_hashes(texts)
    n_words = np.diff(starts)
    held = np.repeat(np.arange(len(texts)), n_words)
    opens = (np.arange(len(words)) - starts[:-1][held]) % BLOCK == 0
    distinct = np.bincount(held[opens][tx.counted(words, np.cumsum(opens) - 1)[1]], minlength=len(texts))
    runs, owner = tx.shingles(words, starts, 5)
    repeated = np.bincount(owner, minlength=len(texts)) - np.bincount(tx.counted(runs, owner)[1], minlength=len(texts))
    size = np.maximum(1, np.diff(bounds) - _share(_SPACE, data, bounds))
    some = np.maximum(1, n_words)
    seen = {
        "symbols": _share(_SYMBOL, data, bounds) / size,
        "capitals": _share(_UPPER, data, bounds) / size,
        "marks": _share(_MARK, data, bounds) / size,
        "distinct": distinct / some,
        "repeats": repeated / some,
        "word_bytes": size / some,
        "words": n_words,
    }
    votes = np.full((len(texts), len(LABELLERS)), -1, np.int8)
    for column, labeller in enumerate(LABELLERS.values()):
        bad, good = labeller(seen)
        votes[good, column] = 1
        votes[bad, column] = 0
    votes[n_words == 0] = 0
    return votes


def features(texts: pa.Array) -> np.ndarray:
    """Square roots of each text's shares of hashed trigrams, less the fewer trigrams it has."""
    gram, owner = tx.character_grams(texts, (3,), FEATURES)
    counts = np.bincount(owner * FEATURES + gram, minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)
    return np.sqrt(counts / (counts.sum(axis=1, keepdims=True) + LITTLE)).astype(np.float32)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in tx.slices(batch.column("text")):
            # Short texts come many to a slice; their feature rows are bounded too.
            for at in range(start, stop, 1024):
                yield batch.slice(at, min(1024, stop - at))


def count_votes(docs: DataFrame) -> dict[tuple[int, ...], int]:
    """How often each combination of votes occurs among all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            kinds, counts = np.unique(label_votes(part.column("text")), axis=0, return_counts=True)
            yield pa.RecordBatch.from_pydict({"votes": [row.tobytes() for row in kinds], "seen": counts})

    counted = docs.select("text").mapInArrow(run, "votes binary, seen long").groupBy("votes").agg(F.sum("seen").alias("seen"))
    return {tuple(np.frombuffer(row["votes"], np.int8).tolist()): row["seen"] for row in counted.collect()}


def train(docs: DataFrame, votes: VoteModel, total: int, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the linear model, the last one its constant.

    Learns from about ``documents`` whole texts, chosen by a hash of the text.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            chance = [votes.probability(tuple(row)) for row in label_votes(part.column("text")).tolist()]
            rows = [row.astype(np.float16).tobytes() for row in features(part.column("text"))]
            yield pa.RecordBatch.from_pydict({"features": pa.array(rows, pa.binary()), "good": chance})

    # Equal texts fall into the sample together; one of each is enough.
    sample = docs.select("text").where(draw < documents / max(1, total)).distinct()
    learned = sample.mapInArrow(run, "features binary, good double").toArrow()
    weights = np.zeros(FEATURES + 1, np.float32)
    if not learned.num_rows:
        return weights
    known = np.frombuffer(b"".join(learned["features"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    good = learned["good"].to_numpy().astype(np.float32)
    # Good and bad documents weigh the same in total.
    share = np.clip(good.mean(), 0.01, 0.99)
    weight = (good / share + (1 - good) / (1 - share)) / 2 / len(good)
    speed = np.zeros_like(weights)
    for _ in range(STEPS):
        error = weight * (1 / (1 + np.exp(-(known @ weights[:-1] + weights[-1]))) - good)
        speed = 0.9 * speed - RATE * np.append(known.T @ error + DECAY * weights[:-1], error.sum()).astype(np.float32)
        weights += speed
    return weights


def score_quality(docs: DataFrame) -> DataFrame:
    """Quality of every document; one output row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``label_probability`` (from the labellers' votes
    alone), ``score`` (the trained model's probability of good quality) and
    ``kept``, true from a score of one half.

    Only the text decides, so repeated rows get equal scores.  A null text, or
    one without a word, has score 0 and is not kept.
    """
    counts = count_votes(docs)
    votes = fit_votes(counts, len(LABELLERS))
    weights = train(docs, votes, sum(counts.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = part.column("text")
            score = 1 / (1 + np.exp(-(features(texts) @ weights[:-1] + weights[-1]).astype(np.float64)))
            score[np.diff(tx.word_hashes(texts)[1]) == 0] = 0.0
            chance = [votes.probability(tuple(row)) for row in label_votes(texts).tolist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(chance), pa.array(score), pa.array(score >= KEEP)],
                ["doc_id", "label_probability", "score", "kept"],
            )

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(run, "doc_id long, label_probability double, score double, kept boolean")
