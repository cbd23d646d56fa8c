"""Byte-level BPE: whole texts to token ids and back.

The split pattern cuts a text into words; each word's bytes are merged pair by
pair, lowest rank first.  A task merges the distinct words of many texts
together and keeps the results, so a text costs one lookup for most words.  Decoding looks up
each id's bytes and joins them.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from contrail.llm.text import slices

# How the vocabulary splits text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# Distinct words whose ids a task keeps; beyond it, it starts afresh.  Memory only: results do not change.
KEPT_WORDS = 400_000
# Cells of one table of words that are merged together, and bytes from which a word is merged alone.
TABLE_CELLS = 1 << 15
LONG_WORD = 256
NO_RANK = (1 << 31) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token, from a file of base64 tokens and their ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Merges:
    """Which neighbouring tokens join, and into which: the id of a token is its rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()] + [NO_RANK], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, ``NO_RANK`` where two tokens don't join."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
        return np.where(known & (left >= 0) & (right >= 0), self.ranks[at], np.int32(NO_RANK))


def merge(words: list[bytes], merges: Merges) -> list[bytes]:
    """Ids of each word, as little-endian 32-bit numbers.

    All words are merged together: every step joins, in each word, the
    leftmost neighbours of lowest rank, until no word has neighbours to join.
    """
    out = [b""] * len(words)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    start = 0
    while start < len(order):
        # Words of similar length share a table, so that little of it is padding.
        width = max(1, len(words[order[start]]) * 5 // 4)
        stop = start
        while stop < len(order) and len(words[order[stop]]) <= width and (stop - start) * width < TABLE_CELLS:
            stop += 1
        here, start = order[start:stop], stop
        if width > LONG_WORD:
            for i in here:
                out[i] = _merge_long(words[i], merges)
            continue
        length = np.array([len(words[i]) for i in here])
        tokens = np.full((len(here), width + 1), -1, np.int32)
        filled = np.arange(width + 1) < length[:, None]
        tokens[filled] = merges.bytes[np.frombuffer(b"".join(words[i] for i in here), np.uint8)]
        rank = merges.rank(tokens[:, :-1], tokens[:, 1:])
        column, open_rows = np.arange(width + 1), np.arange(len(here))
        done = tokens.astype("<u4")
        while len(open_rows):
            at = rank.argmin(axis=1)
            lowest = rank[np.arange(len(at)), at]
            going = lowest < NO_RANK
            done[open_rows[~going]] = tokens[~going]
            length[open_rows[going]] -= 1
            open_rows, tokens, rank, at, lowest = (x[going] for x in (open_rows, tokens, rank, at, lowest))
            rows = np.arange(len(at))
            tokens[:, :-1] = np.where(column[:-1] <= at[:, None], tokens[:, :-1], tokens[:, 1:])
            tokens[:, -1] = -1
            tokens[rows, at] = lowest
            rank[:, :-1] = np.where(column[:-2] < at[:, None], rank[:, :-1], rank[:, 1:])
            rank[:, -1] = NO_RANK
            rank[rows, at] = merges.rank(lowest, tokens[rows, at + 1])
            before = np.flatnonzero(at)
            rank[before, at[before] - 1] = merges.rank(tokens[before, at[before] - 1], lowest[before])
        ids = done.tobytes()
        for row, (i, count) in enumerate(zip(here, length.tolist(), strict=True)):
            first = row * (width + 1) * 4
            out[i] = ids[first : first + 4 * count]
    return out


def _merge_long(word: bytes, merges: Merges) -> bytes:
    """The same for one long word, with a heap over linked tokens instead of a pass for each join."""
    tokens = merges.bytes[np.frombuffer(word, np.uint8)]
    heap = [(rank, i, i + 1) for i, rank in enumerate(merges.rank(tokens[:-1], tokens[1:]).tolist()) if rank < NO_RANK]
    heapq.heapify(heap)
    token, ranks = tokens.tolist(), dict(zip(merges.keys.tolist(), merges.ranks.tolist(), strict=False))
    after, before = [*range(1, len(word)), -1], [-1, *range(len(word) - 1)]

    def offer(left: int, right: int) -> None:
        if left >= 0 and right >= 0 and (rank := ranks.get(token[left] << 32 | token[right])) is not None:
            heapq.heappush(heap, (rank, left, right))

    while heap:
        rank, left, right = heapq.heappop(heap)
        if after[left] != right or token[left] < 0 or ranks.get(token[left] << 32 | token[right]) != rank:
            continue
        token[left], token[right] = rank, -1
        after[left] = after[right]
        if after[left] >= 0:
            before[after[left]] = left
        offer(left, after[left])
        offer(before[left], left)
    return np.array([i for i in token if i >= 0], "<u4").tobytes()


def _with_column(docs: DataFrame, name: str, kind, make: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """Add a column made from batches of ``docs``; an older one of that name is replaced."""
    docs = docs.drop(name)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            columns = [batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*columns, convert(batch)], [*names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, kind)]))


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``token_ids``: the ids of ``text`` as little-endian unsigned 32-bit numbers.

    ``docs`` needs ``text``; a null one counts as empty and has no ids.  No
    special tokens are added or recognised.  Other columns stay; an older
    ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        split, merges, known = regex.compile(SPLIT).findall, Merges(shared.value), {}

        def convert(batch: pa.RecordBatch) -> pa.Array:
            out = []
            for start, stop in slices(batch.column("text")):
                texts = [split(text or "") for text in batch.column("text")[start:stop].to_pylist()]
                if len(known) > KEPT_WORDS:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                known.update(zip(new, merge([word.encode() for word in new], merges), strict=True))
                out += [b"".join(map(known.__getitem__, words)) for words in texts]
            return pa.array(out, pa.binary())

        return convert

    return _with_column(docs, "token_ids", BinaryType(), make)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``: the bytes that ``token_ids`` stand for.

    Null ids count as none; an id outside the vocabulary is an error.  Other
    columns stay; an older ``decoded`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def make():
        pieces = {rank: piece for piece, rank in shared.value.items()}
        return lambda batch: pa.array(
            (
                b"".join(map(pieces.__getitem__, memoryview(ids.as_py() or b"").cast("I")))
                for ids in batch.column("token_ids")
            ),
            pa.binary(),
        )

    return _with_column(encoded, "decoded", BinaryType(), make)


def token_counts(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the number of ids in ``token_ids``."""
    return encoded.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4).cast(LongType()))


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode each text, and return digests of both for comparison.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``
    (lower-case hex), one row per input row.
    """
    encoded = token_counts(encode(docs.select("doc_id", "text"), ranks)).drop("text")
    return decode(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

