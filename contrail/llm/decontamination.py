"""Passages of benchmark items in documents.

Every ten consecutive words of an item's questions and answers form a window.
All windows go into one Aho-Corasick automaton, which reads a document's
normalised text once, from left to right, whatever the number of windows.
Normalising lower-cases ASCII letters and leaves one space between words; where
each word stood is kept, so that passages are told by their place in the
original text.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import text as tx
from contrail.llm.tables import saved

WIDTH = 10
# An automaton takes about 2.5 KB a window; a larger benchmark is searched for in several goes.
WINDOWS_AT_ONCE = 100_000

# A word: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = np.array([b + 32 if chr(b) in string.ascii_uppercase else b for b in range(256)], np.uint8)
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SPACE = ord(" ")

FOUND = "n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct pairs of ``item_id`` (as text) and ``window``, its words joined by spaces.

    An item of fewer than ten words, but not none, is one window.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words"),
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.lit(WIDTH - 1), F.lit(1)))
    windows = F.transform(starts, lambda start: F.concat_ws(" ", F.slice("words", start, WIDTH)))
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


class _Windows:
    """The automaton of some windows, with each one's length in words and its items."""

    def __init__(self, pairs: list[tuple[str, str]]):
        self.items = sorted({item for item, _ in pairs})
        number = {item: i for i, item in enumerate(self.items)}
        holders: dict[str, list[int]] = {}
        for item, window in pairs:
            holders.setdefault(window, []).append(number[item])
        self.length = np.array([window.count(" ") + 1 for window in holders], np.int64)
        self.first = np.cumsum([0, *map(len, holders.values())])
        self.held = np.array([item for some in holders.values() for item in some], np.int64)
        self.automaton = ahocorasick.Automaton()
        for i, window in enumerate(holders):
            # Spaces at both ends let only whole words match; the text is read as bytes.
            self.automaton.add_word(f" {window} ".encode().decode("latin-1"), i)
        self.automaton.make_automaton()

    def occurrences(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows end in a text of bytes, and which ones."""
        if not self.items:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        found = np.array(list(self.automaton.iter(data.tobytes().decode("latin-1"))), np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1]

    def items_of(self, document: np.ndarray, window: np.ndarray) -> set[tuple[int, str]]:
        """Pairs of document and item for pairs of document and window."""
        pairs = np.unique(np.stack([document, window]), axis=1).T.tolist()
        return {(doc, self.items[i]) for doc, w in pairs for i in self.held[self.first[w] : self.first[w + 1]]}


def _search(part: pa.RecordBatch, windows: _Windows) -> list[pa.Array]:
    """The columns of ``FOUND`` for some documents, added to what earlier windows found there."""
    data, bounds = tx.flat(part.column("text"))
    inside = _WORD_BYTE[data]
    edge = np.ones(len(data) + 1, bool)  # no word goes on from the byte before
    edge[1:-1] = ~inside[:-1]
    edge[bounds] = True
    start = np.flatnonzero(inside & edge[:-1])
    edge[:-1] |= ~inside
    end = np.flatnonzero(inside & edge[1:]) + 1
    first_word = np.searchsorted(start, bounds)
    document = np.repeat(np.arange(len(part)), np.diff(first_word))

    # One space before each word and after the last.
    letters = np.flatnonzero(inside)
    space = np.cumsum(np.append(0, end - start)) + np.arange(len(start) + 1)
    normal = np.full(len(letters) + len(start) + 1, _SPACE, np.uint8)
    normal[np.arange(len(letters)) + np.repeat(np.arange(1, len(start) + 1), end - start)] = _LOWER[data[letters]]
    at, window = windows.occurrences(normal)
    last = np.searchsorted(space, at) - 1
    first = last - windows.length[window] + 1
    whole = document[first] == document[last] if len(at) else np.zeros(0, bool)
    first, last, window = first[whole], last[whole], window[whole]

    # Places in the original text, in characters.
    character = np.cumsum(np.append(0, (data & 0xC0) != 0x80))
    offset = character[bounds[:-1]][document]
    start, end = character[start] - offset, character[end] - offset
    change = np.zeros(len(start) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    hit = np.cumsum(change)[:-1] > 0
    items = windows.items_of(document[first], window)
    for row in np.flatnonzero(np.asarray(pc.list_value_length(part.column("spans")))):
        own = slice(first_word[row], first_word[row + 1])
        for span in part.column("spans")[row].as_py():
            hit[own] |= (start[own] >= span["start"]) & (end[own] <= span["end"])
        items |= {(int(row), item) for item in part.column("items")[row].as_py()}

    new_document = np.ones(len(hit), bool)
    new_document[1:] = document[1:] != document[:-1]
    opens = np.flatnonzero(hit & (new_document | ~np.append(False, hit[:-1])))
    closes = np.flatnonzero(hit & (np.append(new_document[1:], True) | ~np.append(hit[1:], False)))
    spans = pa.StructArray.from_arrays([pa.array(start[opens]), pa.array(end[closes])], fields=list(_SPAN))
    listed = sorted(items)
    rows = np.arange(len(part) + 1)
    return [
        pa.array(np.diff(first_word)),
        pa.array(np.bincount(document[hit], minlength=len(part)).astype(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(document[opens], rows), pa.int32()), spans),
        pa.ListArray.from_arrays(
            pa.array(np.searchsorted([row for row, _ in listed], rows), pa.int32()), pa.array([x for _, x in listed], pa.string())
        ),
    ]


def _searcher(pairs: list[tuple[str, str]], more: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(pairs)
        for batch in batches:
            for start, stop in tx.slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                kept = ["doc_id", "text"] if more else ["doc_id"]
                names = [*kept, "n_words", "n_hit", "spans", "items"]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], *_search(part, windows)], names)

    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, windows_at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """What each document shares with the benchmark; one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a window of some item), ``spans`` (these passages,
    from their first to past their last character) and ``items`` (ids, as
    sorted text, of the items with a window in the document).

    A null text has no words.  Items without words find nothing; items that
    share an id are one item, and those without one share the id ``''``.  An
    empty benchmark leaves every document clean.

    The windows are sent to all tasks, ``windows_at_once`` at most.  A larger
    benchmark is split, and its parts read the documents one after another.
    """
    pairs = saved(item_windows(benchmark), "windows")
    parts = 1 + (pairs.count() - 1) // windows_at_once if not pairs.isEmpty() else 1
    part_of = F.pmod(F.xxhash64("item_id", "window"), F.lit(parts))
    nothing = [F.array().cast(kind).alias(name) for name, kind in (("spans", "array<struct<start: long, end: long>>"), ("items", "array<string>"))]
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *nothing)
    for part in range(parts):
        more = part < parts - 1
        some = [(row["item_id"], row["window"]) for row in pairs.where(part_of == part).collect()]
        found = found.mapInArrow(_searcher(some, more), f"doc_id long, {'text string, ' if more else ''}{FOUND}")
        if more:
            found = saved(found, "passages")
    return found
