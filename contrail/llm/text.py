"""Vectorised hashing of words, shingles and character n-grams.

Texts arrive as Arrow string arrays and are hashed as one flat array of
UTF-8 bytes, without a Python object per word.  A word is a run of letters,
marks and digits of any script, in lower case.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts hashed at once; a longer text is hashed on its own, whole.  Hashing takes up to a hundred times this much memory.
SLICE_BYTES = 1 << 18

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
# Other characters beyond ASCII become spaces first, so that each byte left from 128 on is part of a word.
_OTHER = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= SLICE_BYTES + 1:
            _powers[base] = known
    return known[:count]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``SLICE_BYTES`` of text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if row > start and held + size > SLICE_BYTES:
            yield start, row
            start, held = row, 0
        held += size
    if len(sizes) > start:
        yield start, len(sizes)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts in it."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word in text order, and where each text's words start."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    data, bounds = flat(texts)
    if data.max(initial=0) >= 128:
        data, bounds = flat(pc.replace_substring_regex(texts, _OTHER, " "))
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = _WORD_BYTE[data]
    after_gap = np.ones(len(data), bool)
    after_gap[1:] = ~inside[:-1]
    after_gap[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & after_gap)
    before_gap = np.ones(len(data), bool)
    before_gap[:-1] = after_gap[1:] | ~inside[1:]
    ends = np.flatnonzero(inside & before_gap) + 1
    at = powers(_MULTIPLIERS[0], len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * at[:-1], out=total[1:])
    back = powers(pow(_MULTIPLIERS[0], -1, 1 << 64), len(data) + 1)
    return mix((total[ends] - total[starts]) * back[starts]), np.searchsorted(starts, bounds)


def sequence_keys(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 128-bit key of each text's whole word sequence, as two numbers a row."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = np.zeros((len(bounds) - 1, 2), np.uint64)
    longest = int(np.diff(bounds).max(initial=0))
    for side, base in enumerate(_MULTIPLIERS):
        total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words + np.uint64(side + 1)) * powers(base, longest + 1)[place + 1], out=total[1:])
        keys[:, side] = mix(total[bounds[1:]] - total[bounds[:-1]])
    return keys


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, with each one's text.

    A text of fewer words gives one shingle of all its words.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    end = bounds[1:][text]
    at = np.arange(len(words))
    first = np.flatnonzero((at + width <= end) | ((at == bounds[:-1][text]) & (counts[text] < width)))
    out = np.zeros(len(first), np.uint64)
    for step in range(width):
        here = first + step
        held = here < end[first]
        word = np.where(held, words[np.minimum(here, len(words) - 1)], np.uint64(0)) if len(words) else out
        out = mix(out * np.uint64(_MULTIPLIERS[1]) + word + np.uint64(step + 1))
    return out, text[first]


def counted(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of each text, their texts, and how often each occurs."""
    if not len(values):
        return values, text, np.empty(0, np.int64)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return values[first], text[first], np.diff(np.append(first, len(values)))


def character_grams(texts: pa.Array, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of characters for each size, with each one's text.

    ``buckets`` is a power of two.  N-grams do not cross texts.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(np.asarray(pc.utf8_length(texts), np.int64))
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    grams, owners = [], []
    hashed = np.zeros(len(points), np.uint32)
    for size in range(1, max(sizes) + 1):
        if len(points) < size:
            break
        last = len(points) - size + 1
        hashed = hashed[:last] * np.uint32(0x01000193) + points[size - 1 :] * np.uint32(0x9E3779B1) + np.uint32(size)
        if size in sizes:
            whole = text[:last] == text[size - 1 :]
            value = hashed ^ (hashed >> np.uint32(15))
            value = (value * np.uint32(0x85EBCA6B)) >> np.uint32(33 - buckets.bit_length())
            grams.append(value[whole])
            owners.append(text[:last][whole])
    if not grams:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    return np.concatenate(grams), np.concatenate(owners)
