"""Vectorised tokenisation of Arrow text columns.

A word is a maximal run of bytes other than space and 0x09-0x0D, with A-Z
folded to lower case; UTF-8 never uses those bytes inside a character. Words
are represented by 64-bit hashes, so a batch costs a few numpy passes and no
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Maps ASCII signs to spaces, so that "word," and "word!" read as "word".
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, PIECE_BYTES * 2), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:n]


def hash_runs(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each run values[first[i]:last[i] + 1] of 64-bit values."""
    total = np.cumsum(values * powers(MULTIPLIER, len(values)), dtype=np.uint64)
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    return mix((total[last] - before) * powers(INVERSE, len(values))[first])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and their n + 1 offsets. Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(bounds: np.ndarray, size: int = 4 * PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about `size` bytes (or one longer text)."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def _cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split a long byte array before whitespace, so that no word is torn."""
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data):
            gaps = np.flatnonzero(SPACE[data[end:end + 4096]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += 4096
        yield start, min(end, len(data))
        start = min(end, len(data))


def word_edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word; words end where texts do."""
    word = ~SPACE[data]
    begin, end = word.copy(), word.copy()
    begin[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begin[inner], end[inner - 1] = word[inner], word[inner - 1]
    return np.flatnonzero(begin), np.flatnonzero(end)


def planes(x: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: small values compress well."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def join_planes(blobs: Iterable[pa.Scalar], kind: type) -> np.ndarray:
    """The values of several `planes`, one after another."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(b.as_buffer(), np.uint8).reshape(size, -1).T for b in blobs]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and first byte of every word of the texts `data[bounds[i]:bounds[i+1]]`."""
    hashes, begins = [], []
    for a, b in _cuts(data):
        part = data[a:b]
        first, last = word_edges(part, bounds[np.searchsorted(bounds, a):np.searchsorted(bounds, b)] - a)
        if not len(first):
            continue
        hashes.append(hash_runs(_BYTE_VALUE[part], first, last))
        begins.append(first + a)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate(begins)
    return np.concatenate(hashes), np.searchsorted(bounds, starts, "right") - 1, starts


def shingles(words: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of `width` words inside one text, in text order.

    A text with fewer words gives its whole sequence as one shingle.
    """
    if not len(words):
        return words, text
    length = np.bincount(text)
    firsts = np.concatenate([[0], np.cumsum(length)[:-1]])
    short = np.flatnonzero((length > 0) & (length < width))
    n = len(words) - width + 1
    values, owner = [], []
    if n > 0:
        combined = np.zeros(n, np.uint64)
        for k in range(width):
            combined = combined * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
        whole = text[:n] == text[width - 1:]
        values.append(mix(combined[whole]))
        owner.append(text[:n][whole])
    if len(short):
        combined = length[short].astype(np.uint64)
        for k in range(width - 1):
            inside = length[short] > k
            at = np.minimum(firsts[short] + k, len(words) - 1)
            combined = np.where(inside, combined * np.uint64(0xD6E8FEB86659FD93) + words[at], combined)
        values.append(mix(combined))
        owner.append(short)
    value, owner = np.concatenate(values), np.concatenate(owner)
    if len(short):
        order = np.argsort(owner, kind="stable")
        value, owner = value[order], owner[order]
    return value, owner


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    data, bounds = text_bytes(column)
    for a, b in pieces(bounds):
        words, text, _ = hash_words(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
        value, owner = shingles(words, text, width)
        ends = np.searchsorted(owner, np.arange(b - a + 1))
        for i in range(b - a):
            yield np.unique(value[ends[i]:ends[i + 1]])
