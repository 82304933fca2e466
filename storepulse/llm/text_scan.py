"""Vectorised word scanning of Arrow text columns.

Executors receive documents as Arrow batches.  The functions here find the
words of many texts at once with numpy, so that no Python code runs per word.
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # text handled at once; a longer single text is handled alone

_U = np.uint64
_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z hash like a-z
_STEP = _U(0x9E3779B97F4A7C15)
_STEP_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Word bytes: everything but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
# Letters: a-z, A-Z and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[65:91] = LETTERS[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(29))) * _U(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> _U(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the n + 1 offsets between them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    _, at = text_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


class RangeHash:
    """Hashes of any ranges of bytes, each in constant time after one pass."""

    def __init__(self, data: np.ndarray, fold: bool = False):
        powers = np.full((2, len(data) + 1), _STEP)
        powers[1] = _STEP_INVERSE
        powers[:, 0] = _U(1)
        np.multiply.accumulate(powers, axis=1, out=powers)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED_CODE if fold else _BYTE_CODE)[data] * powers[0, :-1], out=self.total[1:])
        self.inverse = powers[1]

    def __call__(self, start: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start] + _U(salt))


def by_chunk(column: pa.Array, work) -> pa.Array:
    """Apply ``work`` (text column -> array) to runs of rows of bounded size and join the results."""
    batch = pa.RecordBatch.from_arrays([column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column], ["text"])
    parts = [work(part.column("text")) for part in chunks(batch)] or [work(batch.column("text"))]
    return pa.concat_arrays(parts)


@dataclass
class Words:
    """Words of several texts in order: byte range, index of the text, hash of the word."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # for each text and one past the last: index of its first word
    openings: list[np.ndarray]  # for each length asked for: hash of the word's first bytes, 0 for a word without more


def scan_words(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray = NOT_BLANK, fold: bool = True, openings: tuple[int, ...] = ()) -> Words:
    """Find all words, as runs of ``word_bytes`` that never cross texts; ``fold`` hashes A-Z like a-z."""
    n = len(data)
    inside = word_bytes[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    before = np.empty(n, bool)
    before[:1] = False
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(n, bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = RangeHash(data, fold)
    code = hashes(start, end)
    first = np.searchsorted(start, at)
    doc = np.repeat(np.arange(len(at) - 1), np.diff(first))
    begun = []
    for k in openings:
        cut = np.minimum(start + k, end)
        begun.append(np.where(cut < end, hashes(start, cut, k), _U(0)))
    return Words(start, end, doc, code, first, begun)


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct ``size``-word shingle hashes of each text; a shorter text has its whole sequence as one."""
    h, n = words.hash, len(words.hash)
    code = np.zeros(max(n - size + 1, 0), np.uint64)
    for j in range(size):
        code = mix(code + h[j : j + len(code)])
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(code[a : b - size + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for j in range(a, b):
                whole = mix(whole + h[j : j + 1])
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    at = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=at[1:])
    flat = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(flat, kind))
