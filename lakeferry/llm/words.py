"""Words, shingles and their hashes for whole Arrow batches of texts at once.

Texts are handled as UTF-8 bytes: every separator is an ASCII character, so a
byte table tells words from gaps.  A batch is cut into slices of about
``SLICE_BYTES`` (one longer text makes a slice of its own), which bounds the
memory of a task whatever the length of the batch.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_ALL = np.arange(256)
#: Bytes of words split at ASCII white space: space, and tab to carriage return.
NOT_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Bytes of words made of digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
_LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)

_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> np.ndarray:
    out = np.full(size, _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of each slice of a string column."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    borders = np.zeros(len(data) + 1, bool)
    borders[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | borders))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | borders))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    sizes = words.ends - words.starts
    if not len(sizes):
        return np.zeros(0, np.uint64)
    before = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum()))
    inside = place - np.repeat(before, sizes)
    values = _BYTE_VALUES[words.data[place + np.repeat(words.starts - before, sizes)]]
    powers = _powers(1 << int(sizes.max()).bit_length())
    return mix(np.add.reduceat(values * powers[inside], before) + sizes.astype(np.uint64))


def runs(values: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, by the run's first value (texts are not told apart)."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    values = mix(values, salt + 1) if salt else values
    out = values[:count].copy()
    for i in range(1, size):
        out = out * _STEP + values[i : i + count]
    return mix(out, salt)


def within(words: Words, size: int) -> np.ndarray:
    """True where ``size`` words from this one on belong to the same text; as long as the result of ``runs``."""
    count = max(0, int(words.first[-1]) - size + 1)
    text_of = words.text_of
    return text_of[:count] == text_of[size - 1 : size - 1 + count]


def covered(hits: np.ndarray, size: int, total: int) -> np.ndarray:
    """Words inside any run of ``size`` words that starts at a hit."""
    change = np.zeros(total + 1, np.int64)
    at = np.flatnonzero(hits)
    np.add.at(change, at, 1)
    np.add.at(change, np.minimum(at + size, total), -1)
    return np.cumsum(change[:-1]) > 0


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's bigint."""
    return pa.array(values.view(np.int64))


def text_bytes(words: Words, i: int) -> bytes:
    return words.data[words.offsets[i] : words.offsets[i + 1]].tobytes()
