"""Words, hashes and word windows of many texts at once, as numpy arrays over one byte buffer.

Both word rules work on UTF-8 bytes: every byte of a non-ASCII character is 0x80 or more, so a
character class over ASCII is a 256-entry byte table. Texts are handled in pieces of a quarter
of a megabyte, so memory stays flat however many rows an Arrow batch holds; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Just under a power of two, so that the tables of powers() need not be twice as long.
PIECE_BYTES = 250_000

_BYTE = np.arange(256)
#: Digits, lower-case ASCII letters and everything outside ASCII.
ALNUM = (_BYTE >= 0x80) | ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
#: Everything but ASCII white space.
SPACED = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept and grown on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each range, from one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mixed((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts. first[i]:first[i + 1] are the words of text i."""

    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def word(self, i: int) -> bytes:
        return self.buffer[self.starts[i] : self.ends[i]]

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        data = np.frombuffer(self.buffer, np.uint8).astype(np.uint64) + np.uint64(1)
        return _range_hashes(data, self.starts, self.ends, _BYTE_BASE)


def words_of(texts: list[bytes], kind: np.ndarray) -> Words:
    """Maximal runs of bytes of a kind (ALNUM or SPACED) in each text."""
    buffer = b" ".join(texts) + b" "
    inside = np.zeros(len(buffer) + 1, np.int8)
    inside[1:] = kind[np.frombuffer(buffer, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    return Words(buffer, starts, ends, np.searchsorted(starts, offsets))


def stretch_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words starts[i]:ends[i], from the words' own hashes."""
    return _range_hashes(hashes, starts, ends, _WORD_BASE)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive words, across text borders too."""
    at = np.arange(max(0, len(hashes) - size + 1))
    return stretch_hashes(hashes, at, at + size)


def inside_texts(first: np.ndarray, size: int) -> np.ndarray:
    """Which starts of window_hashes() lie with the whole window inside one text."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return left[: max(0, len(left) - size + 1)] >= size


def encoded(text: object, lower: bool = False) -> bytes:
    """UTF-8 bytes of a text, empty for a null; `lower` changes A-Z only."""
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
    return data.lower() if lower else data


def pieces(texts: list[bytes], limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Consecutive slices of at most `limit` bytes together, or of one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def text_pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[slice, list[bytes]]]:
    """The same slices of an Arrow array of strings, with the UTF-8 bytes of their texts; a null counts as empty.

    Only one piece at a time is copied out of the Arrow buffer.
    """
    data = texts.cast(pa.binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(data), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(data):
        end = int(np.searchsorted(ends, limit + (ends[start - 1] if start else 0), "right"))
        end = max(end, start + 1)
        yield slice(start, end), [t or b"" for t in data.slice(start, end - start).to_pylist()]
        start = end
