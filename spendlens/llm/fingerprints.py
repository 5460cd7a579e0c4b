"""Document fingerprints whose size grows with the text: every shingle hash below a fixed threshold.

A shingle is a run of characters, so texts without spaces have as many as others. Whether a hash is kept
depends on the hash alone. Two sketches therefore sample the same shingles, however unequal their documents:
a paragraph can be found in a book, and the sketch of several texts together is the union of theirs.

A text so short that no hash is below the threshold keeps its smallest one, which unions respect.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.words import inside_texts, mixed, stretch_hashes, text_pieces, window_hashes

#: Characters of a shingle, and one in how many shingles is kept.
SHINGLE, ONE_IN = 24, 64


def _kept(texts: list[bytes], shingle: int, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of all texts in a row, and how many each text has."""
    coded = [np.frombuffer(t.decode("utf-8", "replace").encode("utf-32-le"), "<u4") for t in texts]
    first = np.concatenate([[0], np.cumsum([len(c) for c in coded])]).astype(np.int64)
    values = mixed(np.concatenate([*coded, np.empty(0, "<u4")]).astype(np.uint64) + np.uint64(1))
    starts = np.flatnonzero(inside_texts(first, shingle))
    hashes = window_hashes(values, shingle)[starts]
    text_of = np.searchsorted(first, starts, "right") - 1
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < shingle))
    hashes = np.concatenate([hashes, stretch_hashes(values, first[short], first[short + 1])])
    text_of = np.concatenate([text_of, short])
    low = hashes < np.uint64(threshold)
    count = lambda which: np.bincount(which, minlength=len(texts))
    bare = np.flatnonzero((count(text_of) > 0) & (count(text_of[low]) == 0))
    if len(bare):  # nothing below the threshold: the smallest stays
        rest = np.flatnonzero(np.isin(text_of, bare))
        rest = rest[np.lexsort((hashes[rest], text_of[rest]))]
        low[rest[np.flatnonzero(np.diff(text_of[rest], prepend=-1))]] = True
    hashes, text_of = hashes[low], text_of[low]
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1]))[: len(hashes)]
    return hashes[new], count(text_of[new])


def sketch(text: Column, shingle: int = SHINGLE, one_in: int = ONE_IN) -> Column:
    """The text's fingerprint: a sorted array of distinct hashes, about one for `one_in` characters.

    A text shorter than a shingle is one shingle. Null and empty texts have an empty array. Hashes are halved
    to fit a signed long, so none is negative.
    """
    threshold = (1 << 64) // one_in

    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        parts = [_kept(data, shingle, threshold) for _, data in text_pieces(texts)]
        hashes = np.concatenate([h for h, _ in parts] + [np.empty(0, np.uint64)]) >> np.uint64(1)
        sizes = np.concatenate([[0], *(n for _, n in parts)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(hashes.astype(np.int64)))

    return hashed(text)


def _lowest(hashes: Column, one_in: int) -> Column:
    """Of a union of sketches, what belongs to a sketch: everything below the threshold, or else the smallest hash."""
    low = F.filter(hashes, lambda h: h < (1 << 63) // one_in)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(hashes, 1, 1))


def merged(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """The sketch of two texts taken together."""
    return _lowest(F.array_sort(F.array_union(a, b)), one_in)


def likeness(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for equal sketches, also if they are empty."""
    either = F.size(merged(a, b, one_in))
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(either, F.lit(1)))


def containment(part: Column, whole: Column, one_in: int = ONE_IN) -> Column:
    """Estimated share of a text's shingles that another text has too.

    1 for an empty text, and null for one too short to tell: its only hash is above the threshold.
    """
    found = F.when(F.get(part, F.lit(0)) < (1 << 63) // one_in, F.size(F.array_intersect(part, whole)) / F.size(part))
    return F.when((F.size(part) == 0) | (part == whole), 1.0).otherwise(found)


def printed(hashes: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(hashes, F.hex), ",")
