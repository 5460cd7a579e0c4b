"""Removing passages that stand earlier in the corpus, by parsing documents relative to it.

A window of `WINDOW` words is a repeat if the same words also start at an earlier place: in a document
with a smaller doc_id, or further up in the same one. Every word inside a repeated window goes. Rows that
repeat a doc_id are documents of their own, in the order of row numbers that are stored with the texts.

Documents are cut into blocks at places that the words themselves decide on, so equal passages have equal
blocks wherever they stand. Each block is an entry of the reference index, under its anchor (the run of
words with the smallest hash around). A document is then read greedily as a row of factors:

1. Blocks found earlier in the index are copied whole. Neighbouring ones join up to long factors.
2. At the ends of factors, blocks differ although some of their windows are the same. Such blocks share
   their anchor with others. Only there are single windows compared.

So about one entry for eight words is shuffled, not one for every window. Repeats within a task are
settled there, so that a passage found everywhere sends one entry from each task.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import stored, table
from spendlens.llm.words import SPACED, Words, encoded, inside_texts, mixed, pieces, stretch_hashes, window_hashes, words_of

WINDOW, ANCHOR = 20, 6

#: Entries: where to meet equal ones, what has to be equal, and the place: first window << 32 | windows << 1 | settled.
ENTRY = "key long, content long, doc_id long, row long, place long"
Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _blocks(words: Words, _: object) -> Entries:
    """For each block: text number, first window and windows, hash of its anchor, hash of all its words."""
    hashes = words.hashes()
    starts = np.flatnonzero(inside_texts(words.first, WINDOW))
    if not len(starts):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    runs = window_hashes(hashes, ANCHOR)
    anchors = starts + sliding_window_view(runs, WINDOW - ANCHOR + 1)[starts].argmin(axis=1)
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    first, count = starts[new], np.diff(new, append=len(starts))
    text = words.text_of()[first]
    return text, first - words.first[text], count, runs[anchors[new]], stretch_hashes(hashes, first, first + count - 1 + WINDOW)


def _windows(words: Words, places: list[np.ndarray]) -> Entries:
    """The same for every single window of the given blocks."""
    counts = np.array([len(p) for p in places])
    text, place = np.repeat(np.arange(len(places)), counts), np.concatenate(places).astype(np.int64)
    count = (place & 0xFFFFFFFF) >> 1
    text, first = np.repeat(text, count), np.repeat(place >> 32, count)
    first += np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
    hashes, at = words.hashes(), first + words.first[text]
    content = stretch_hashes(hashes, at, at + WINDOW)
    return text, first, np.ones(len(first), np.int64), content, content


def _settled(doc: np.ndarray, row: np.ndarray, first: np.ndarray, count: np.ndarray, key: np.ndarray, content: np.ndarray) -> pd.DataFrame:
    """Entries to compare with other tasks: the first of each content here. The rest are repeats already;
    neighbouring ones are joined and sent along under keys of their own."""
    order = np.lexsort((first, row, doc, content))
    again = np.append(False, content[order][1:] == content[order][:-1])
    new, known = order[~again], order[again]
    known = known[np.lexsort((first[known], row[known]))]
    d, r, f, c = doc[known], row[known], first[known], count[known]
    heads = np.flatnonzero(np.append(True, (r[1:] != r[:-1]) | (f[1:] != f[:-1] + c[:-1]))) if len(known) else known
    c = np.add.reduceat(c, heads) if len(known) else c
    d, r, f = d[heads], r[heads], f[heads]
    own = mixed(mixed(r.astype(np.uint64)) ^ f.astype(np.uint64))
    return pd.DataFrame({
        "key": np.concatenate([key[new], own]).view(np.int64),
        "content": np.concatenate([content[new], own]).view(np.int64),
        "doc_id": np.concatenate([doc[new], d]),
        "row": np.concatenate([row[new], r]),
        "place": np.concatenate([first[new] << 32 | count[new] << 1, f << 32 | c << 1 | 1]),
    })


def _entries(docs: DataFrame, parse: Callable[[Words, object], Entries]) -> DataFrame:
    """Parses documents (doc_id, row, text, places) into entries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data, places = [encoded(t) for t in batch["text"]], list(batch["places"])
            ids, rows = batch["doc_id"].to_numpy(), batch["row"].to_numpy()
            found = []
            for piece in pieces(data):
                text, *entries = parse(words_of(data[piece], SPACED), places[piece])
                found.append((ids[piece][text], rows[piece][text], *entries))
            if found:
                yield _settled(*map(np.concatenate, zip(*found)))

    return docs.select("doc_id", "row", "text", "places").mapInPandas(run, ENTRY)


def _judged(entries: DataFrame) -> DataFrame:
    """row, place and repeated: true if the content stands earlier, false if only others share its key."""
    same_key = Window.partitionBy("key").orderBy("content", "doc_id", "row", "place")
    whole = same_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    repeated = (F.col("place").bitwiseAND(F.lit(1)) == 1) | F.coalesce(
        F.lag("content").over(same_key) == F.col("content"), F.lit(False))
    shared = F.first("content").over(whole) != F.last("content").over(whole)
    return entries.select("row", "place", repeated.alias("repeated"), shared.alias("shared")).where(
        "repeated OR shared").drop("shared")


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy(F.col("row").alias("r")).agg(F.collect_list("place").alias("places"))


def without_windows(text: Column, places: Column) -> Column:
    """Struct of n_words, n_removed, factors (first word and end of each removed stretch) and kept (the other
    words, one space apart). places: repeated windows, packed as in entries; null for none."""

    @F.pandas_udf("n_words long, n_removed long, factors array<array<long>>, kept string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, place in zip(texts, places):
            words = encoded(text).split()
            factors = []
            kept = words
            if place is not None and len(place):
                first, count = place >> 32, (place & 0xFFFFFFFF) >> 1
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, first + count - 1 + WINDOW, -1)
                gone = np.cumsum(depth[:-1]) > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                factors = edges.reshape(-1, 2).tolist()
                borders = [0, *edges.tolist(), len(words)]
                kept = [w for a, b in zip(borders[::2], borders[1::2]) for w in words[a:b]]
            rows.append((len(words), len(words) - len(kept), factors, b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "factors", "kept"])

    return cut(text, places)


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, factors and kept for every document (doc_id, text).

    Null, empty and short texts repeat nothing. Rows without doc_id have no place in the order; they are
    returned whole and repeat nothing. Of equal rows with one doc_id, one keeps its text.
    """
    docs = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "rows")
    named = docs.where("doc_id IS NOT NULL")
    blocks = stored(_judged(_entries(named.withColumn("places", F.lit(None).cast("array<long>")), _blocks)), "blocks")
    ends = named.join(_by_document(blocks.where("NOT repeated")), F.col("row") == F.col("r"))
    windows = _judged(_entries(ends, _windows)).where("repeated")
    repeats = _by_document(blocks.where("repeated").union(windows))
    parsed = docs.join(repeats, F.col("row") == F.col("r"), "left")
    return parsed.select("doc_id", without_windows(F.col("text"), F.col("places")).alias("x")).select("doc_id", "x.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them repeat earlier passages, and a digest of the rest."""
    found = without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"),
                        F.size("factors").alias("n_factors"))
