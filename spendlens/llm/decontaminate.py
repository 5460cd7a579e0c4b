"""Removing benchmark passages from training texts.

The test items are indexed in one generalised suffix automaton over their words. Reading a text word
by word, the automaton knows after each word how long a stretch of the text just read also stands in
some item. A stretch of a window's length or more is a hit. Items shorter than a window count as one
window each.

Most of a corpus shares no three words in a row with any item, so only stretches of words whose
neighbours are neighbours in some item are put through the automaton. That test runs on word hashes
for megabytes of text at once and never hides a hit; the automaton compares the words themselves.

The automaton is broadcast. Large test sets are divided among several of bounded size. Each reads all
texts, one after the other, and a text's hits are put together before they are counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import table
from spendlens.llm.words import ALNUM, encoded, text_pieces, words_of

WINDOW = 13
#: About half a gigabyte of automaton. Larger test sets are divided among several.
MOST_ITEM_WORDS = 1_000_000


class SuffixAutomaton:
    """All word sequences inside the items, in one state machine."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Items by (state, window length); a state has one word sequence of each length.
        self.items: dict[tuple[int, int], set[str]] = defaultdict(set)
        for _, words in items:
            last = 0
            for word in words:
                last = self._extended(last, word)
        for name, words in items:
            size = min(window, len(words))
            for i, (state, length) in enumerate(self.read(words)):
                if size and i + 1 >= size:
                    self.items[self.at_length(state, size), size].add(name)
        self.sizes = sorted({size for _, size in self.items})

    def _state(self, length: int, link: int, follow: dict[bytes, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly the sequences that end `state`, then `word`."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        copy = self._state(self.length[state] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = copy
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extended(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def read(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """After each word: the state, and how many of the last words stand together in an item."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def at_length(self, state: int, size: int) -> int:
        """The state of the last `size` words, where `state` stands for at least as many."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every window found in some words."""
        for i, (state, length) in enumerate(self.read(words)):
            for size in self.sizes:
                if size > length:
                    break
                if found := self.items.get((self.at_length(state, size), size)):
                    yield i + 1 - size, i + 1, found


class Matcher:
    """The automaton, with the item words and word pairs that decide which stretches it reads."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.automaton = SuffixAutomaton(items, window)
        self.shortest = self.automaton.sizes[0] if self.automaton.sizes else 0
        lists = [words_of([b" ".join(words)], ALNUM).hashes() for _, words in items]
        self.vocabulary = np.unique(np.concatenate([*lists, np.empty(0, np.uint64)]))
        ids = [np.searchsorted(self.vocabulary, x) for x in lists]
        pairs = [x[:-1] * len(self.vocabulary) + x[1:] for x in ids]
        self.pairs = np.unique(np.concatenate([*pairs, np.empty(0, np.int64)]))

    def values(self) -> tuple[dict, dict]:
        """The index as built-in and numpy values, from which of() makes it again."""
        return {k: v for k, v in vars(self).items() if k != "automaton"}, vars(self.automaton)

    @classmethod
    def of(cls, values: tuple[dict, dict]) -> Matcher:
        matcher, automaton = cls.__new__(cls), SuffixAutomaton.__new__(SuffixAutomaton)
        vars(automaton).update(values[1])
        vars(matcher).update(values[0], automaton=automaton)
        return matcher

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of words, each within one text, outside which no window can lie."""
        if not self.shortest or not len(hashes):
            return
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == hashes
        joined = known[:-1] & known[1:]
        joined[first[(first > 0) & (first < len(hashes))] - 1] = False
        if len(self.pairs):
            at = np.flatnonzero(joined)
            codes = ids[at] * len(self.vocabulary) + ids[at + 1]
            near = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            joined[at[self.pairs[near] != codes]] = False
        else:
            joined[:] = False
        cuts = np.concatenate([[0], np.flatnonzero(~joined) + 1, [len(hashes)]])
        for k in np.flatnonzero(np.diff(cuts) >= self.shortest):
            if known[cuts[k]]:
                yield int(cuts[k]), int(cuts[k + 1])


class Hits:
    """Some texts, with the words and items that one matcher after the other finds in them."""

    def __init__(self, texts: list[bytes]) -> None:
        self.words = words_of([t.lower() for t in texts], ALNUM)
        self.lengths = [len(t) for t in texts]
        self.hit = np.zeros(len(self.words.starts) + 1, np.int8)
        self.items: dict[int, set[str]] = defaultdict(set)

    def add(self, index: Matcher) -> None:
        words = self.words
        for start, end in index.stretches(words.hashes(), words.first):
            text = int(np.searchsorted(words.first, start, "right")) - 1
            for a, b, found in index.automaton.hits([words.word(i) for i in range(start, end)]):
                self.hit[start + a : start + b] = 1
                self.items[text] |= found

    def results(self) -> Iterator[tuple[int, int, int, list[str], list[list[int]]]]:
        """For each text: words, hit words, longest hit stretch, items, and hit byte ranges."""
        words, hit, items = self.words, self.hit, self.items
        offset = 0
        for k, length in enumerate(self.lengths):
            a, b = int(words.first[k]), int(words.first[k + 1])
            edges = np.flatnonzero(np.diff(hit[a:b], prepend=0, append=0)) if k in items else np.empty(0, int)
            starts, ends = edges[::2] + a, edges[1::2] + a
            spans = [[int(words.starts[x]) - offset, int(words.ends[y - 1]) - offset] for x, y in zip(starts, ends)]
            yield b - a, int(hit[a:b].sum()), int(max(ends - starts, default=0)), sorted(items.get(k, ())), spans
            offset += length + 1


def _parts(items: Iterable[tuple[str, str]], window: int, most: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items as words, in parts of at most `most` words. Longer items are cut so that no window is lost."""
    most = max(most, window)
    part, size = [], 0
    for name, text in items:
        found = words_of([encoded(text, lower=True)], ALNUM)
        n = len(found.starts)
        for start in range(0, n - window + 1, most - window + 1) if n > most else [0]:
            words = [found.word(i) for i in range(start, min(n, start + most))]
            if part and size + len(words) > most:
                yield part
                part, size = [], 0
            part.append((name, words))
            size += len(words)
    yield part


def matcher(items: DataFrame, window: int = WINDOW) -> list[Broadcast]:
    """Indexes test items (item_id, text), in as many parts as their size asks for. Null and empty texts match nothing."""
    rows = items.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    # Plain values can be read by executors that don't have this package installed.
    send = items.sparkSession.sparkContext.broadcast
    return [send(Matcher(part, window).values()) for part in _parts(rows.toLocalIterator(), window, MOST_ITEM_WORDS)]


def _loaded(part: Broadcast, alone: bool) -> Matcher:
    """A part of the index. One of several is read anew each time, as `value` would keep all of them in memory."""
    return Matcher.of(part.value if alone or not hasattr(part, "_path") else part.load_from_path(part._path))


def contamination(text: Column, index: list[Broadcast]) -> Column:
    """What a text shares with the test items.

    Struct of n_words, n_hit (words inside any window that also stands in an item), longest (most
    such words in a row), items (their ids as strings, sorted), and rest: the text without those
    words and what stands between them. rest is null where nothing was found. A null text has no
    words. Words are runs of letters and digits; A-Z and a-z are the same.
    """

    @F.arrow_udf("n_words long, n_hit long, longest long, items array<string>, rest string")
    def match(texts: pa.Array) -> pa.Array:
        alone = len(index) == 1
        cut = (data for _, data in text_pieces(texts))
        rows = []
        # A single part stays loaded, so only one piece at a time needs memory.
        for group in ([data] for data in cut) if alone else [list(cut)]:
            found = [Hits(data) for data in group]
            for part in index:
                loaded = _loaded(part, alone)
                for hits in found:
                    hits.add(loaded)
                del loaded
            results = (result for hits in found for result in hits.results())
            for text, (n_words, n_hit, longest, items, spans) in zip((t for data in group for t in data), results):
                rest = None
                if spans:
                    borders = [0, *(x for span in spans for x in span), len(text)]
                    rest = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])).decode("utf-8", "replace")
                rows.append((n_words, n_hit, longest, items, rest))
        types = {"n_words": pa.int64(), "n_hit": pa.int64(), "longest": pa.int64(), "items": pa.list_(pa.string()), "rest": pa.string()}
        columns = zip(*rows) if rows else [[]] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    return match(text)


def is_contaminated(match: Column, percent: int = 5) -> Column:
    """Whether hit words make up at least `percent` of a text's words."""
    return (match.n_hit > 0) & (100 * match.n_hit >= percent * match.n_words)


def decontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """Documents without benchmark passages, in the columns they came with.

    A document goes if hit words make up `percent` of it or more. From other documents the matching
    passages are cut out; documents without any stay as they are, null and empty texts included.
    """
    match = "benchmark match"
    checked = docs.withColumn(match, contamination(F.col("text"), matcher(items, window)))
    kept = checked.where(~is_contaminated(F.col(match), percent))
    return kept.withColumn("text", F.coalesce(F.col(match).rest, "text")).drop(match)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark: hit words, items found, and the verdict."""
    index = matcher(table(spark, folder, "benchmark"))
    match = table(spark, folder, "documents").select("doc_id", contamination(F.col("text"), index).alias("m"))
    return match.select(
        "doc_id",
        "m.n_words",
        "m.n_hit",
        F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("m.items"), ","), 256).alias("items_sha256"),
        is_contaminated(F.col("m")).alias("contaminated"),
        "m.longest",
    )
