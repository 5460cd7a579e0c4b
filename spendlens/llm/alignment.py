"""Aligning the tokens of two tokenizers over the same texts.

Wherever a token of one tokenizer ends at the same byte as a token of the other, the text can be cut for both.
The shared cuts are found by divide and conquer. In a stretch of text, the shared end nearest to the middle is
searched by bisection in the other tokenizer's ends, then both halves are treated alike. What has no shared end
inside is a group: the smallest run of tokens of either side that cover the same bytes. Words, which both
tokenizers encode one by one, are such stretches from the start. All stretches of a piece of the corpus are
halved together, so numpy does the work of a level at once, and words met before are not aligned again.

The last tokens of a group are linked. How often each pair of ids is linked in the whole corpus tells which
translation of a token is the usual one. Two linked tokens end alike, so one is an ending of the other: there
are never more pairs than the vocabularies have endings, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import stored, table
from spendlens.llm.words import text_pieces

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<long>"

Encoder = Callable[[list[str]], list[list[int]]]
#: Neither tokenizer joins a single space to what stands before it, so words can be encoded one by one.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def byte_level_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: printable Latin-1 as it is, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level(file: bytes) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a byte-level tokenizer (a `tokenizers` JSON file). Texts are encoded with a space before them."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(file.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    letters, vocabulary = byte_level_letters(), tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(map(letters.__getitem__, token)) if set(token) <= letters.keys() else token.encode("utf-8")
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)], tokens


def pieces(file: bytes) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a sentencepiece model, which adds a space itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=file)
    names = model.id_to_piece(list(range(model.vocab_size())))
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode("utf-8")
              for i, name in enumerate(names)]
    return lambda texts: model.encode(texts, num_threads=1), tokens


def shared_ends(a: np.ndarray, b: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Which of the rising numbers a are also in b (rising), as sorted positions in a.

    borders: positions in a that are known to be shared, the last of them a's last; the stretches between them
    are searched.
    """
    found = [borders]
    low, high = np.append(0, borders[:-1] + 1), borders
    left = (low + high) // 2  # what lies from `left` up to `right` has been looked at
    right = left.copy()
    while True:
        open_ = (left > low) | (right < high)
        low, high, left, right = low[open_], high[open_], left[open_], right[open_]
        if not len(low):
            return np.sort(np.concatenate(found))
        middle = (low + high) // 2
        up = (right < high) & ((right - middle <= middle - left) | (left == low))
        at = np.where(up, right, left - 1)
        hit = b[np.minimum(np.searchsorted(b, a[at]), len(b) - 1)] == a[at]
        found.append(at[hit])
        left, right = np.where(up, left, at), np.where(up, at + 1, right)
        # A shared end splits its stretch; what has been looked at belongs to neither half.
        lows, highs = (low[hit], right[hit]), (left[hit], high[hit])
        miss = ~hit
        low, high = np.concatenate([low[miss], *lows]), np.concatenate([high[miss], *highs])
        new = (low[miss.sum():] + high[miss.sum():]) // 2
        left, right = np.concatenate([left[miss], new]), np.concatenate([right[miss], new])


class Words(dict):
    """Numbers words in the order they are first seen; `new` lists those not aligned yet."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Aligner:
    """Aligns texts in memory. a and b: files of a byte-level and a sentencepiece tokenizer.

    Words are aligned once and remembered, until they take too much room.
    """

    MOST_CHARS = 2_000_000

    def __init__(self, a: bytes, b: bytes) -> None:
        (self.encode_a, self.tokens_a), (self.encode_b, self.tokens_b) = byte_level(a), pieces(b)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x]) for x in (self.tokens_a, self.tokens_b))
        self.most = max(len(self.tokens_a), len(self.tokens_b))
        #: Each id as text with what can follow: another token of its side, the other side, the next group.
        self.after = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]
        self.forget()

    def forget(self) -> None:
        self.words, self.chars, self.printed = Words(), 0, []
        #: For each word: its tokens of either side (none if it is not given back) and its groups; then all words' links.
        self.counts, self.links = np.empty((0, 3), np.int64), np.empty(0, np.int64)

    def learn(self) -> None:
        """Aligns the new words, each with the space before it."""
        words, self.words.new = self.words.new, []
        whole = [f" {w}".encode("utf-8", "surrogatepass") for w in words]
        coded = zip(whole, self.encode_a(words), self.encode_b(words))
        coded = [(a, b) if w == b"".join(map(self.tokens_a.__getitem__, a)) == b"".join(map(self.tokens_b.__getitem__, b)) else ((), ())
                 for w, a, b in coded]
        n_a, n_b = (np.array([len(x[side]) for x in coded], np.int64) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(x[side] for x in coded), np.int64) for side in (0, 1))
        self.chars += sum(map(len, words))
        if not len(a):
            self.counts = np.concatenate([self.counts, np.zeros((len(words), 3), np.int64)])
            self.printed += [""] * len(words)
            return
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        last_a = shared_ends(ends_a, ends_b, np.cumsum(n_a)[n_a > 0] - 1)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        # A group is written as its tokens of one side, then those of the other.
        of_a, of_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(last_b + 1 - of_b, of_a)] = a
        order[np.arange(len(b)) + np.repeat(last_a + 1, of_b)] = b
        order[last_a + last_b + 1 - of_b] += self.most
        order[last_b + last_a + 1] += 2 * self.most
        printed = list(map(self.after.__getitem__, order.tolist()))
        ends = np.cumsum(n_a + n_b).tolist()
        self.printed += ["".join(printed[start:end]) for start, end in zip([0, *ends], ends)]
        groups = np.bincount(np.searchsorted(np.cumsum(n_a), last_a, "right"), minlength=len(words))
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, groups], axis=1)])
        self.links = np.concatenate([self.links, a[last_a] * len(self.tokens_b) + b[last_b]])

    def aligned(self, texts: list[bytes]) -> pa.RecordBatch:
        """The ALIGNED columns, with a row for each text."""
        if self.chars > self.MOST_CHARS:
            self.forget()
        words = [list(map(self.words.__getitem__, BETWEEN_WORDS.split(t.decode("utf-8", "replace")))) if t else [] for t in texts]
        self.learn()
        counts, n_words = self.counts, np.array([len(w) for w in words])
        at = np.fromiter(chain.from_iterable(words), np.int64)
        text_of = np.repeat(np.arange(len(texts)), n_words)
        whole = np.bincount(text_of[counts[at, 0] == 0], minlength=len(texts)) == 0
        at, text_of = at[whole[text_of]], text_of[whole[text_of]]
        sums = [np.bincount(text_of, counts[at, k], len(texts)).astype(np.int64) for k in range(3)]
        links = self.links[_ranges((np.cumsum(counts[:, 2]) - counts[:, 2])[at], counts[at, 2])]
        printed = ["".join(map(self.printed.__getitem__, w))[:-1] if ok else "" for w, ok in zip(words, whole)]
        columns = [*map(pa.array, sums), pa.array(printed, pa.string()),
                   pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sums[2])), pa.int32()), pa.array(links))]
        return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in ALIGNED.split(", ")])


def aligned(docs: DataFrame, a: str, b: str) -> DataFrame:
    """doc_id and the alignment of each text (doc_id, text) under the tokenizer files a (byte-level) and b (pieces).

    A text is encoded with a space before it, since b adds one. groups: "a1,a2|b1;a3|b2,b3", ids in order.
    links: the linked pairs, each as a's id times the size of b's vocabulary plus b's id. Texts that are null or
    empty, or that either tokenizer does not give back byte for byte, have no tokens.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(a).read_bytes(), Path(b).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            for piece, texts in text_pieces(batch["text"]):
                found = aligner.aligned(texts)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][piece], *found.columns], ["doc_id", *found.schema.names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {ALIGNED}")


def link_counts(alignments: DataFrame, size_b: int) -> DataFrame:
    """link, n (how often it occurs in all texts) and best: no other link of the same id of b occurs more often."""
    counts = alignments.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = counts.withColumn("b", F.pmod("link", F.lit(size_b)))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def with_usage(alignments: DataFrame, size_b: int) -> DataFrame:
    """The alignments with n_links, n_best (links that are the usual ones for their id of b) and count_sum (over links)
    in place of the links.

    alignments: stored, with a number for each row. The counts are broadcast: as linked tokens end
    alike, there is at most one link for each ending of a token.
    """
    counts = F.broadcast(link_counts(alignments, size_b))
    used = alignments.select("row", F.explode("links").alias("link")).join(counts, "link").groupBy("row").agg(
        F.count("*").alias("n_links"), F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("n").alias("count_sum"))
    return alignments.drop("links").join(used, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens under two tokenizers, their groups, and how usual its links are in the corpus.

    The tokenizer files are taken from a folder, by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    a, b = (os.path.join(tokenizers, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    found = aligned(table(spark, folder, "documents"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = stored(found.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups"), "aligned")
    return with_usage(found, len(pieces(Path(b).read_bytes())[1])).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
