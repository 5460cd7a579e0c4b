"""Exact token counts of texts and of their prefixes.

A text's prefix table holds the token count up to the end of every word, where a word is a run
without spaces or line feeds. No token of the supported tokenizers spans such a gap, so each entry
is the one before it plus the count of one more word:

    count(text[:end of word k]) = count(text[:end of word k - 1]) + count(word k)

Words repeat, so their counts are remembered by hash and the tokenizer itself runs only for words not seen
lately. Inside the word where a limit falls, every prefix near the limit gets a count of its own.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import table
from spendlens.llm.words import Words, encoded, text_pieces, words_of

WORD_TOKENIZER, MANY_LANGUAGES = "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken"

#: How byte-level tokenizers split a text before they look for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Every byte but the space and the line feed.
_APART = ~np.isin(np.arange(256), (0x20, 0x0A))


class WordCounts:
    """Token counts of words. Remembers a fixed number of them; a new word may take an older one's slot."""

    SLOTS = 1 << 20

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.longest = max(map(len, tokenizer.get_vocab()))
        self.hashes, self.counts = np.zeros(self.SLOTS, np.uint64), np.zeros(self.SLOTS, np.int64)

    def encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def of(self, words: Words) -> np.ndarray:
        hashes = words.hashes()
        slots = (hashes % np.uint64(self.SLOTS)).astype(np.int64)
        counts = self.counts[slots]
        new = np.flatnonzero(self.hashes[slots] != hashes)
        if len(new):
            _, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            found = [len(self.encode(words.word(i).decode("utf-8", "replace")).ids) for i in new[first]]
            counts[new] = np.array(found, np.int64)[same]
            slots, kept = np.unique(slots[new], return_index=True)
            self.hashes[slots], self.counts[slots] = hashes[new[kept]], counts[new[kept]]
        return counts

    def fit(self, word: str, limit: int) -> int:
        """Characters of the longest prefix of a word that has at most `limit` tokens.

        The encoding of the word tells where the limit is reached. A prefix may be cut into other tokens at its
        end, so all prefixes up to the length of the longest token further on are counted.
        """
        starts = [start for start, _ in self.encode(word).offsets]
        reached = starts[limit] if limit < len(starts) else len(word)
        for end in range(min(len(word), reached + self.longest), 0, -1):
            if len(self.encode(word[:end]).ids) <= limit:
                return end
        return 0


class PrefixTable:
    """Answers token questions about one text (UTF-8) without encoding it again."""

    def __init__(self, text: bytes, starts: np.ndarray, tokens: np.ndarray, counts: WordCounts) -> None:
        """starts: where each word starts. tokens: the tokens before each word, and those of the whole text."""
        self.text, self.starts, self.tokens, self.counts = text, starts, tokens, counts

    @classmethod
    def of(cls, text: str, counts: WordCounts) -> PrefixTable:
        words = words_of([encoded(text)], _APART)
        return cls(encoded(text), words.starts, np.append(0, np.cumsum(counts.of(words))), counts)

    @property
    def total(self) -> int:
        return int(self.tokens[-1])

    def count(self, length: int) -> int:
        """Tokens of the first `length` characters."""
        head = encoded(self.text.decode("utf-8", "surrogatepass")[:length])
        k = int(np.searchsorted(self.starts, len(head)))
        if not k:
            return 0
        last = words_of([head[self.starts[k - 1] :]], _APART)
        return int(self.tokens[k - 1] + self.counts.of(last).sum())

    def fit(self, limit: int) -> int:
        """Characters of the longest prefix that has at most `limit` tokens."""
        k = int(np.searchsorted(self.tokens, limit, "right")) - 1  # words that fit whole
        if k >= len(self.starts):
            return len(self.text.decode("utf-8", "surrogatepass"))
        start = self.starts[k]
        word = self.text[start:].replace(b"\n", b" ").partition(b" ")[0].decode("utf-8", "surrogatepass")
        return len(self.text[:start].decode("utf-8", "surrogatepass")) + self.counts.fit(word, int(limit - self.tokens[k]))


def token_counts(text: Column, tokenizer_file: str, limit: int | None = None) -> Column:
    """Struct of a text's token count (n_tokens) and the characters that fit the limit, if any (fit_chars).

    tokenizer_file is a `tokenizers` JSON file whose pre-tokenizer never joins text across white
    space. It is read here and sent to the executors once. Begin and end tokens are not added;
    special strings inside a text count as the library counts them. A null text counts as empty.
    """
    spark = SparkSession.getActiveSession()
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    ready: list[WordCounts] = []  # one for each task, made by its first batch

    @F.arrow_udf("n_tokens long, fit_chars long")
    def count(texts: pa.Array) -> pa.Array:
        from tokenizers import Tokenizer

        if not ready:
            tokenizer = Tokenizer.from_str(vocabulary.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            ready.append(WordCounts(tokenizer))
        totals = np.zeros(len(texts), np.int64)
        fits = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        for rows, data in text_pieces(texts):
            words = words_of(data, _APART)
            tokens = np.append(0, np.cumsum(ready[0].of(words)))
            totals[rows] = np.diff(tokens[words.first])
            offsets = np.append(0, np.cumsum([len(t) + 1 for t in data]))
            for i in np.flatnonzero(totals[rows] > limit) if limit is not None else ():
                a, b = words.first[i], words.first[i + 1]
                own = PrefixTable(data[i], words.starts[a:b] - offsets[i], tokens[a : b + 1] - tokens[a], ready[0])
                fits[rows.start + i] = own.fit(limit)
        return pa.StructArray.from_arrays([pa.array(totals), pa.array(fits)], ["n_tokens", "fit_chars"])

    return count(text)


def token_totals(text: Column, ranks_file: str | None = None) -> Column:
    """How many tokens a text has for a byte-level tokenizer; a null has none.

    ranks_file holds a base64 token and its rank in each line; by default it is the tokenizer for many languages in
    the folder TOKENIZER_DIR names. Special strings count as plain text. Without prefix counts this takes about
    a third of the time of token_counts().
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], MANY_LANGUAGES)
    lines = SparkSession.getActiveSession().sparkContext.broadcast(Path(path).read_bytes())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tiktoken import Encoding

        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines.value.splitlines())}
        encode = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for texts in batches:
            yield pa.array([len(encode(t.decode("utf-8", "replace"))) for _, piece in text_pieces(texts) for t in piece], pa.int64())

    return count(text)


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds a context limit, and how many of its
    characters fit. The tokenizer defaults to the word tokenizer in the folder TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    counted = table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(F.col("text"), path, limit).alias("t"),
    )
    return counted.select(
        "doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > limit).alias("over_limit"), "t.fit_chars"
    )
