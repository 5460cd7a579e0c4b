"""Fill-in-the-middle training texts: prefix, suffix and middle of a document in a new order.

A text is a row of units, such as characters, words or lines, named by a regular expression. One match of
the whole text keeps every repetition of the unit, so its list of ends says how many units there are and
where the text can be cut. Which documents are changed, and where they are cut, follows from a hash of
their ids: a document comes out the same in every run and whatever else is in the table.

Only cut offsets come back from Python. The parts are cut and put together as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import table

#: Units matched at once. A match remembers each of them, in about 100 bytes.
STRIDE = 1_000_000


@dataclass(frozen=True)
class Layout:
    """Marks of the parts, and per cent of documents that stay plain or start with the suffix.

    No mark may begin with what another one ends with, so that parts can be told apart again.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain: int = 10
    suffix_first: int = 20

    def order(self, form: str) -> tuple[str, str, str]:
        return (self.suffix, self.prefix, self.middle) if form == "spm" else (self.prefix, self.suffix, self.middle)


class Units:
    """Finds the ends of a text's units."""

    def __init__(self, unit: str) -> None:
        import regex

        self.whole = regex.compile(f"(?s)({unit})*+")
        self.stride = regex.compile(f"(?s)({unit}){{1,{STRIDE}}}+")

    def ends(self, text: str) -> np.ndarray | list[int] | None:
        """Where each unit ends, or None if the text is not a row of units. Longer texts are matched in strides."""
        if len(text) <= STRIDE:
            match = self.whole.fullmatch(text)
            return match and match.ends(1)
        found, at = [], 0
        while at < len(text):
            if not (match := self.stride.match(text, at)) or match.end() == at:
                return None
            found.append(np.array(match.ends(1)))
            at = match.end()
        return np.concatenate(found)


def cuts(text: Column, first: Column, second: Column, unit: str = ".") -> Column:
    """Struct of a text's number of units n, and of the character offsets low and high of two cuts.

    The cuts lie after first % (n + 1) and second % (n + 1) units. All is null if the text is not a row of units.
    """

    @F.pandas_udf("n long, low long, high long")
    def cut(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        units, rows = Units(unit), []
        for text, a, b in zip(texts, first, second):
            ends = units.ends(text)
            if ends is None:
                rows.append((None, None, None))
                continue
            n = len(ends)
            low, high = sorted((a % (n + 1), b % (n + 1)))
            rows.append((n, int(ends[low - 1]) if low else 0, int(ends[high - 1]) if high else 0))
        return pd.DataFrame(rows, columns=["n", "low", "high"], dtype="Int64")

    return cut(text, first, second)


def _part(text: Column, start: Column, end: Column | None = None) -> Column:
    """Characters start to end, counted from 0."""
    return F.substr(text, start.cast("int") + 1, (F.length(text) if end is None else end).cast("int") - start.cast("int"))


def with_infilling(docs: DataFrame, name: str, layout: Layout = Layout(), unit: str = ".", seed: int = 1) -> DataFrame:
    """The documents (doc_id, text) with a struct column `name`: n units, form, prefix_chars, middle_chars and output.

    form is psm (prefix, suffix, middle), spm (suffix first) or plain. Plain texts come out as they are, and
    their lengths of parts are null: texts that are empty, hold one of the marks, or are no row of units, and the
    share that the layout wants plain. A null text is empty, and a null doc_id counts as an empty one. Rows that
    repeat a doc_id are drawn alike. Other columns stay, whatever their names.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.greatest(*(F.contains(text, F.lit(m)).cast("int") for m in layout.order("psm"))) == 1
    form = (F.when((text == "") | marked | F.col(f"`{name}`.n").isNull() | (draw(2) % 100 >= 100 - layout.plain), "plain")
            .when(draw(3) % 100 < layout.suffix_first, "spm").otherwise("psm"))
    low, high = F.col(f"`{name}`.low"), F.col(f"`{name}`.high")
    prefix, middle, suffix = _part(text, F.lit(0), low), _part(text, low, high), _part(text, high)
    joined = lambda kind, *parts: F.concat(*(x for mark, part in zip(layout.order(kind), parts) for x in (F.lit(mark), part)))
    parts = docs.withColumn(name, cuts(text, draw(0), draw(1), unit))
    parts = parts.withColumn(name, F.struct(f"`{name}`.*", form.alias("form")))
    form = F.col(f"`{name}`.form")
    output = (F.when(form == "plain", text).when(form == "psm", joined("psm", prefix, suffix, middle))
              .otherwise(joined("spm", suffix, prefix, middle)))
    known = lambda size: F.when(form != "plain", size)
    return parts.withColumn(name, F.struct(
        F.coalesce(F.col(f"`{name}`.n"), F.lit(0)).alias("n"), form.alias("form"), known(low).alias("prefix_chars"),
        known(high - low).alias("middle_chars"), output.alias("output")))


def restored(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The original text of an output, from its marks."""

    def parts(kind: str) -> list[Column]:
        first, second, third = layout.order(kind)
        rest = F.substr(output, F.lit(len(first) + 1))
        one = F.substring_index(rest, second, 1)
        rest = F.substr(rest, F.length(one) + len(second) + 1)
        two = F.substring_index(rest, third, 1)
        return [one, two, F.substr(rest, F.length(two) + len(third) + 1)]

    (prefix, suffix, middle), (suffix_first, after, last) = parts("psm"), parts("spm")
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(after, last, suffix_first)).otherwise(output))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut between characters: its parts' lengths, and digests of the new text and of the text restored from it."""
    docs = with_infilling(table(spark, folder, "documents").select("doc_id", "text"), "x")
    return docs.select("doc_id", "x.n", "x.form", "x.prefix_chars", "x.middle_chars", F.sha2("x.output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("x.output"), F.col("x.form")), 256).alias("restored_sha256"))
