"""Dropping lines that follow a template recurring across documents.

Lines are parsed by a tree of fixed depth, as log lines are: first by their number of tokens, then by
their leading tokens. Tokens with digits are variable fields and count as equal. Within a leaf of the
tree, a line recurs if all its tokens but the variable ones are the same in enough documents, or if it
differs from enough others in the same few places only, so that names and other words can vary too.
Lines that are the same word for word recur from the second document on.

The first line of each template stays, by doc_id and place; nothing that the corpus says only once is
lost. Only hashes and line numbers travel, not the lines. All steps are DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import stored, table

FIELD = "<*>"
#: White space around a line says nothing; a line of nothing else is blank.
BLANKS = " \t\r\x0b\x0c"
LEADING = 3
#: Documents in which a template with variable fields must stand to be dropped.
RECURRING = 3
#: Stretches that a line is cut into after its leading tokens, and the share of them that lines of a template have in common.
STRETCHES, SIMILAR = 8, 0.75
#: Words after the leading tokens that must be the same before another one counts as variable.
FIXED = 5
#: Tasks that the lines of one template are spread over.
SALTS = 16


def parsed_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (number from 0), and hashes of its leaf, its template, its text, and up to eight stretches
    of what follows its leading tokens.

    The text's hash is null where the template has no variable fields and so is the text. Variable fields are masked in templates. Where most tokens are variable, the line stands for itself.
    Lines with too few fixed words for another to be variable have no stretches. Blank lines, such as a lone carriage return, are left out.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.withColumn("text", F.trim("text", F.lit(BLANKS))).where("text != ''")
    masked = F.regexp_replace("text", r"(?<!\S)[^\s\d]*+\d\S*+", FIELD)
    lines = lines.withColumn("masked", F.when(F.col("text").rlike(r"\d"), masked).otherwise(F.col("text")))
    count = lambda text, part: F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))
    tokens = count(F.col("masked"), " ") + 1
    fixed = 2 * count(F.col("masked"), FIELD) / len(FIELD) <= tokens
    template = F.when(fixed, F.col("masked")).otherwise(F.col("text"))
    lines = lines.select("doc_id", "line", tokens.alias("tokens"), template.alias("template"),
                         F.when(template != F.col("text"), F.xxhash64("text")).alias("text"))
    border = lambda i, n: (i * n / F.least(n, F.lit(STRETCHES))).cast("int")
    stretch = lambda words, i: F.slice(words, border(i, F.size(words)) + 1, border(i + 1, F.size(words)) - border(i, F.size(words)))
    hashed = lambda words: F.transform(
        F.sequence(F.lit(0), F.least(F.size(words), F.lit(STRETCHES)) - 1),
        lambda i: F.xxhash64(stretch(words, i)))
    enough = lambda words: F.size(F.array_remove(words, FIELD)) - F.floor(F.size(words) * (1 - SIMILAR)) >= FIXED
    rest = F.slice(F.split("template", " "), F.lit(LEADING + 1), F.col("tokens"))
    # As the variable of a lambda, the template is split once and not again for every stretch.
    stretches = F.transform(F.array(rest), lambda words: F.when(enough(words), hashed(words)))
    leaf = F.xxhash64("tokens", F.substring_index("template", " ", LEADING))
    return lines.select("doc_id", "line", leaf.alias("leaf"), F.xxhash64("template").alias("template"), "text",
                        stretches[0].alias("stretches"))


def _found(lines: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Joins lines to distinct keys, spreading the lines of a very common key over many tasks."""
    keys = keys.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return lines.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS))).join(keys, [*on, "salt"])


def _later(lines: DataFrame, key: str, recurs: Column) -> DataFrame:
    """doc_id and line of all but the first line of every key whose lines, taken together, recur."""
    place = F.struct("doc_id", "line")
    first = lines.groupBy(key).agg(recurs.alias("recurs"), F.min(place).alias("first")).where("recurs").drop("recurs")
    found = _found(lines.select("doc_id", "line", key), first, [key])
    return found.where(place > F.col("first")).select("doc_id", "line")


def _similar(lines: DataFrame, recurring: int) -> DataFrame:
    """doc_id, line and group of lines that are the same as others of their leaf but for a few stretches.

    A group has the same stretches open and all others equal, so a leaf can hold many. It counts if its
    different wordings first stand in enough documents; copies of one wording say nothing about what
    varies. Of several groups, a line belongs to the one found in most documents.
    """
    lines = lines.where("stretches IS NOT NULL")
    leaves = lines.groupBy("leaf").agg((F.min("template") < F.max("template")).alias("mixed")).where("mixed").select("leaf")
    lines = stored(_found(lines, leaves, ["leaf"]).drop("salt"), "alike")
    wordings = lines.groupBy("leaf", "template", F.coalesce("text", "template").alias("text")).agg(
        F.min("doc_id").alias("doc_id"), F.first("stretches").alias("stretches"))
    choices = {n: [list(c) for c in combinations(range(n), int(n * (1 - SIMILAR)))] for n in range(FIXED + 1, STRETCHES + 1)}
    opened = F.coalesce(*(F.when(F.size("stretches") == n, F.lit(c)) for n, c in choices.items()))
    fixed = F.transform("stretches", lambda part, i: F.when(~F.array_contains("open", i), part))
    groups = wordings.withColumn("open", F.explode(opened)).select(
        "doc_id", "leaf", "template", F.xxhash64("leaf", "open", fixed).alias("group"))
    common = groups.groupBy("group").agg(
        F.count_distinct("doc_id").alias("n"), (F.min("template") < F.max("template")).alias("varied"))
    common = common.where(F.col("varied") & (F.col("n") >= recurring)).select("group", "n")
    own = _found(groups, common, ["group"]).groupBy("leaf", "template").agg(F.max(F.struct("n", "group")).group.alias("group"))
    return _found(lines.select("doc_id", "line", "leaf", "template"), own, ["leaf", "template"]).select("doc_id", "line", "group")


def _without(text: Column, dropped: Column) -> Column:
    """The text without the lines of a sorted array of line numbers."""
    lines = F.split(text, "\n")
    parts = F.struct(lines.alias("lines"), F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines))).alias("borders"))
    between = lambda p, i: F.slice(p.lines, F.get(p.borders, i - 1) + 2, F.get(p.borders, i) - F.get(p.borders, i - 1) - 1)
    # As the variable of a lambda, the text is split once and not again for every dropped line.
    kept = F.transform(F.array(parts), lambda p: F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(p.borders) - 1), lambda i: between(p, i))))
    return F.array_join(kept[0], "\n")


def without_recurring_lines(docs: DataFrame, recurring: int = RECURRING) -> DataFrame:
    """The documents without recurring lines, in the columns they came with.

    Equal lines recur if they stand in two documents, templates with variable fields in `recurring`.
    Documents of which nothing but blank lines is left are dropped; all they said stands in earlier ones.
    Null and blank texts stay as they are, as do documents without doc_id. Rows that repeat a doc_id
    count as one document.
    """
    lines = stored(parsed_lines(docs.where("doc_id IS NOT NULL")), "lines")
    copied, enough = F.min("doc_id") < F.max("doc_id"), F.count_distinct("doc_id") >= recurring
    later = _later(lines.withColumn("text", F.coalesce("text", "template")), "text", copied)
    later = later.union(_later(lines.where("text IS NOT NULL"), "template", enough))
    later = later.union(_later(_similar(lines, recurring), "group", F.lit(True)))
    dropped = later.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("dropped lines"))
    text = F.when(F.col("dropped lines").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped lines")))
    left = docs.join(dropped, "doc_id", "left").withColumn("text", text)
    return left.where(F.col("dropped lines").isNull() | F.col("text").rlike(r"\S")).select(docs.columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that still say something once recurring lines are gone, with their new texts."""
    return without_recurring_lines(table(spark, folder, "documents"))
