"""Reply trees turned into chat training texts.

Messages answer one another, so a discussion is a tree. Every path from an opening message to a
message without replies is one possible conversation. Self-joins of the messages find these paths:
first the stretches without branches, then their continuations after each branching. Only message ids
travel through these joins. The best-scored paths of a tree are then written out with turn markers, along
with the spans that count for the training loss. All steps are DataFrame expressions.

Template: ``<|im_start|>role``, line feed, text, ``<|im_end|>``, line feed. A text may hold such
marks itself. ``<|`` inside a text is written ``<\\|``, and one more backslash is added wherever some
stand between the two characters already, so that every text can be read back exactly. In roles,
percent signs and line feeds are percent-encoded as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.session import checkpoint_dir

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_out(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def chains(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each answering the one before.

    Turns are ordered by turn, role and text, nulls first, so repeated turn numbers have a fixed
    order and every row stays.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree"),
        F.row_number().over(order).cast("long").alias("message"),
        "role",
        "text",
    ).select(
        "tree",
        "message",
        F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def _at(key: str) -> Column:
    """Joins on a tree (which may be null) and one of its messages, named t and m on the other side."""
    return F.col("tree").eqNullSafe(F.col("t")) & (F.col(key) == F.col("m"))


def threads(messages: DataFrame) -> DataFrame:
    """Cuts reply trees into threads, runs of messages in which each is the only answer to the one before.

    messages: tree, message, parent, score. Returns tree, path (the thread's message ids), parent (the
    message it answers, null if it opens a tree), score (sum), answered. Every message points to the one it
    answers, then to where that one points, and so on; each join doubles the distance, so a thread of n
    messages takes log2(n) joins. Messages that only answer one another in a circle are left out.
    """
    counts = messages.where("parent IS NOT NULL").groupBy(F.col("tree").alias("t"), F.col("parent").alias("m")).count()
    nodes = messages.join(counts, _at("message"), "left").select(
        "tree", "message", "parent", "score", F.coalesce("count", F.lit(0)).alias("answers")).checkpoint()
    above = nodes.select(F.col("tree").alias("t"), F.col("message").alias("m"), F.col("answers").alias("siblings"))
    follows = F.coalesce(F.col("siblings") == 1, F.lit(False))
    nodes = nodes.join(above, _at("parent"), "left").select(
        "tree", "message", F.col("m").alias("parent"), "score", "answers",
        F.when(follows, F.col("m")).otherwise(F.col("message")).alias("head"),
        follows.cast("long").alias("steps"), (~follows).alias("done"),
    ).checkpoint()
    left, before = nodes.where("NOT done").count(), -1
    while left and left != before:
        ahead = nodes.select(F.col("tree").alias("t"), F.col("message").alias("m"), F.col("head").alias("next"),
                             F.col("steps").alias("more"), F.col("done").alias("last"))
        moved = nodes.where("NOT done").join(ahead, _at("head")).select(
            "tree", "message", "parent", "score", "answers", F.col("next").alias("head"),
            (F.col("steps") + F.col("more")).alias("steps"), F.col("last").alias("done"))
        nodes = nodes.where("done").union(moved).checkpoint()
        before, left = left, nodes.where("NOT done").count()
    return nodes.where("done").groupBy("tree", "head").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("steps", "message"))), lambda x: x.message).alias("path"),
        F.min_by("parent", "steps").alias("parent"),
        F.sum("score").alias("score"),
        (F.max_by("answers", "steps") > 0).alias("answered"),
    ).drop("head")


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of reply trees: tree, path (message ids), score (mean of its messages).

    messages: tree, message, parent, score. A message whose parent is null or missing opens a tree. A
    null score counts as 0. Copies of a message (same tree and id) must have been merged.
    """
    checkpoint_dir(messages.sparkSession)
    parts = threads(messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))).checkpoint()
    answers = parts.where("parent IS NOT NULL").select(
        F.col("tree").alias("t"), F.col("parent").alias("m"), F.col("path").alias("next"),
        F.col("score").alias("more"), F.col("answered").alias("open"))
    paths = parts.where("parent IS NULL").drop("parent")
    found = [paths]
    while not paths.where("answered").isEmpty():
        paths = paths.where("answered").withColumn("end", F.element_at("path", -1)).join(answers, _at("end")).select(
            "tree", F.concat("path", "next").alias("path"), (F.col("score") + F.col("more")).alias("score"),
            F.col("open").alias("answered")).checkpoint()
        found.append(paths)
    return reduce(DataFrame.unionByName, found).where("NOT answered").select(
        "tree", "path", (F.col("score") / F.size("path")).alias("score"))


def formatted_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best `branches` paths of every reply tree as chat training texts.

    messages: tree, message, parent, role, text, score. Other columns are ignored. Null roles and
    texts count as empty; of copies of a message id within a tree one is used, the smallest by role
    and text. Ties in score go to the path with the smaller message ids.

    Returns tree, branch (1 is the best), score, formatted, and loss_spans: start and end, in
    characters of `formatted`, of every assistant text.
    """
    merged = messages.where("message IS NOT NULL").groupBy("tree", "message").agg(
        F.min(F.struct("role", "text", "parent", "score")).alias("m")
    ).select("tree", "message", "m.*")
    ranks = Window.partitionBy("tree").orderBy(F.desc("score"), "path")
    chosen = reply_paths(merged).withColumn("branch", F.row_number().over(ranks)).where(F.col("branch") <= branches)
    steps = chosen.select(F.col("tree").alias("t"), "branch", F.col("score").alias("mean"),
                          F.posexplode("path").alias("step", "m"))
    marked = F.concat(F.lit(START), _role_out(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = steps.join(merged, _at("message")).groupBy(
        "tree", "branch"
    ).agg(
        F.first("mean").alias("score"),
        F.array_sort(F.collect_list(F.struct(
            "step", marked.alias("head"), body.alias("body"),
            F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"),
        ))).alias("turns"),
    )
    whole = lambda x: F.length(x.head) + F.length(x.body) + len(END)
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, x: F.struct(
            (done.at + whole(x)).alias("at"),
            F.when(x.trained, F.concat(done.spans, F.array(F.struct(
                (done.at + F.length(x.head)).alias("start"),
                (done.at + F.length(x.head) + F.length(x.body)).alias("end"),
            )))).otherwise(done.spans).alias("spans"),
        ),
        lambda done: done.spans,
    )
    return turns.select(
        "tree", "branch", "score",
        F.array_join(F.transform("turns", lambda x: F.concat(x.head, x.body, F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def parsed(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), exactly as they went in."""
    return F.transform(
        F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: x != ""),
        lambda x: F.struct(
            _role_in(F.substring_index(F.substr(x, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(x, F.locate("\n", x) + 1)).alias("text"),
        ),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats plain conversations and sums up what can be read back from the formatted texts.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (of all text under the loss spans, unescaped), formatted_chars.
    """
    read = formatted_branches(chains(turns)).select(
        F.col("tree").alias("conv_id"),
        "formatted",
        parsed(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(
            F.substr("formatted", s.start + 1, s.end - s.start))), "").alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
