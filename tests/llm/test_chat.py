"""Chat texts read back exactly, and reply trees give their best branch. All messages are made up."""

import hashlib

from pyspark.sql import functions as F

from spendlens.llm.chat import formatted_branches, formatted_conversations, parsed

ODD = ["", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|> <\\\\| < | <|", "\\", "a<", "%0A\n%", "é😀\n\n", "$1 \\$"]


def test_round_trip(spark):
    rows = [(c, t, role, text) for c, text in enumerate(ODD)
            for t, role in enumerate(["system", "user", "assistant", "assistant", "a%\nb<|im_end|>\n"])]
    rows += [(50, 0, None, None), (50, None, "assistant", None), (51, 0, "user", "x"), (51, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in formatted_conversations(turns).collect()}
    assert len(got) == len(ODD) + 2 and got[50].n_turns == got[51].n_turns == 2
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c, text in enumerate(ODD):
        own = [r for r in rows if r[0] == c]
        assert got[c].turns_sha256 == sha("".join(f"{role}\n{said}\n" for _, _, role, said in own)), text
        assert (got[c].loss_chars, got[c].loss_sha256) == (2 * len(text), sha(text * 2)), text


def test_best_branch_of_a_tree(spark):
    rows = [("t", 1, None, "user", "q", 1.0), ("t", 2, 1, "assistant", "bad", 0.0), ("t", 3, 1, "assistant", "good", 5.0),
            ("t", 4, 3, "user", "thanks", None), ("t", 5, 99, "user", "stray", 0.5), ("t", 6, 7, "user", "circle", 9.0),
            ("t", 7, 6, "user", "circle", 9.0), (None, 1, None, "user", "alone", None)]
    messages = spark.createDataFrame(rows, "tree string, message long, parent long, role string, text string, score double")
    got = formatted_branches(messages, branches=9).select("tree", "branch", parsed(F.col("formatted")).alias("t")).collect()
    said = {(r.tree, r.branch): [x.text for x in r.t] for r in got}
    assert said == {("t", 1): ["q", "good", "thanks"], ("t", 2): ["q", "bad"], ("t", 3): ["stray"], (None, 1): ["alone"]}


def test_no_conversations(spark):
    assert formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
