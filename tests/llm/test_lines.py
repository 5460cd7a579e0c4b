"""Recurring lines by template, on a small hand-made corpus."""

from collections import defaultdict
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from spendlens.llm.lines import without_recurring_lines


def cleaned(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string").repartition(3)
    out = without_recurring_lines(docs, **options)
    assert out.columns == docs.columns
    return {r.doc_id: r.text for r in out.collect()}


def test_drops_templates_but_for_the_first(spark):
    texts = [f"own {'abc'[i % 3] * (i + 1)}\nPosted on 2024-01-{i:02} by admin \n\nNice to see you here again my dear friend {name}\nend {'z' * i}"
             for i, name in enumerate(["Ann", "Bob", "Cy", "Dee"])]
    got = cleaned(spark, texts)
    assert got[0] == texts[0]
    for i in (1, 2, 3):
        assert got[i] == f"own {'abc'[i % 3] * (i + 1)}\n\nend {'z' * i}"


def test_equal_lines_recur_from_the_second_document_on(spark):
    line = "the same long line of words, on 2024-01-02"
    got = cleaned(spark, [f"a\n{line}", f"b\n{line}", "c\nthe same long line of words, on 2024-01-03", "twice\ntwice"])
    assert got == {0: f"a\n{line}", 1: "b", 2: "c", 3: "twice\ntwice"}
    got = cleaned(spark, [f"a\n{line}", f"b\n{line}", "c\nno date here"])
    assert got == {0: f"a\n{line}", 1: "b", 2: "c\nno date here"}
    dated = ["seen on 2024-01-02", "seen on 2024-01-03"]
    assert cleaned(spark, dated) == dict(enumerate(dated))


def test_lines_with_few_fixed_words_are_no_template(spark):
    own = [f"We saw the {x}\nThey went to the old {x}\non the way <{i}> <{i}> <{i}> <{i}> {x}" for i, x in enumerate(["cat", "dog", "sea", "sun"])]
    assert cleaned(spark, own) == dict(enumerate(own))


def test_templates_beside_each_other_in_a_leaf(spark):
    names = ["Ann", "Bob", "Cy", "Dee"]
    ways = ["Nice to see you here again my dear friend {}", "Nice to see {} has won one of our prizes", "Nice to see that all is well with us today"]
    texts = [f"{'abcd'[i]}\n" + "\n".join(w.format(x) for w in ways) for i, x in enumerate(names)] + [ways[2]] * 5
    assert cleaned(spark, texts) == {0: texts[0], 1: "b", 2: "c", 3: "d"}


def test_odd_texts(spark):
    texts = [None, "", " \n\n", "1 2 3", "4 5 6", "7 8 9", "same", "same", "copy\ncopy", "copy", "copy\nnew", "x" * 200_000 + "1"]
    got = cleaned(spark, texts)
    assert got == {i: t for i, t in enumerate(texts) if i not in (7, 9)} | {8: "copy", 10: "new"}
    assert cleaned(spark, []) == {}


def test_long_documents(spark):
    own = [f"{w} alone" for w in ("a" * n for n in range(1, 3000))]
    got = cleaned(spark, ["menu bar", "menu bar", "\n".join(x for line in own for x in (line, "menu bar"))])
    assert got == {0: "menu bar", 2: "\n".join(own)}


def test_unique_lines_stay_in_a_large_corpus(spark):
    """Lines that differ in three of eight parts are no template, however many there are."""
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('it was said that one and all of the b', char(97 + id % 26), sha2(string(id), 224), "
        "' came by and c', sha2(string(id + 1), 224), ' took it to d', sha2(string(id + 2), 224), ' for ever') AS text")
    docs = docs.withColumn("text", F.translate("text", "0123456789", "ghijklmnop"))  # no variable fields
    assert without_recurring_lines(docs).count() == 20_000


def test_paragraphs_of_files_with_carriage_returns(spark):
    texts = [f"{w} first\r\n\r\n\t\r\n{w} second\r\nthe end\r\n" for w in ("one", "two", "three")]
    assert cleaned(spark, texts) == {0: texts[0]} | {i: t.replace("the end\r\n", "") for i, t in enumerate(texts) if i}


def expected(texts):
    """The same rules by comparing words, document by document."""
    lines = []
    for doc, text in enumerate(texts):
        for n, line in enumerate(text.split("\n")):
            if line := line.strip(" "):
                words = ["<*>" if any(c.isdigit() for c in w) else w for w in line.split(" ")]
                words = words if 2 * words.count("<*>") <= len(words) else line.split(" ")
                lines.append((doc, n, line, tuple(words)))
    groups, dropped = defaultdict(list), set()
    for doc, n, line, words in lines:
        groups[line].append((doc, n, words))
        if words != tuple(line.split(" ")):
            groups[words].append((doc, n, words))
        rest, size = words[3:], min(8, len(words) - 3)
        if len(rest) - rest.count("<*>") - len(rest) // 4 >= 5:
            parts = [rest[i * len(rest) // size:(i + 1) * len(rest) // size] for i in range(size)]
            for open_ in combinations(range(size), size // 4):
                groups[(len(words), words[:3], open_, *(p for i, p in enumerate(parts) if i not in open_))].append((doc, n, words))
    for key, found in groups.items():
        docs, varied = {doc for doc, *_ in found}, len({words for *_, words in found}) > 1
        if len(docs) >= (2 if isinstance(key, str) else 3) and (varied or not isinstance(key[0], int)):
            dropped |= {(doc, n) for doc, n, _ in found if (doc, n) != min(found)[:2]}
    kept = {doc: [x for n, x in enumerate(text.split("\n")) if (doc, n) not in dropped] for doc, text in enumerate(texts)}
    return {doc: "\n".join(x) for doc, x in kept.items() if any(map(str.strip, x)) or not texts[doc].strip()}


def test_equals_a_comparison_of_words(spark):
    random = Random(5)
    word = lambda: "".join(random.choices("abcdefghij", k=9))
    ways = ["on the way {} met us at the old mill today", "page {} of 12", "we said {} and {} and so on for all of the {} day", "the end"]
    texts = ["\n".join([word(), *(random.choice(ways).format(*(random.choice((word(), str(random.randint(0, 99)))) for _ in range(3)))
                                  for _ in range(random.randint(0, 4))), ""]) for _ in range(60)]
    assert cleaned(spark, texts) == expected(texts)
