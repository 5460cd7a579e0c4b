"""Token alignment against a plain version that looks at every byte offset."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from spendlens.llm.alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, aligned, byte_level, document_alignment, pieces, shared_ends

TEXTS = ["A first text, with  some   spaces.\n\n\tand 12345 digits", "", None, " ", "   ", "é😀漢字 naïve ﬁ １ \x00\r\n", "<s>x</s> <|endoftext|> <0x41>",
         "a ▁ that is no space", "word", "word", "internationalization " * 400, " a  b   c\n d \n\n  e\u3000f \x1c g 's ' t", "x" * 3_000, "été́ Ωμέγα"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]


def expected(texts, files):
    """The alignment of each text, and its links."""
    (encode_a, bytes_a), (encode_b, bytes_b) = (make(open(f, "rb").read()) for make, f in zip((byte_level, pieces), files))
    out = []
    for text in texts:
        a, b = encode_a([text or ""])[0], encode_b([text or ""])[0]
        joined = [b"".join(t[i] for i in ids) for t, ids in ((bytes_a, a), (bytes_b, b))]
        if not text or any(x != f" {text}".encode() for x in joined):
            out.append((0, 0, 0, "", []))
            continue
        ends_a, ends_b = ({end: k for k, end in enumerate(accumulate(len(t[i]) for i in ids))} for t, ids in ((bytes_a, a), (bytes_b, b)))
        both, groups, links = sorted(ends_a.keys() & ends_b), [], []
        for low, high in zip([0, *both], both):
            x, y = (ids[ends[low] + 1 if low else 0:ends[high] + 1] for ids, ends in ((a, ends_a), (b, ends_b)))
            groups.append(f"{','.join(map(str, x))}|{','.join(map(str, y))}")
            links.append(x[-1] * len(bytes_b) + y[-1])
        out.append((len(a), len(b), len(groups), ";".join(groups), links))
    return out, len(bytes_b)


def test_shared_ends():
    random = np.random.default_rng(0)
    for n, share in [(1, 1), (50, 0.5), (400, 0.02), (400, 0.9)]:
        a, b = (np.flatnonzero(np.append(random.random(n) < share, True)) for _ in range(2))
        assert a[shared_ends(a, b, np.array([len(a) - 1]))].tolist() == sorted(set(a) & set(b))


def test_alignments(spark, files):
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(TEXTS)], "doc_id long, groups string, text string").repartition(2)
    got = [tuple(r)[1:] for r in sorted(aligned(docs, *files).collect())]
    want, _ = expected(TEXTS, files)
    assert got == want and got[0][2] > 10 and got[7][0] == 0
    assert aligned(docs.limit(0), *files).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_all_documents(spark, request, files, folder):
    path = request.getfixturevalue(folder)
    ids, texts = zip(*sorted(map(tuple, spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect())))
    alignments, size_b = expected(texts, files)
    n = Counter(link for *_, links in alignments for link in links)
    most = {}
    for link, k in n.items():
        most[link % size_b] = max(k, most.get(link % size_b, 0))
    want = [(i, *counts, len(links), sum(n[x] == most[x % size_b] for x in links), sum(n[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for i, (*counts, groups, links) in zip(ids, alignments)]
    assert sorted(map(tuple, document_alignment(spark, path).collect())) == want
