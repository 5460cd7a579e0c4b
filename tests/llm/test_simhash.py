"""Fingerprints against the plain definition, groups against a search over all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from spendlens.llm.simhash import block_masks, components, fingerprint, near_duplicates, one_of_each


def plain(text, shingle=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def grouped(prints, distance):
    names = list(prints)
    group = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for a in names:
            for b in names:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}É" for i in range(300)]
    texts = [None, "", " \n", "one", "One two"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 80, 400]))
        for _ in range(rng.choice([1, 3, 8])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    prints = {i: plain(t) for i, t in enumerate(texts)}
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == prints
    expected = grouped(prints, 3)
    assert {i: r.component_id for i, r in got.items()} == expected
    divided = near_duplicates(docs, crowded=2).collect()
    assert {r.doc_id: r.component_id for r in divided} == expected
    assert {r.doc_id for r in one_of_each(docs).collect()} == set(expected.values())


def test_close_pairs_agree_under_some_mask():
    rng = random.Random(5)
    for distance, blocks, bits in [(0, 0, 64), (1, 2, 32), (3, 6, 31), (3, 12, 46)]:
        masks = block_masks(distance, blocks)
        assert min((m & (2**64 - 1)).bit_count() for m in masks) >= bits
        for _ in range(200):
            changed = sum(1 << b for b in rng.sample(range(64), distance))
            assert any(changed & m == 0 for m in masks)


def test_long_chain_is_one_component(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(1, 61)}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, fingerprint string")
    assert near_duplicates(docs).count() == 0 and one_of_each(docs).columns == docs.columns
    assert spark.range(1).select(fingerprint(F.lit(None).cast("string"))).first()[0] == 0
