"""Near-duplicate documents by SimHash fingerprint.

A fingerprint has 64 bits, one majority vote for each bit over the hashes of a text's word shingles.
Texts are linked when their fingerprints differ in few bits, and everything linked, directly or
through others, forms one group.

Candidates: with `distance` bits allowed and the 64 bits cut into 2 * distance blocks, at least
`distance` whole blocks of a linked pair are equal. So distinct fingerprints are gathered once for
each choice of `distance` blocks (20 choices of 32 bits for a distance of 3). Many slightly different
copies of one text can crowd a bucket. The fingerprints of crowded buckets are gathered by blocks half
as long instead (220 choices of 46 bits or more), so that at most 2 ** 18 of them can meet. Within a bucket, a
table of Hamming distances to fixed pivot fingerprints is made once; by the triangle inequality two
fingerprints whose distances to any pivot differ by more than `distance` can't be linked. The exact
distance decides on the pairs left.

Copies share a fingerprint and count once, and a bucket yields a link for each member, not for each
pair, so large groups of copies or near copies stay cheap and no group is cut.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import stored, table
from spendlens.llm.words import mixed, text_pieces

SHINGLE, DISTANCE, SEED = 3, 3, 42
#: Reference fingerprints, spread by a fixed mixing function.
PIVOTS = mixed(np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Fingerprints from which on a bucket is divided.
CROWDED = 10_000
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """A text's fingerprint as a long.

    A-Z are lower-cased, words are parted by ASCII white space, and every run of `shingle` words counts
    as often as it occurs. A shorter text is one shingle; a text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        from xxhash import xxh64_intdigest

        out = np.zeros(len(texts), np.uint64)
        place = np.arange(8) * 256
        for k, text in enumerate(text for _, piece in text_pieces(texts) for text in piece):
            words = text.lower().split()
            if not words:
                continue
            runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
            hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
            seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + place).ravel(), minlength=2048)
            votes = seen.reshape(8, 256) @ _BYTE_BITS
            out[k] = np.packbits(2 * votes.ravel() > len(hashes), bitorder="little").view(np.uint64)[0]
        return pa.array(out.view(np.int64))

    return fingerprints(text)


def linked(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """For each group of linked fingerprints, its first member paired with every other (positions)."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, links = np.arange(len(prints)), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            x = reached.pop()
            near = np.abs(table[left] - table[x]).max(axis=1) <= distance
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[x]) <= distance
            found, left = left[near], left[~near]
            links += [(int(root), int(y)) for y in found]
            reached += found.tolist()
    return links


def block_masks(distance: int, blocks: int) -> list[int]:
    """Bit masks of all but `distance` blocks. At least one covers only equal bits of any pair within the distance."""
    borders = np.linspace(0, 64, max(1, blocks) + 1).astype(int)
    parts = [(1 << int(b)) - (1 << int(a)) for a, b in zip(borders, borders[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, len(parts) - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _keyed(classes: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint under its bits below every mask."""
    keys = F.transform(F.array(*map(F.lit, masks)), lambda m: F.struct(
        m.alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits")))
    return classes.select("node", "fingerprint", F.explode(keys).alias("key"))


def buckets(classes: DataFrame, distance: int, crowded: int) -> DataFrame:
    """Arrays of (node, fingerprint) such that any two fingerprints within the distance meet in one of them."""
    keyed = _keyed(classes, block_masks(distance, 2 * distance))
    full = stored(keyed.groupBy("key").count().where(F.col("count") > crowded).select("key"), "crowded")
    near = keyed.join(full, "key", "left_semi").select("node", "fingerprint").distinct()
    finer = _keyed(near, block_masks(distance, 4 * distance))
    gathered = keyed.join(full, "key", "left_anti").unionByName(finer).groupBy("key").agg(
        F.collect_list(F.struct("node", "fingerprint")).alias("bucket"))
    return gathered.where(F.size("bucket") > 1).select("bucket")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    links: a, b. In turn, every node hands its larger, then its smaller neighbours to the smallest node
    it knows, until nothing changes; the number of turns grows with the logarithm of a group's size.
    """
    pairs = lambda frame: frame.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    mark = lambda frame: tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = pairs(links).distinct().checkpoint()
    before, now = None, mark(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = pairs(links).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = pairs(links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("x")).select("x.*")).distinct().checkpoint()
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, crowded: int = CROWDED
) -> DataFrame:
    """Groups documents (doc_id, text): doc_id, fingerprint (long), component_id.

    component_id is the smallest doc_id of the group. Null and empty texts form one group like any
    other copies. Rows that repeat a doc_id are returned as often; rows without doc_id link nothing
    and have a null component_id unless others share their fingerprint.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(met: pd.Series) -> pd.Series:
        def of(bucket: np.ndarray) -> list[dict]:
            nodes = [x["node"] for x in bucket]
            found = linked(np.array([x["fingerprint"] for x in bucket], np.int64).view(np.uint64), distance)
            return [{"a": nodes[x], "b": nodes[y]} for x, y in found]

        return met.map(of)

    found = buckets(classes.where("node IS NOT NULL"), distance, crowded)
    groups = components(found.select(F.explode(links("bucket")).alias("x")).select("x.a", "x.b"))
    named = classes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without near copies of an earlier one, in the columns they came with."""
    extra = near_duplicates(docs, shingle, distance).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
