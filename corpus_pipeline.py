"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage works on everything the one before it kept, written to Parquet in between. All stages but the
last return documents in the columns they came with. Besides `documents`, the folder holds `labels`
(to learn quality rules from) and `benchmark` (test items that must not be trained on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import decontaminate, lines, mixing, quality, simhash, tokens
from spendlens.llm.tables import stored, table


def _measured(docs: DataFrame) -> DataFrame:
    """Brings n_chars in line with texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the rules learned from labelled ones reject."""
    judged = quality.fitted(docs, table(spark, folder, "labels")).judged(docs, "quality verdict")
    return judged.where("`quality verdict`.kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines whose template recurs across documents, but for the first of each."""
    return _measured(lines.without_recurring_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group with close fingerprints."""
    return simhash.one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are largely benchmark text, and cuts benchmark passages out of others."""
    return _measured(decontaminate.decontaminated(docs, table(spark, folder, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives each document a row for every time it is read. Sorting by place gives the training order."""
    plan = mixing.mixed(docs, tokens.token_totals(F.col("text"))).select(F.col("doc_id").alias("id"), "round", "place", "weight")
    plan = plan.dropDuplicates(["id", "round"])  # rows that repeat a doc_id are read in the same rounds
    return docs.join(plan, F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the documents of a folder through all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
