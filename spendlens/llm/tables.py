"""Reading the corpus tables of a folder, and keeping intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendlens.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to a new folder beside the session's checkpoints, and read back from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = f"{checkpoint_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
