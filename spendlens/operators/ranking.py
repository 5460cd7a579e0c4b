"""Exact per-group ranks that stay distributed when one group holds most rows.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to one
task.  Here rows are ordered by a 64-bit hash; the top bits of the hash split
each group into up to 4,096 buckets.  Bucket sizes are counted and prefix-summed
(at most 4,096 rows per group), and rows are numbered within their
``(group, bucket)``, so no task ever sees more than one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def hash_rank(df: DataFrame, group: str, order_hash: Column, tiebreak: str, min_size: int = 1) -> DataFrame:
    """Add ``rank`` (1-based, by ``order_hash`` then ``tiebreak``) and ``group_size`` per ``group``.

    Groups of fewer than ``min_size`` rows are left out.
    """
    h = df.withColumn("__h", order_hash).withColumn("__b", F.shiftright(F.col("__h"), 64 - BUCKET_BITS))
    counts = h.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__c"))
    by_bucket = Window.partitionBy(group).orderBy("__b")
    offsets = counts.select(
        group, "__b",
        F.coalesce(F.sum("__c").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__off"),
        F.sum("__c").over(Window.partitionBy(group)).alias("group_size")).where(F.col("group_size") >= min_size)
    within = Window.partitionBy(group, "__b").orderBy("__h", tiebreak)
    ranked = h.join(offsets, [group, "__b"]).withColumn("rank", F.col("__off") + F.row_number().over(within))
    return ranked.drop("__h", "__b", "__off")
