"""Files of single users, and the CSV export of each user's stored expenses."""

from __future__ import annotations

import os
import re
import sys
import uuid
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.sources.tables import local_folder

# Ships this module's code with the tasks that write files, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_HEADER = "id,user_id,Date,Amount,Category,Description,Currency,Tags"


def csv_field(c: Column) -> Column:
    """A CSV field: NULL as empty; quoted with inner quotes doubled when it holds , " CR or LF."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike('[,"\r\n]'), quoted).otherwise(c)


def csv_lines(expenses: DataFrame) -> DataFrame:
    """``(user_id, id, line)``: one CSV line per expense, without its line feed.

    Amounts are written with exactly two decimals, rounded half up.
    """
    # A NULL argument would print as "nu" under %.2f, so NULL is handled first.
    amount = F.when(F.col("amount").isNull(), F.lit("")).otherwise(F.format_string("%.2f", F.col("amount")))
    fields = [csv_field(F.col("id")), csv_field(F.col("user_id")), csv_field(F.col("date")), amount,
              csv_field(F.col("category")), csv_field(F.col("description")), csv_field(F.col("currency")),
              csv_field(F.col("tags"))]
    return expenses.select("user_id", "id", F.concat_ws(",", *fields).alias("line"))


def _folder_name(user: str) -> str:
    """The name that Spark gives a user's folder, so that files read back with their ``user_id``."""
    unsafe = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
    return "user_id=" + (re.sub(unsafe, lambda c: f"%{ord(c[0]):02X}", user) or "__HIVE_DEFAULT_PARTITION__")


def write_user_files(texts: DataFrame, path: str) -> None:
    """Write the ``value`` texts of each ``user_id``, each with a line feed, to one file in ``path/user_id=<id>/``.

    A user's texts must follow each other within one partition. They are streamed to the file. On a local or
    mounted disk, tasks write the files themselves: Spark's partitioned writer starts several processes for each
    file there and moves all folders one by one when the job ends. Other stores get that writer.
    """
    texts = texts.where(F.col("user_id").isNotNull())
    folder = local_folder(texts.sparkSession, path)
    if folder is None:
        texts.select("user_id", "value").write.mode("errorifexists").partitionBy("user_id").text(path)
        return
    os.makedirs(folder)

    def write(batches):
        rows = (row for batch in batches for row in zip(batch["user_id"].to_pylist(), batch["value"].to_pylist()))
        files = 0
        for user, lines in groupby(rows, key=lambda row: row[0]):
            target = os.path.join(folder, _folder_name(user))
            os.makedirs(target, exist_ok=True)
            # Named in full only when complete, so a task that runs twice leaves one whole file.
            begun = os.path.join(target, f".{uuid.uuid4().hex}")
            with open(begun, "wb") as file:
                for _, line in lines:
                    file.write(line or b"")
                    file.write(b"\n")
            os.replace(begun, os.path.join(target, "part-00000.txt"))
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    texts.select("user_id", F.col("value").cast("binary").alias("value")).mapInArrow(write, "files long").agg(F.sum("files")).collect()


def write_csv_files(lines: DataFrame, users: DataFrame, path: str) -> None:
    """Write one CSV file per user of ``csv_lines`` under ``path/user_id=<id>/``, header first, lines by id.

    ``users`` has the ``user_id`` of each of them once, so that the lines need not be read for their headers.
    Lines are sorted within one task per user and streamed to the file, so no
    single value ever holds a whole account's export.
    """
    lines = lines.select("user_id", F.lit(1).alias("k"), "id", F.col("line").alias("value"))
    headers = users.select(
        "user_id", F.lit(0).alias("k"), F.lit(None).cast("string").alias("id"), F.lit(CSV_HEADER).alias("value"))
    write_user_files(headers.unionByName(lines).repartition("user_id").sortWithinPartitions("user_id", "k", "id"), path)


def expenses_csv(lines: DataFrame) -> DataFrame:
    """``(user_id, n_rows, csv)``: per user the CSV text of their ``csv_lines``, in ascending id order.

    Amounts are written with exactly two decimals, rounded half up; every line
    ends with a line feed.  The text of one user is one value; ``write_csv_files``
    writes the same files without building it.
    """
    lines = lines.withColumn("line", F.concat("line", F.lit("\n")))
    grouped = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("id", "line"))), lambda x: x["line"]), "")
        .alias("body"))
    return grouped.select("user_id", "n_rows", F.concat(F.lit(CSV_HEADER + "\n"), F.col("body")).alias("csv"))
