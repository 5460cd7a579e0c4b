"""Ledger ingest: table creation, missing source tables, and the quarantine."""

import os

from pyspark.sql import functions as F

from spendlens.plans import changes
from spendlens.sources.tables import LEDGER_TABLES, create_tables, read_table


def test_create_tables_makes_missing_ones_and_leaves_existing_alone(spark, tmp_path):
    folder = str(tmp_path / "ledger")
    spark.createDataFrame([("u1", "name", None, "USD")], "id string, username string, budget double, currency string") \
        .write.parquet(os.path.join(folder, "users.parquet"))
    before = sorted(os.listdir(os.path.join(folder, "users.parquet")))
    created = create_tables(spark, folder)
    assert created == [t for t in LEDGER_TABLES if t != "users"]
    assert sorted(os.listdir(os.path.join(folder, "users.parquet"))) == before
    assert read_table(spark, folder, "users").count() == 1
    assert all(read_table(spark, folder, t).count() == 0 for t in created)
    assert create_tables(spark, folder) == []


def test_ingest_reads_a_missing_table_as_empty_and_quarantines_with_reasons(spark, sf0001, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for name in os.listdir(sf0001):
        if name != "financial_goals.parquet":
            os.symlink(os.path.join(sf0001, name), source / name)
    out = str(tmp_path / "out")
    accepted = changes.ledger_ingest(spark, str(source), out=out)
    expenses = read_table(spark, sf0001, "expenses")
    quarantine = spark.read.parquet(os.path.join(out, "quarantine.parquet"))
    rejected = quarantine.where(F.col("table") == "expenses")
    assert accepted.count() + rejected.count() == expenses.count()
    assert rejected.where(F.size("reasons") == 0).count() == 0
    assert spark.read.parquet(os.path.join(out, "financial_goals.parquet")).count() == 0
    again = changes.ledger_ingest(spark, str(source), out=str(tmp_path / "again"))
    assert sorted(again.collect()) == sorted(accepted.collect())
