"""Streaming application of grid-editor edits to the expenses table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.changes import EDIT_VALUES, EXPENSE_COLUMNS
from spendlens.plans.changes import EXPENSE_EDIT_MERGE_SQL
from spendlens.session import run_dir
from spendlens.sources.tables import Ledger
from spendlens.streaming.io import ChangeLog, read_stream, run_available, use_rocksdb_state


def edit_state(edits: DataFrame) -> DataFrame:
    """Per expense id: the latest update's values (by ``edited_at``, then ``edit_id``) and any delete.

    ``max_by`` and ``bool_or`` give the same answer in any arrival order, so the
    running state equals the batch merge at every point.
    """
    acting = edits.where(F.col("expense_id").isNotNull()).withColumn("act", F.lower("action"))
    is_update = F.col("act") == "update"
    return acting.where(F.col("act").isin("update", "delete")).groupBy("expense_id").agg(
        F.max_by(F.when(is_update, F.struct(*EDIT_VALUES)),
                 F.when(is_update, F.struct("edited_at", "edit_id"))).alias("latest"),
        F.bool_or(F.col("act") == "delete").alias("deleted"))


def apply_edit_state(expenses: DataFrame, state: DataFrame) -> DataFrame:
    """The expenses table with the edit state merged in: deleted rows gone, latest updates applied."""
    s = state.select(F.col("expense_id").alias("id"), "latest", "deleted")
    j = expenses.join(s, "id", "left").where(~F.coalesce(F.col("deleted"), F.lit(False)))
    has = F.col("latest").isNotNull()
    return j.select("id", "user_id", *[F.when(has, F.col(f"latest.{c}")).otherwise(F.col(c)).alias(c)
                                       for c in EDIT_VALUES]).select(EXPENSE_COLUMNS)


def stream_edit_apply(spark: SparkSession, folder: str, out: str | None = None, trigger: str | None = None):
    """Keep the per-expense edit state current from the edit stream; return the merged expenses table.

    The state is written as a changelog per micro-batch and merged with the
    stored expenses on read, so each batch writes only the expenses it touched.
    From time to time the changelog is merged.
    With ``trigger`` the query keeps running and its handle is returned.
    """
    use_rocksdb_state(spark)
    led = Ledger(spark, folder)
    out = out or run_dir(spark, "stream_edit_apply")
    state = edit_state(read_stream(spark, folder, "expense_edits"))
    log = ChangeLog(spark, f"{out}/edit_state", state.schema, ["expense_id"])
    query = run_available(state, f"{out}/_checkpoint", log.write, output_mode="update", trigger=trigger)
    if query is not None:
        return [query]
    return apply_edit_state(led.expenses, log.read())


# Reference SQL (DuckDB): the final table equals the batch merge of all edits.
STREAM_EDIT_APPLY_SQL = EXPENSE_EDIT_MERGE_SQL
