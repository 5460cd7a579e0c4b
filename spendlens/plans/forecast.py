"""Forecast jobs: eligibility, features, holdout split, per-user forests and their outputs.

``forecast_job`` and ``insights_job`` write the split and the forest predictions
once into a run folder and derive error, forecast and anomaly tables from those
files, so no step is recomputed and a lost executor only costs its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import forecast as fc
from spendlens.operators.summary import spending_summary
from spendlens.session import run_dir
from spendlens.sources.tables import Ledger, write_table


def forecast_eligible(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_eligible(Ledger(spark, folder).expenses)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return fc.calendar_features(Ledger(spark, folder).expenses)


def holdout_split(spark: SparkSession, folder: str, seed: int = fc.SEED) -> DataFrame:
    return fc.holdout_split(fc.feature_rows(Ledger(spark, folder).expenses), seed).select(
        "id", "user_id", "is_test")


def fit_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible user's fitted forest as a node table (splits and leaves per tree)."""
    return fc.Forecast(Ledger(spark, folder).expenses).forests()


def forecast_mae(spark: SparkSession, folder: str) -> DataFrame:
    f = fc.Forecast(Ledger(spark, folder).expenses)
    return f.mae(f.predictions(future=False))


def forecast_next_days(spark: SparkSession, folder: str) -> DataFrame:
    f = fc.Forecast(Ledger(spark, folder).expenses)
    return f.next_days(f.predictions(held_out=False))


def forecast_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    f = fc.Forecast(Ledger(spark, folder).expenses)
    return fc.anomalies(f.next_days(f.predictions(held_out=False)))


def _materialized_forecast(spark: SparkSession, expenses: DataFrame, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the forecast once, writing the split and predictions; returns (mae, next days, anomalies)."""
    f = fc.Forecast(expenses)
    write_table(f.split.select("id", "user_id", "is_test"), out, "split")
    predictions = write_table(f.predictions(), out, "predictions")
    mae = write_table(f.mae(predictions), out, "mae")
    days = f.next_days(predictions)
    flagged = write_table(fc.anomalies(days).join(days.select("user_id", "date", *fc.FEATURES),
                                                  ["user_id", "date"]), out, "forecast")
    return mae, days, flagged


def forecast_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit, evaluate, forecast and flag for every eligible user.

    Writes the split, predictions, per-user error and the flagged 30-day forecast;
    returns one summary row per eligible user.
    """
    out = out or run_dir(spark, "forecast_job")
    mae, _, flagged = _materialized_forecast(spark, Ledger(spark, folder).expenses, out)
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("predicted").alias("forecast_total"),
        F.count(F.when(F.col("is_anomaly"), 1)).alias("n_anomalies"))
    return write_table(mae.join(per_user, "user_id"), out, "summary")


def insights_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per user: the saving-advice request text plus, for eligible users, forecast error and anomalies."""
    led = Ledger(spark, folder)
    out = out or run_dir(spark, "insights_job")
    mae, _, flagged = _materialized_forecast(spark, led.expenses, out)
    per_user = flagged.groupBy("user_id").agg(
        F.sum("predicted").alias("forecast_total"), F.count(F.when(F.col("is_anomaly"), 1)).alias("n_anomalies"))
    insights = (spending_summary(led.expenses).join(led.users.select(F.col("id").alias("user_id")), "user_id",
                                                                     "left_semi")
                .join(mae, "user_id", "left").join(per_user, "user_id", "left"))
    return write_table(insights, out, "insights")


def forecast_ledger_model(spark: SparkSession, folder: str, engine: str = "aggregated", num_trees: int = fc.N_TREES,
                          max_depth: int = 30, seed: int = fc.SEED) -> DataFrame:
    """One forest over all eligible users' training rows, for ledgers too large for per-user models.

    Returns each eligible user's held-out error under that single model.  The
    default engine fits from bootstrap statistics per feature vector (one
    aggregation pass, one bounded fitting task).  ``engine="mllib"`` fits MLlib's
    distributed ``RandomForestRegressor`` with the same settings instead.
    """
    f = fc.Forecast(Ledger(spark, folder).expenses, seed=seed, n_trees=num_trees)
    if engine == "aggregated":
        return f.ledger_mae()
    if engine != "mllib":
        raise ValueError("engine must be 'aggregated' or 'mllib'")
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    assembled = VectorAssembler(inputCols=fc.FEATURES, outputCol="features").transform(f.split)
    model = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees,
                                  maxDepth=max_depth, featureSubsetStrategy="all", seed=seed,
                                  maxBins=32, maxMemoryInMB=1024, cacheNodeIds=True
                                  ).fit(assembled.where(~F.col("is_test")))
    scored = model.transform(assembled.where(F.col("is_test")))
    return scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_test"),
                                         F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_USABLE = """u AS (SELECT id, user_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d, amount FROM expenses)"""

FORECAST_ELIGIBLE_SQL = f"""WITH {_USABLE}
SELECT user_id, count(*) FILTER (WHERE d IS NOT NULL AND amount IS NOT NULL) AS n_rows,
       count(*) FILTER (WHERE d IS NOT NULL AND amount IS NOT NULL) >= 30 AS eligible
FROM u GROUP BY 1"""

CALENDAR_FEATURES_SQL = f"""WITH {_USABLE},
ok AS (SELECT * FROM u WHERE d IS NOT NULL AND amount IS NOT NULL),
el AS (SELECT user_id FROM ok GROUP BY 1 HAVING count(*) >= 30)
SELECT id, user_id, d AS date, CAST(isodow(d) - 1 AS INTEGER) AS weekday, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, amount AS label
FROM ok WHERE user_id IN (SELECT user_id FROM el)"""
