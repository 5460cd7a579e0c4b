"""Savings-goal progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import iso_date, parse_as_of


def goal_progress(goals: DataFrame, as_of) -> DataFrame:
    """Progress percentage, capped bar, whole days left and the daily saving still needed.

    ``raw`` is the time from ``as_of`` to midnight of the target date in days,
    rounded down: with ``as_of`` at noon a goal due tomorrow has 0 days.
    """
    moment = parse_as_of(as_of)
    day = moment.date()
    past_midnight = moment - dt.datetime.combine(day, dt.time()) > dt.timedelta(0)
    target = iso_date("target_date")
    raw = F.datediff(target, F.lit(day)) - (1 if past_midnight else 0)
    progress = F.when(F.col("target_amount") != 0, F.col("current_amount") / F.col("target_amount") * 100)
    return (goals.withColumn("raw", raw)
            .select("id", "user_id", progress.alias("progress"),
                    F.when(progress.isNotNull(), F.least(progress / 100, F.lit(1.0))).alias("bar"),
                    F.when(F.col("raw").isNotNull(), F.greatest(F.col("raw"), F.lit(0))).cast("int").alias("days_left"),
                    F.when(F.col("raw") > 0, (F.col("target_amount") - F.col("current_amount")) / F.col("raw"))
                    .alias("daily_savings")))
