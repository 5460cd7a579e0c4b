"""Goals without a usable date or amount, worked out by hand."""

from spendlens.operators.goals import goal_progress


def test_missing_values_stay_missing(spark):
    rows = [("bad", "u", 100.0, 50.0, "2024-02-30"), ("none", "u", 100.0, 50.0, None), ("empty", "u", 100.0, None, "2024-12-20"),
            ("past", "u", 100.0, 200.0, "2024-01-01")]
    goals = spark.createDataFrame(rows, "id string, user_id string, target_amount double, current_amount double, target_date string")
    got = {r.id: (r.progress, r.bar, r.days_left, r.daily_savings) for r in goal_progress(goals, "2024-12-15 00:00:00").collect()}
    assert got == {"bad": (50.0, 0.5, None, None), "none": (50.0, 0.5, None, None), "empty": (None, None, 5, None),
                   "past": (200.0, 1.0, 0, None)}
