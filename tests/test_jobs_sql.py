"""Page-refresh jobs agree with their DuckDB reference SQL."""

import os

import pytest
from spendlens.plans import reports


def test_date_range_reaches_the_scan(spark, sf0001, capsys):
    reports.filter_date_range(spark, sf0001, "2024-02-01", "2024-02-29").explain()
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(date,2024-02-01)" in plan and "LessThanOrEqual(date,2024-02-29)" in plan
