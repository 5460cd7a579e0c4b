"""The job that proposes categories for expenses without a usable one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import suggestions
from spendlens.plans.changes import VALIDATE_EXPENSES_SQL
from spendlens.session import run_dir
from spendlens.sources.tables import Ledger, write_table


def category_suggestions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Suggests a built-in category for every expense whose category is missing or unknown.

    Also writes `accuracy` to `out` (a new run folder by default): per category, how many labelled expenses were
    held out from a trial fit, and how many of them it filed as their users did.
    """
    led = Ledger(spark, folder)
    write_table(suggestions.held_out_accuracy(led.expenses), out or run_dir(spark, "category_suggestions"), "accuracy")
    return suggestions.category_suggestions(led.expenses, led.users, led.custom_categories)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every description scored against every category.

CATEGORY_SUGGESTIONS_SQL = r"""WITH bad AS (SELECT id FROM (""" + VALIDATE_EXPENSES_SQL + r""") WHERE list_contains(reasons, 'bad_category')),
names AS (SELECT unnest(['Food', 'Transportation', 'Entertainment', 'Bills', 'Housing', 'Healthcare', 'Education', 'Shopping',
                         'Travel', 'Investments', 'Other']) AS c),
learned AS (SELECT category AS c, description FROM expenses WHERE category IN (SELECT c FROM names)),
priors AS (SELECT c, ln(count(*) / (SELECT count(*) FROM learned)) AS prior FROM learned GROUP BY c),
w AS (SELECT c, lower(x) AS word FROM learned, unnest(regexp_extract_all(description, '[\p{L}\p{N}]+')) AS t(x)),
counts AS (SELECT c, word, count(*) AS n FROM w GROUP BY ALL),
totals AS (SELECT p.c, prior, (SELECT count(*) FROM w WHERE w.c = p.c) + (SELECT count(DISTINCT word) FROM w) AS size FROM priors p),
texts AS (SELECT DISTINCT description FROM expenses WHERE id IN (SELECT id FROM bad)),
tw AS (SELECT description, lower(x) AS word FROM texts, unnest(regexp_extract_all(description, '[\p{L}\p{N}]+')) AS t(x)),
terms AS (SELECT tw.description, t.c, sum(ln((coalesce(k.n, 0) + 1) / t.size)) AS s
          FROM tw CROSS JOIN totals t LEFT JOIN counts k ON k.c = t.c AND k.word = tw.word
          WHERE tw.word IN (SELECT word FROM counts) GROUP BY ALL),
best AS (SELECT x.description, t.c FROM texts x CROSS JOIN totals t
         LEFT JOIN terms m ON m.description = x.description AND m.c = t.c
         QUALIFY row_number() OVER (PARTITION BY x.description ORDER BY round(prior + coalesce(s, 0), 9) DESC, t.c) = 1)
SELECT e.id, e.user_id, e.category, coalesce(n.c, b.c) AS suggestion
FROM expenses e LEFT JOIN names n ON lower(n.c) = lower(trim(e.category, ' ' || chr(9) || chr(10) || chr(13)))
LEFT JOIN best b ON b.description IS NOT DISTINCT FROM e.description
WHERE e.id IN (SELECT id FROM bad)"""
