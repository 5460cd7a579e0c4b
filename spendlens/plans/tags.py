"""Tag-cloud jobs: the tag gate, per-user weighted words and platform-wide frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.constants import STOP_WORDS
from spendlens.operators import tags
from spendlens.plans.fx_sql import DATED_SQL
from spendlens.sources.tables import Ledger


def users_with_tags(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return tags.users_with_tags(Ledger(spark, folder).expenses, start, end)


def tag_frequencies(spark: SparkSession, folder: str, start=None, end=None, stop_words=STOP_WORDS) -> DataFrame:
    return tags.tag_frequencies(Ledger(spark, folder).expenses, start, end, stop_words)


def tag_frequencies_approx(spark: SparkSession, folder: str, stop_words=STOP_WORDS) -> DataFrame:
    return tags.tag_frequencies_approx(Ledger(spark, folder).expenses, stop_words)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with default parameters.

STOP_WORDS_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(STOP_WORDS))
WORD_SQL = r"[\p{L}\p{N}_][\p{L}\p{N}_']*".replace("'", "''")
# Unicode white space, as Java's (?U)\s defines it.
_SPACE = r"\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

USERS_WITH_TAGS_SQL = f"""WITH {DATED_SQL}
SELECT user_id, bool_or(coalesce(regexp_matches(tags, '[^{_SPACE}]'), false)) AS has_tags
FROM dated WHERE d IS NOT NULL GROUP BY 1"""

_WORDS_CTE = f"""
w AS (SELECT user_id, d, regexp_replace(x, '''s$', '') AS word
      FROM dated, unnest(regexp_extract_all(lower(tags), '{WORD_SQL}')) AS t(x)
      WHERE tags IS NOT NULL),
f AS (SELECT * FROM w WHERE length(word) > 0 AND NOT regexp_full_match(word, '\\p{{N}}+')
      AND word NOT IN ({STOP_WORDS_SQL}))"""

TAG_FREQUENCIES_SQL = f"""WITH {DATED_SQL},{_WORDS_CTE},
c AS (SELECT user_id, word, count(*) AS n FROM f WHERE d IS NOT NULL GROUP BY 1, 2),
m AS (SELECT c.user_id,
             CASE WHEN c.word LIKE '%s' AND c.word NOT LIKE '%ss' AND s.word IS NOT NULL THEN s.word ELSE c.word END
             AS word, c.n
      FROM c LEFT JOIN c AS s ON s.user_id = c.user_id AND s.word = substring(c.word, 1, length(c.word) - 1)),
g AS (SELECT user_id, word, sum(n)::BIGINT AS n FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, word ASC) AS rk FROM g)
SELECT user_id, word, n, CAST(n AS DOUBLE) / max(n) OVER (PARTITION BY user_id) AS weight FROM r WHERE rk <= 200"""

TAG_FREQUENCIES_APPROX_SQL = f"""WITH {DATED_SQL},{_WORDS_CTE},
c AS (SELECT word, count(*) AS n_est FROM f GROUP BY 1)
SELECT word, n_est FROM c WHERE n_est >= 0.001 * (SELECT sum(n_est) FROM c)"""
