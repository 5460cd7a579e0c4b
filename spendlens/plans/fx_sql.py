"""Reference SQL (DuckDB dialect) for the current exchange rates.

Used as a common table expression by the reference SQL of every converted report.
"""

FX_RATES_SQL = """
snap AS (
  SELECT fetched_at, json_extract(payload, '$.rates') AS rates
  FROM rate_snapshots
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.rates') = 'OBJECT'
  ORDER BY fetched_at DESC LIMIT 1
),
members AS (
  SELECT fetched_at, k AS currency, json_extract(rates, '$."' || k || '"') AS v
  FROM snap, unnest(json_keys(rates)) AS t(k)
),
fx_rates AS (
  SELECT currency, CAST(CAST(v AS VARCHAR) AS DOUBLE) AS rate, fetched_at FROM members
  WHERE json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')
  UNION ALL
  SELECT currency, rate, CAST(NULL AS TIMESTAMPTZ) AS fetched_at
  FROM (VALUES ('USD', 1.0::DOUBLE), ('EUR', 0.85::DOUBLE), ('GBP', 0.75::DOUBLE), ('JPY', 110.0::DOUBLE))
       AS d(currency, rate)
  WHERE NOT EXISTS (SELECT 1 FROM snap)
)"""

# Expenses converted with the standard formula; a CTE named ``conv``.
CONVERTED_SQL = FX_RATES_SQL + """,
conv AS (
  SELECT e.*, u.currency AS user_currency,
         e.amount * ru.rate / re.rate AS amount_converted,
         CASE WHEN regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(e.date, '%Y-%m-%d')::DATE END AS d
  FROM expenses e
  JOIN users u ON u.id = e.user_id
  JOIN fx_rates re ON re.currency = e.currency
  JOIN fx_rates ru ON ru.currency = u.currency
  WHERE e.amount IS NOT NULL
)"""

# Expenses with their typed date; a CTE named ``dated``.
DATED_SQL = """
dated AS (
  SELECT e.*, CASE WHEN regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_strptime(e.date, '%Y-%m-%d')::DATE END AS d
  FROM expenses e
)"""
