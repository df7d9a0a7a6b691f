"""Reference SQL (DuckDB dialect) for the keyed-table queries, over views ``keyed_pairs`` and ``divisors``."""

from __future__ import annotations

KEYED_MULTIPLES_SQL = """
SELECT d.key, CAST(m * d.divisor AS BIGINT) AS value
FROM divisors d, range(1, CAST(100000 // d.divisor AS BIGINT) + 1) AS t(m)
"""

KEYED_MULTIPLES_SUMMARY_SQL = """
SELECT d.key, CAST(100000 // d.divisor AS BIGINT) AS n,
       CAST(d.divisor * (100000 // d.divisor) * (100000 // d.divisor + 1) // 2 AS BIGINT) AS total
FROM divisors d
"""

FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY key NULLS LAST, value NULLS LAST) AS INTEGER) AS pos, key, value
FROM keyed_pairs ORDER BY key NULLS LAST, value NULLS LAST LIMIT 20
"""

_TOP_KEY = """
WITH top_key AS (
  SELECT key FROM keyed_pairs WHERE key IS NOT NULL GROUP BY key ORDER BY count(*) DESC, key LIMIT 1
)
"""

COUNT_WHERE_SQL = _TOP_KEY + "SELECT count(*) AS n FROM keyed_pairs WHERE key = (SELECT key FROM top_key)"

SUM_WHERE_SQL = _TOP_KEY + """
SELECT CAST(coalesce(sum(value), 0) AS DOUBLE) AS total FROM keyed_pairs WHERE key = (SELECT key FROM top_key)
"""

SUM_BY_KEY_SQL = "SELECT key, CAST(sum(value) AS BIGINT) AS total FROM keyed_pairs GROUP BY key"

COUNT_BY_KEY_SQL = "SELECT key, count(*) AS n FROM keyed_pairs GROUP BY key"

TYPED_PROJECTION_SQL = "SELECT CAST(key AS VARCHAR) AS key, try_cast(value AS INTEGER) AS value FROM keyed_pairs"
