"""Reference SQL (DuckDB dialect) for the link-graph queries, over a view ``wiki_pages``."""

from __future__ import annotations

_GRAPH = r"""
WITH edges AS (
  SELECT DISTINCT title AS src, dst FROM (SELECT title, unnest(links).title AS dst FROM wiki_pages)
  WHERE dst IS NOT NULL AND title IS NOT NULL
), ids AS (
  SELECT title AS id FROM wiki_pages WHERE title IS NOT NULL UNION SELECT dst FROM edges
), vertices AS (
  SELECT i.id, coalesce(o.out_degree, 0) AS out_degree
  FROM ids i LEFT JOIN (SELECT src, count(*) AS out_degree FROM edges GROUP BY src) o ON o.src = i.id
), n AS (SELECT count(*) AS n FROM vertices)
"""

EXTRACT_LINKS_SQL = _GRAPH + """
SELECT v.id, coalesce((SELECT list(e.dst ORDER BY e.dst) FROM edges e WHERE e.src = v.id), []) AS targets
FROM vertices v
"""

INITIAL_RANKS_SQL = _GRAPH + "SELECT id, 1.0 / (SELECT n FROM n) AS rank FROM vertices"

_ONE_STEP = _GRAPH + """
, r0 AS (SELECT id, out_degree, 1.0 / (SELECT n FROM n) AS rank FROM vertices)
, r1 AS (
  SELECT v.id, (1 - 0.15) * (coalesce(s.inflow, 0)
           + (SELECT coalesce(sum(rank), 0) FROM r0 WHERE out_degree = 0) / (SELECT n FROM n))
         + 0.15 / (SELECT n FROM n) AS rank
  FROM vertices v LEFT JOIN (
    SELECT e.dst, sum(r0.rank / r0.out_degree) AS inflow FROM edges e JOIN r0 ON r0.id = e.src GROUP BY e.dst
  ) s ON s.dst = v.id
)
"""

UPDATE_RANKS_SQL = _ONE_STEP + "SELECT id, rank FROM r1"

RANK_DISTANCE_SQL = _ONE_STEP + """
SELECT coalesce(sum(abs(coalesce(r0.rank, 0) - coalesce(r1.rank, 0))), 0.0) AS distance
FROM r0 FULL OUTER JOIN r1 ON r0.id = r1.id
"""

PAGE_DEGREES_SQL = _GRAPH + """
SELECT v.id, v.out_degree, coalesce(i.in_degree, 0) AS in_degree
FROM vertices v LEFT JOIN (SELECT dst, count(*) AS in_degree FROM edges GROUP BY dst) i ON i.dst = v.id
"""

DANGLING_PAGES_SQL = _GRAPH + """
SELECT id, id IN (SELECT title FROM wiki_pages WHERE title IS NOT NULL) AS has_page
FROM vertices WHERE out_degree = 0
"""

MISSING_LINK_TARGETS_SQL = _GRAPH + """
SELECT dst AS title, count(*) AS n_sources FROM edges
WHERE dst NOT IN (SELECT title FROM wiki_pages WHERE title IS NOT NULL) GROUP BY dst
"""

PAGE_URLS_SQL = r"""
SELECT DISTINCT title, 'https://en.wikipedia.org/wiki/' || regexp_replace(title, '[ \t\n\x0b\f\r]+', '_', 'g') AS url
FROM wiki_pages WHERE title IS NOT NULL
"""

REPEATED_PAGE_TITLES_SQL = """
SELECT title, count(*) AS n_rows, count(DISTINCT pageid) AS n_pageids FROM wiki_pages
GROUP BY title HAVING count(*) >= 2
"""

# PageRank as a recursive query: each step carries the L1 distance to the step
# before, and a step is taken only from a vector whose distance was not yet
# below 0.01 (or from the start).
_ITERATIONS = _GRAPH + """
, pr AS MATERIALIZED (
  WITH RECURSIVE it(iter, id, rank, out_degree, dist) AS (
    SELECT 0, id, 1.0 / (SELECT n FROM n), out_degree, CAST(NULL AS DOUBLE) FROM vertices
    UNION ALL
    SELECT iter + 1, id, new_rank, out_degree, sum(abs(new_rank - rank)) OVER () AS dist
    FROM (
      SELECT p.iter, p.id, p.rank, p.out_degree,
             (1 - 0.15) * (coalesce(s.inflow, 0) + p.dang / (SELECT n FROM n)) + 0.15 / (SELECT n FROM n) AS new_rank
      FROM (SELECT *, sum(CASE WHEN out_degree = 0 THEN rank ELSE 0 END) OVER () AS dang
            FROM it WHERE (iter = 0 OR dist >= 0.01) AND iter < 100) p
      LEFT JOIN (SELECT e.dst, sum(q.rank / q.out_degree) AS inflow
                 FROM it q JOIN edges e ON e.src = q.id
                 WHERE (q.iter = 0 OR q.dist >= 0.01) AND q.iter < 100 GROUP BY e.dst) s ON s.dst = p.id
    )
  )
  SELECT * FROM it
), final AS (SELECT id, rank FROM pr WHERE iter = (SELECT max(iter) FROM pr))
"""

PAGERANK_SQL = _ITERATIONS + "SELECT id, rank FROM final"

PAGERANK_ITERATION_TRACE_SQL = _ITERATIONS + """
SELECT CAST(iter AS INTEGER) AS iteration, max(dist) AS distance, sum(rank) AS mass
FROM pr WHERE iter >= 1 GROUP BY iter
"""

RANK_MASS_CHECK_SQL = _ITERATIONS + """
SELECT coalesce(sum(rank), 0.0) AS total, abs(coalesce(sum(rank), 0.0) - 1) < 0.01 AS ok FROM final
"""

_TOP = r"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS pos, id,
       'https://en.wikipedia.org/wiki/' || regexp_replace(id, '[ \t\n\x0b\f\r]+', '_', 'g') AS url,
       rank, printf('%.7f', round(rank, 7)) AS rank_text
FROM final ORDER BY rank DESC, id LIMIT 5
"""

TOP_PAGES_SQL = _ITERATIONS + _TOP

PAGERANK_REPORT_SQL = _ITERATIONS + "SELECT pos, id, url, rank_text FROM (" + _TOP + ")"

# The pairwise contributions of the first step from 1/N: links, the dangling
# spread to every vertex, and a zero self row per vertex.
RANK_CONTRIBUTIONS_SQL = _GRAPH + """
, r0 AS (SELECT id, out_degree, 1.0 / (SELECT n FROM n) AS rank FROM vertices)
SELECT src, dst, sum(c) AS contribution FROM (
  SELECT e.src, e.dst, r0.rank / r0.out_degree AS c FROM edges e JOIN r0 ON r0.id = e.src
  UNION ALL
  SELECT d.id AS src, v.id AS dst, d.rank / (SELECT n FROM n) AS c FROM r0 d, vertices v WHERE d.out_degree = 0
  UNION ALL
  SELECT id AS src, id AS dst, 0.0 AS c FROM vertices
) GROUP BY src, dst
"""

WIKI_PAGES_SQL = "SELECT pageid, title, links FROM wiki_pages"

PAGE_TRIANGLES_SQL = _GRAPH + """
, pairs AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst)
, sizes AS (SELECT a AS id, count(*) AS n FROM pairs GROUP BY a)
, closed AS (
  SELECT x.a AS id, count(*) AS t FROM pairs x JOIN pairs y ON x.a = y.a AND x.b < y.b JOIN pairs z ON z.a = x.b AND z.b = y.b
  GROUP BY x.a
)
SELECT v.id, coalesce(n, 0) AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN n >= 2 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM vertices v LEFT JOIN sizes s ON s.id = v.id LEFT JOIN closed c ON c.id = v.id
"""

# Ways over any number of links are listed in full, which suits small graphs only.
STRONGLY_CONNECTED_SQL = _GRAPH.replace("WITH edges", "WITH RECURSIVE edges") + """
, ways AS (SELECT src AS a, dst AS b FROM edges UNION SELECT w.a, e.dst FROM ways w JOIN edges e ON e.src = w.b)
, mutual AS (SELECT w.a AS id, w.b AS other FROM ways w JOIN ways x ON x.a = w.b AND x.b = w.a UNION SELECT id, id FROM vertices)
, parts AS (SELECT id, min(other) AS component, count(*) AS size FROM mutual GROUP BY id)
, leaving AS (SELECT DISTINCT p.component FROM edges e JOIN parts p ON p.id = e.src JOIN parts q ON q.id = e.dst
              WHERE p.component <> q.component)
SELECT id, component, size, component NOT IN (SELECT component FROM leaving) AS is_trap FROM parts
"""
