"""plenum: social-media post analytics and link-graph ranking on Spark DataFrames.

Subpackages:

- ``sources``: readers for landed tweet lines, wiki pages and keyed tables.
- ``functions``: column expressions (JSON type checks, fixed-offset timestamps,
  local day and hour, page URLs).
- ``operators``: DataFrame-to-DataFrame operators (tweet ingest and statistics,
  keyed-table aggregates, link graph and PageRank).
- ``plans``: jobs over a folder of tables, such as the batch and incremental
  ingest, the PageRank report and the per-table entry points.
- ``streaming``: Structured Streaming ingest and running counts.
"""

__version__ = "0.1.0"
