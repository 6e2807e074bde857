"""refinery: spec-driven batch and streaming loading of raw catalogue extracts into published tables.

The package is organised by role:

- ``functions``: column expressions (missing-value tokens, ISO date text, calendar attributes).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (cleaning, deduplication, pivots,
  joins, back-fill, calendar generation, data-quality reports, merges).
- ``sources``: readers for the raw extracts, delivered CSV files and JDBC targets.
- ``catalog``: catalog side effects (schema reset, table replace and reload, descriptions,
  statistics, SQL steps, concurrent multi-table loads).
- ``plans``: the catalogue spec, the full refresh job and one job function per published query.
- ``streaming``: Structured Streaming versions of the keep-last loads.
"""

__all__ = ["functions", "operators", "sources", "catalog", "plans", "streaming"]
