"""stationlake: land air-quality and weather station readings with Spark.

The package turns monthly extraction requests into DataFrame work: it plans
requests per station, month and parameter family, selects readings by period,
station and parameter, reshapes them to one column per parameter and lands
both rows (bronze) and raw export files under ``year/month/FAMILY/slug`` keys,
so that a rerun replaces only its own keys and a catch-up lands only what is
missing.

Layout:

- ``functions``: column expressions (slugs, landing keys, periods, families).
- ``sources``: readers for the input tables, the landing tree and bronze.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: multi-step landing jobs (backfill, catch-up, reruns, upserts).
- ``streaming``: continuous landing of the readings feed.
- ``jobs``: one function per named query, ``(spark, tables_root) -> DataFrame``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
