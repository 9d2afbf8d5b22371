"""quarry: batch and streaming data processing on Spark DataFrames and Spark SQL.

The package turns raw tables into clean, joined and summarized ones:

* ``quarry.sources``   — table loading with declared schemas, file format round trips.
* ``quarry.functions`` — column expressions for cleaning text, codes, dates, money and JSON.
* ``quarry.operators`` — reusable DataFrame operators (first-per-key, sessions, streaks,
  percentiles, as-of and band lookups, graph reach, tree roll-ups, multiset compare).
* ``quarry.plans``     — the jobs: star-schema reports, shipper/parcel/scan pipelines.
* ``quarry.streaming`` — Structured Streaming jobs over arriving event and scan files.
"""

__version__ = "0.1.0"
