"""seedstack: a Spark-native startup-funding warehouse.

The package reads operational startup, investor, funding, revenue and market
sources, cleans them into a star schema with dense surrogate keys, keeps the
market fact and the sources current with snapshot refreshes and incremental
appends, computes the dashboard KPIs and chart datasets, and trains MLlib
models that predict startup success, estimate round sizes and segment
investors.

Sub-packages:

* ``functions`` - column expressions (strict date parsing, half-even
  rounding, ratios, calendar attributes, repeatable hashing).
* ``sources`` - declared schemas, table readers and writers, versioned
  table replacement.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, keys,
  lookups, aggregates, market, incremental, validation, features, models).
* ``plans`` - the jobs a data team runs, one function per job taking
  ``(spark, source_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
