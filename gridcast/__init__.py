"""gridcast: race-timing analytics and finishing-order forecasts on Spark.

The library turns raw lap records, qualifying sheets, per-race lookups and
stored weather responses into cleaned tables, per-driver aggregates, feature
tables and per-plan boosted-tree forecasts.  Every step is a DataFrame
transformation keyed by race or forecast plan, so one job handles any number
of races.

Layout:

- ``gridcast.sources``   reading, validating and storing the input tables
- ``gridcast.functions`` column expressions shared by the operators
- ``gridcast.operators`` lap aggregates, entrants, features, splits, models,
  rankings and diagnostics
- ``gridcast.plans``     forecast recipes and the end-to-end forecast jobs
- ``gridcast.streaming`` incremental lap ingestion with Structured Streaming
- ``gridcast.jobs``      one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
