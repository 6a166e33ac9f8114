"""farebox: a ride-trip warehouse on Spark.

Incremental star-schema loads of taxi trips (persisted high-water mark, two-day
late-arrival lookback, idempotent keyed merges), ZIP-to-city enrichment from a
lookup-response table, an enriched ride mart with daily and monthly city
aggregates, data tests, and table layout/statistics maintenance. Every step is
a DataFrame or SQL plan, so the heavy work runs on the cluster.
"""

__version__ = "0.1.0"
