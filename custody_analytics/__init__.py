"""Spark-native analytics for an investment-advisory office.

The package turns custodian feeds, revenue reports and application change logs into
the office's reports, alerts and advisor priorities, using DataFrame operations only.

Layout:

* ``functions``  -- column expressions shared by every job (account keys, money rounding, JSON truthiness).
* ``sources``    -- table reads with declared schemas, landed-file listings.
* ``operators``  -- pure DataFrame-to-DataFrame building blocks (dimensions, revenue, positions, history,
  alerts, priority rules, ingestion, masking, catalogues, record folds, webhook events).
* ``plans``      -- ready-to-run queries taking ``(spark, root)``: they read the tables under ``root``
  and compose operators into one lazy plan.
* ``sinks``      -- idempotent writers (day partitions, append-only registries, CSV exports, documents).
* ``streaming``  -- the Structured Streaming webhook receiver.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
