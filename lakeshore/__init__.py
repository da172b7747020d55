"""lakeshore: batch and streaming data jobs written as PySpark DataFrame plans.

The package turns raw text feeds into typed Parquet, reconciles overlapping
feeds, enriches records from calendars and dimension tables, ranks groups,
flags outliers against running and all-time averages, keeps running
aggregates over message topics and raises rule-based alerts.

Layout:

* ``functions``  column expressions (lenient casts, JSON, dates, arithmetic)
* ``operators``  DataFrame -> DataFrame building blocks (joins, sets, windows)
* ``sources``    readers, writers and message topics
* ``streaming``  bounded and resumable Structured Streaming runs
* ``plans``      the domain jobs: flights, apps, fleet, feeds, data quality
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
