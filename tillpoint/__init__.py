"""tillpoint: sales-line analytics on Apache Spark.

The library turns retail order lines, as they land from spreadsheet-style CSV
exports, into typed lines, a deduplicated sales store and a family of reports
(summaries, rankings, KPIs, returns, customer and basket analytics), plus
streaming versions of the ingest and summary jobs.

Every function takes and returns Spark DataFrames or Columns built from
Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
