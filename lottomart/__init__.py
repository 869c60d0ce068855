"""lottomart: curation and analytics of lottery retail ticket sales on Apache Spark.

The package turns raw monthly sales extracts, a ZIP population lookup, the
retailer licensing master and the draw results feed into a curated sales
table and the analytic marts built on it (trends, rankings, segments,
forecasts, basket analysis and data-quality reports).

Layout:
  functions/  Column -> Column building blocks (parsing, lookups, labels)
  sources/    reading raw tables, writing partitioned output, catalog helpers
  operators/  reusable DataFrame -> DataFrame operators
  plans/      the jobs: one function per published table or report
  streaming/  Structured Streaming ingestion and running aggregates
"""

__version__ = "0.1.0"
