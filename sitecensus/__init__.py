"""Spark-native analytics for document-site file inventories.

A document site (for example a portfolio company data room) is crawled into a
listing of files; each file is classified into a document kind, and the
financial statements found inside statement files are extracted as units.
This package turns those tables into the reports a deal or finance team reads:
company coverage scorecards, company-by-kind and company-by-month matrices,
inventory totals, download plans, searches, crawl-feed reconciliation and
data-quality checks.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst prunes columns, pushes filters to the Parquet
scan and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
