"""Job-posting analytics on Spark: ingest stored pages and raw files into a warehouse and build reports."""

__version__ = "0.1.0"
