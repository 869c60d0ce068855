"""The jobs: one function per published table or report.

Each job comes in two forms: a DataFrame-level function taking the inputs
it needs, and a ``(spark, data_dir)`` function that reads the raw tables
from ``data_dir`` (a folder of ``<table>.parquet``) and runs it.
"""
