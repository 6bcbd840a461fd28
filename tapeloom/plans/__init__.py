"""Predefined jobs and reports over the market tables.

A report is a function of ``(spark, data_dir)`` that returns a DataFrame; ``data_dir`` holds the Parquet tables
described in :mod:`tapeloom.sources.tables`. Reports that write data also accept an ``output`` directory, which
defaults to a new directory in the shared workspace.
"""
