"""Batch jobs and analyses, with one package per subject area.

Transformations take and return DataFrames. Functions named ``run_*`` or ``publish_*`` are jobs
that write output. A package's exported functions take ``(spark, data_dir)`` and run one job or
analysis on a directory of input tables. Its ``sql`` module holds reference queries for the tests.
"""
