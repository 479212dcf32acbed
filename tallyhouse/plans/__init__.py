"""Batch jobs by business domain (`bars`, `credit` and `trips`), plus the generic `csv_files`.

A job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables or
reports also take an `output_dir`, which defaults to the session's shared scratch space.
"""
