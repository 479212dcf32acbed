"""Spark ETL and reporting jobs for messy point-of-sale feeds, credit reports and taxi trips."""

__version__ = "0.1.0"
