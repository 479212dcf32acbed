"""Jobs for generic CSV files with no declared schema."""

from tallyhouse.plans.csv_files.loads import load_csv_inferred

__all__ = ["load_csv_inferred"]
