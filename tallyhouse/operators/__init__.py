"""Generic DataFrame operators, independent of any domain such as bars, credit or taxis.

All are designed for skewed data, where a single key may account for a large share of the rows.
"""
