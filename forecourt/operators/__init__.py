"""Domain-agnostic DataFrame operators.

All are designed for skewed input, where a single key may account for a third of the rows.
"""
