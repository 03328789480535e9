"""Business reports. Each is a function that takes cleaned tables or fact tables and returns a DataFrame.

Reports that accept `by` are computed for every non-empty group of those columns, in a single pass over their inputs.
"""
