"""Build a validated star schema from raw data keyed by zip code, and use it to rank solar markets.

Functions with the signature ``(spark, data_dir)`` are predefined queries over a directory of source
tables. All others are composable transformations that take and return DataFrames.
"""

__version__ = "0.1.0"
