"""Operators that turn a crawl into training data: cleaning, deduplication, mixing, packing, scoring.

Each module holds one operator on DataFrames and, at its end, the query that applies it to a
folder of Parquet tables. Nothing else in the library imports this package.
"""
