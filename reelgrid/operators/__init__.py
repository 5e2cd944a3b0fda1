"""DataFrame operators: curation, seasonal questions, data quality, profiles,
tags, integrity, approximate aggregates, merges, vectors and models.

Every operator takes DataFrames (and parameters) and returns a DataFrame built
from Spark's own expressions; only the vector products and tag normalization
run Python inside tasks, on Arrow batches.
"""
