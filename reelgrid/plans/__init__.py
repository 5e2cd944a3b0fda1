"""Jobs: each reads the raw sources from a folder, runs operators and returns a DataFrame.

Every job takes `(spark, source_dir)` so it can be scheduled as-is; operators
live in `reelgrid.operators` and take DataFrames.
"""
