"""reelgrid: curate a movie catalog, its rating events and tag relevance scores
with Spark, check them against their contracts, publish them per owner, and
answer seasonal recommendation questions over the published tables.

Every operator is a plain function from DataFrames (or Columns) to a DataFrame
(or Column) built from Spark's own expressions, so Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
