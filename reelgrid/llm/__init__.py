"""Operators that prepare text, vectors and tokens for training language models.

Each module holds one operator with a general interface over DataFrames;
`reelgrid.llm.jobs` applies them to the tables of a source folder.
"""
