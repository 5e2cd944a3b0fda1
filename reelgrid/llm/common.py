"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.sources.catalog import shared_dir

# Byte table that lower-cases A-Z and leaves every other byte, so UTF-8 text keeps its length.
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Narrow rows (a few ids each) that may be broadcast: about 100 MB on an executor.
BROADCAST_ROWS = 2_000_000


def cut(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder: later steps read it back instead of computing it again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a checkpointed table of a few ids per row for broadcast when it has at most `max_rows` rows.

    A larger table is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character kept. Pure ASCII text takes the faster built-in `lower`."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 decided by the hash of `parts`."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / F.lit(float(2**53))


def text_pieces(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts in runs of about `size` bytes, so that memory follows the longest text, not the batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
