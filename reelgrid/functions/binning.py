"""Relevance binning: split points to a bin index, and bin index to a label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bin edges of tag relevance; bins are [lo, hi) and the last one includes 1.0.
RELEVANCE_SPLITS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
# Labels of bins 0 to 4, lowest first.
RELEVANCE_LABELS = ("Low", "Moderate", "High", "Very High", "Excellent")
UNKNOWN_LABEL = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_index(col: Column | str, splits: Sequence[float] = RELEVANCE_SPLITS) -> Column:
    """Bin index (INT) of a value by split points, as a native CASE expression.

    Bins are [splits[i], splits[i+1]); the last bin also holds its upper edge.
    NULL stays NULL. NaN or a value outside the splits fails the query, since
    such a value breaks the contract of the input.
    """
    if len(splits) < 2 or list(splits) != sorted(splits):
        raise ValueError("splits must hold at least two increasing values")
    c = _col(col)
    out = F.when(c.isNull(), F.lit(None).cast("int")).when(
        F.isnan(c) | (c < F.lit(splits[0])) | (c > F.lit(splits[-1])),
        F.raise_error(F.concat(F.lit("value outside bucket splits: "), c.cast("string"))).cast("int"),
    )
    for i, hi in enumerate(splits[1:-1]):
        out = out.when(c < F.lit(hi), F.lit(i))
    return out.otherwise(F.lit(len(splits) - 2))


def bucket_label(index: Column | str, labels: Sequence[str] = RELEVANCE_LABELS, default: str = UNKNOWN_LABEL) -> Column:
    """Label of a bin index; NULL or any index without a label gives `default`."""
    c = _col(index)
    out = None
    for i, label in enumerate(labels):
        out = (F.when if out is None else out.when)(c == F.lit(i), F.lit(label))
    return out.otherwise(F.lit(default))


def relevance_bucket(
    col: Column | str,
    splits: Sequence[float] = RELEVANCE_SPLITS,
    labels: Sequence[str] = RELEVANCE_LABELS,
) -> Column:
    """Relevance label of a score: 'Low' to 'Excellent', or 'Unknown' for NULL."""
    return bucket_label(bucket_index(col, splits), labels)
