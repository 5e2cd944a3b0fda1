"""Column-level functions: title parsing, event time and relevance binning."""

from reelgrid.functions.binning import (
    RELEVANCE_LABELS,
    RELEVANCE_SPLITS,
    bucket_index,
    bucket_label,
    relevance_bucket,
)
from reelgrid.functions.events import event_time, utc_date, with_calendar
from reelgrid.functions.titles import release_year, strip_parenthetical, strip_qualifiers, year_text

__all__ = [
    "RELEVANCE_LABELS",
    "RELEVANCE_SPLITS",
    "bucket_index",
    "bucket_label",
    "event_time",
    "relevance_bucket",
    "release_year",
    "strip_parenthetical",
    "strip_qualifiers",
    "utc_date",
    "with_calendar",
    "year_text",
]
