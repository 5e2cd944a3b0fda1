"""Release-year extraction and title cleaning for catalog titles such as 'Home Alone (1990)'.

All three steps are Java regular expressions evaluated inside Spark, so `\\d`
means ASCII digits, `.` stops at a line break and `$` also matches before one
final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parenthesised run of ASCII letters, such as '(TV)' or '(Remastered)'.
QUALIFIER_PATTERN = r"\([a-zA-Z]+\)"
# Four digits in parentheses at the very end of the title: the release year.
YEAR_PATTERN = r"\((\d{4})\)$"
# Everything from the first '(' to the last ')' on a line.
PARENTHETICAL_PATTERN = r"\(.*\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_qualifiers(title: Column | str) -> Column:
    """Remove every parenthesised run of ASCII letters: '(TV)' goes, '(a.k.a. X)' stays."""
    return F.regexp_replace(_col(title), QUALIFIER_PATTERN, "")


def year_text(title: Column | str) -> Column:
    """The four digits of a trailing '(YYYY)', or '' when the title has none."""
    return F.regexp_extract(_col(title), YEAR_PATTERN, 1)


def release_year(text: Column | str) -> Column:
    """Year text as INT; '' and anything unparsable become NULL in every ANSI mode."""
    return _col(text).try_cast("int")


def strip_parenthetical(title: Column | str, trim: bool = False) -> Column:
    """Delete from the first '(' to the last ')' of each line; optionally trim the result.

    The match is greedy, so 'North (New Cut) Star (2001)' becomes 'North '.
    """
    out = F.regexp_replace(_col(title), PARENTHETICAL_PATTERN, "")
    return F.trim(out) if trim else out
