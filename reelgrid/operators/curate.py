"""Curation of the three published tables: movies, ratings and tag relevance.

Each curation is one projection over its source (plus a join to the small tag
dictionary for tag relevance): no shuffle, whole-stage code generation, and the
row count of the input is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.contracts import GENOMES_CONTRACT, MOVIES_CONTRACT, RATINGS_CONTRACT
from reelgrid.functions.binning import RELEVANCE_LABELS, RELEVANCE_SPLITS, relevance_bucket
from reelgrid.functions.events import event_time, with_calendar
from reelgrid.functions.titles import release_year, strip_parenthetical, strip_qualifiers, year_text


def curate_movies(movies: DataFrame, trim: bool = False) -> DataFrame:
    """Split the release year out of each title.

    Qualifiers such as '(TV)' are removed first, then a trailing '(YYYY)' gives
    `year` (INT, NULL when absent), then everything from the first '(' to the
    last ')' is removed from the title. Nothing is trimmed unless `trim` is set.
    Columns: movieId, title, genres, year.
    """
    stripped = strip_qualifiers("title")
    return movies.select(
        "movieId",
        strip_parenthetical(stripped, trim=trim).alias("title"),
        "genres",
        release_year(year_text(stripped)).alias("year"),
    ).select(*MOVIES_CONTRACT.schema.fieldNames())


def curate_ratings(ratings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Turn the event time into a TIMESTAMP and add its UTC month and year.

    Columns: userId, movieId, timestamp, rating, month, year, then any `keep` columns.
    """
    ts_type = ratings.schema["timestamp"].dataType
    out = ratings.withColumn("timestamp", event_time("timestamp", ts_type))
    return with_calendar(out, "timestamp").select(*RATINGS_CONTRACT.schema.fieldNames(), *keep)


def enrich_tags(scores: DataFrame, tags: DataFrame, on: str = "tagId") -> DataFrame:
    """Attach tag text to scores (inner join); scores of unknown tags drop out.

    The tag dictionary is small; Spark broadcasts it when its size estimate is
    under the broadcast threshold and otherwise shuffles both sides.
    """
    return scores.join(tags, on, "inner").withColumnRenamed("tag", "tag_names")


def curate_tags(
    scores: DataFrame,
    tags: DataFrame,
    splits: Sequence[float] = RELEVANCE_SPLITS,
    labels: Sequence[str] = RELEVANCE_LABELS,
) -> DataFrame:
    """Attach tag names to relevance scores and label each score in five bins.

    Columns: movieId, tagId, tag_names, relevance, relevance_bucket. A NaN or a
    relevance outside [0, 1] fails the job.
    """
    enriched = enrich_tags(scores, tags)
    return enriched.withColumn("relevance_bucket", relevance_bucket("relevance", splits, labels)).select(
        *GENOMES_CONTRACT.schema.fieldNames()
    )


def titles_without_year(movies: DataFrame) -> DataFrame:
    """Catalog rows whose release year cannot be read, raw title beside the curated one."""
    stripped = strip_qualifiers("title")
    return movies.select(
        "movieId",
        F.col("title").alias("raw_title"),
        strip_parenthetical(stripped).alias("title"),
        "genres",
        release_year(year_text(stripped)).alias("year"),
    ).where(F.col("year").isNull()).drop("year")
