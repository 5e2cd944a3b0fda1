"""Tag relevance views: theme profiles per movie, best movies per tag, label
distributions, drift over the decades and near-duplicate tag texts."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.functions.binning import RELEVANCE_LABELS, UNKNOWN_LABEL
from reelgrid.operators.profiles import top_k
from reelgrid.operators.seasonal import DEFAULT_BUCKETS, DEFAULT_TAG


def scored_tags(tags: DataFrame) -> DataFrame:
    """Curated tag rows with a relevance, each (movieId, tagId) once.

    A repeated (movieId, tagId) always repeats the whole row, so dropping
    duplicates on the key keeps every distinct score.
    """
    return tags.where(F.col("relevance").isNotNull()).dropDuplicates(["movieId", "tagId"])


def movie_tag_profile(tags: DataFrame, k: int = 10) -> DataFrame:
    """The k most relevant tags of each scored movie, ranked 1..k."""
    ranked = top_k(scored_tags(tags), ["movieId"], [F.col("relevance").desc(), F.col("tagId").asc()], k)
    return ranked.select("movieId", F.col("rank").cast("int"), "tagId", "tag_names", "relevance")


def catalog_titles(movies: DataFrame) -> DataFrame:
    """One curated title per movieId: the smallest by code point, NULL only if all are NULL."""
    return movies.groupBy("movieId").agg(F.min("title").alias("title"))


def tag_top_movies(tags: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k catalog movies each tag describes best, with their curated titles."""
    titles = catalog_titles(movies)
    in_catalog = scored_tags(tags).join(titles.select("movieId"), "movieId", "left_semi")
    ranked = top_k(in_catalog, ["tagId"], [F.col("relevance").desc(), F.col("movieId").asc()], k)
    return ranked.join(titles, "movieId", "inner").select(
        "tagId", "tag_names", F.col("rank").cast("int"), "movieId", "title", "relevance"
    )


def tag_bucket_distribution(tags: DataFrame) -> DataFrame:
    """Per tag, the number of rows in each relevance label, as one wide row."""
    labels = list(RELEVANCE_LABELS) + [UNKNOWN_LABEL]
    aggs = [
        F.count_if(F.col("relevance_bucket") == F.lit(label)).alias(label.lower().replace(" ", "_")) for label in labels
    ]
    return tags.groupBy("tagId", "tag_names").agg(*aggs)


def december_share_by_bucket(tags: DataFrame, ratings: DataFrame, tag: str = DEFAULT_TAG, month: int = 12) -> DataFrame:
    """Per relevance label of one tag: movies, (tag row, rating) pairs and the share
    of pairs rated in `month`.

    Ratings are counted per movieId first, so the join multiplies counts, not rows.
    """
    per_movie = (
        ratings.where(F.col("timestamp").isNotNull() & F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("month") == F.lit(month)).alias("n_month"))
    )
    tagged = tags.where(F.col("tag_names") == F.lit(tag)).select("movieId", "relevance_bucket")
    pairs = tagged.join(per_movie, "movieId", "inner")
    return pairs.groupBy("relevance_bucket").agg(
        F.countDistinct("movieId").alias("movie_count"),
        F.sum("n").cast("bigint").alias("rating_count"),
        (F.sum("n_month") / F.sum("n")).alias("december_share"),
    )


def normalize_tags_udf():
    """Vectorized (Arrow-batched) tag normalization; Spark has no NFKC function.

    The function body is self-contained, so Python workers need nothing but
    the standard library to run it.
    """

    def normalize(texts: pd.Series) -> pd.Series:
        import unicodedata

        return texts.map(lambda s: " ".join(unicodedata.normalize("NFKC", s).split()).lower(), na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())


def tag_near_duplicates(tags: DataFrame) -> DataFrame:
    """Groups of tag ids whose texts are equal after normalization, for groups of two or more."""
    normalized = tags.select("tagId", normalize_tags_udf()(F.col("tag")).alias("normalized_tag"))
    return (
        normalized.where(F.col("normalized_tag").isNotNull())
        .groupBy("normalized_tag")
        .agg(F.array_sort(F.collect_set("tagId")).alias("tag_ids"))
        .withColumn("tag_count", F.size("tag_ids").cast("bigint"))
        .where(F.col("tag_count") >= 2)
    )


def tag_relevance_drift(tags: DataFrame, movies: DataFrame, buckets: Sequence[str] = DEFAULT_BUCKETS) -> DataFrame:
    """Per tag and release decade, the mean relevance of its strongly tied movies and the change since the tag's decade before.

    A movie counts once per tag and decade, and in each decade that the catalog lists it with.
    The decade before is the nearest earlier one with such movies, across gaps.
    """
    strong = tags.where(F.col("relevance_bucket").isin(*buckets)).dropDuplicates(["movieId", "tagId"])
    decades = movies.where(F.col("year").isNotNull()).select("movieId", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).distinct()
    means = (
        strong.join(decades, "movieId")
        .groupBy("tagId", "tag_names", "decade")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg("relevance").alias("average_relevance"))
    )
    # A tag has one row per decade.
    before = F.lag("average_relevance").over(Window.partitionBy("tagId").orderBy("decade"))
    return means.withColumn("change_ratio", F.col("average_relevance") / before)
