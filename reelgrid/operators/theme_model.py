"""Find movies of a theme that nobody has scored, by how movies of the theme are rated.

Movies of a seasonal theme receive an unusual share of their ratings in one month. A
logistic regression learns from the scored movies how that share goes with the theme.
Movies are dealt to folds by their ids, and a movie's probability comes from the scored
movies of the other folds, so its own scores never take part.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.seasonal import DEFAULT_MIN_COUNT, DEFAULT_MONTH, DEFAULT_TAG


def theme_probability(
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    tag: str = DEFAULT_TAG,
    month: int = DEFAULT_MONTH,
    min_relevance: float = 0.6,
    min_count: int = DEFAULT_MIN_COUNT,
    folds: int = 5,
) -> DataFrame:
    """(movieId, relevance, probability) of every catalog movie with at least `min_count` dated ratings.

    Inputs are curated. `relevance` is the movie's largest score for `tag`, NULL when it has
    none; `probability` is that of a relevance of `min_relevance` or more. When the movies to
    learn from are all alike, it is 1 or 0 as they are, and 0 when there are none.
    """
    dated = ratings.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull() & F.col("movieId").isNotNull())
    counts = dated.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("month") == month).alias("in_month"))
    scores = tags.where(F.col("tag_names") == tag).groupBy("movieId").agg(F.max("relevance").alias("relevance"))
    # One more rating in each month keeps the odds of movies without any ratings in the month finite.
    odds = F.ln((F.col("in_month") + 1) / (F.col("n") - F.col("in_month") + 11))
    known = (
        counts.where(F.col("n") >= min_count).join(movies.select("movieId").distinct(), "movieId", "left_semi").join(scores, "movieId", "left")
        .select("movieId", "relevance", odds.alias("odds"), (F.col("relevance") >= min_relevance).cast("double").alias("label"), F.pmod(F.xxhash64("movieId"), F.lit(folds)).alias("fold"))
        .checkpoint()
    )
    rows = VectorAssembler(inputCols=["odds"], outputCol="features").transform(known)
    learner = LogisticRegression(regParam=1e-3)
    share = {fold: (labels, total) for fold, labels, total in known.where("label IS NOT NULL").groupBy("fold").agg(F.sum("label"), F.count("label")).collect()}
    parts = []
    for fold in range(folds):
        own = rows.where(F.col("fold") == fold)
        positive, total = (sum(values) for values in zip((0, 0), *(v for other, v in share.items() if other != fold)))
        if 0 < positive < total:
            model = learner.fit(rows.where((F.col("fold") != fold) & F.col("label").isNotNull()))
            own = model.transform(own).withColumn("chance", vector_to_array("probability")[1])
        else:
            own = own.withColumn("chance", F.lit(1.0 if positive else 0.0))
        parts.append(own.select("movieId", "relevance", F.col("chance").alias("probability")))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
