"""Themed movie clusters from tag relevance profiles (k-means in Spark ML)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrid.operators.profiles import top_k
from reelgrid.operators.similarity import genome_vectors


def movie_clusters(scores: DataFrame, tags: DataFrame, k: int | None = None, top_tags: int = 5, seed: int = 3) -> DataFrame:
    """Assign every scored movie to one of k clusters of similar tag profiles.

    Columns: movieId, cluster, cluster_size and cluster_tags, the names of the
    tags with the highest mean relevance in the cluster, as its theme. k defaults
    to about the square root of half the number of scored movies.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = genome_vectors(scores, tags).checkpoint()
    n = vectors.count()
    n_clusters = k or max(2, int(round((n / 2) ** 0.5)))
    features = vectors.select(F.col("id").alias("movieId"), array_to_vector("vec").alias("features"))
    model = KMeans(k=n_clusters, seed=seed, maxIter=30, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features).select("movieId", F.col("cluster").cast("int")).checkpoint()
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    relevance = (
        scores.where(F.col("relevance").isNotNull())
        .dropDuplicates(["movieId", "tagId"])
        .join(assigned, "movieId")
        .groupBy("cluster", "tagId")
        .agg(F.sum("relevance").alias("total"))
        .join(sizes, "cluster")
        .withColumn("mean_relevance", F.col("total") / F.col("cluster_size"))
        .join(tags.select("tagId", F.col("tag").alias("tag_name")), "tagId")
    )
    themes = (
        top_k(relevance, ["cluster"], [F.col("mean_relevance").desc(), F.col("tagId").asc()], top_tags)
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "tag_name"))).alias("ranked"))
        .select("cluster", F.transform("ranked", lambda x: x["tag_name"]).alias("cluster_tags"))
    )
    return assigned.join(sizes, "cluster").join(themes, "cluster", "left").select(
        "movieId", "cluster", "cluster_size", "cluster_tags"
    )
