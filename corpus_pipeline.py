"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, source_dir) and works on all that the stage before it
kept. `run` writes every stage to the shared folder and reads it back as the input of
the next, so a later failure does not repeat earlier work.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.llm import decontaminate, mixture, near_duplicates, placement, quality
from reelgrid.llm.jobs import SHARDS, held_out
from reelgrid.sources.catalog import shared_dir
from reelgrid.sources.tables import read_source


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_source(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.score_quality(docs, quality.fit_quality(docs, labels)).where("predicted = 1").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group linked at a similarity of 80 % or more over five-word shingles."""
    return near_duplicates.keep_one_per_group(docs, n=5, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without runs of ten or more words of a benchmark item; documents made mostly of such runs go."""
    return decontaminate.remove_passages(docs, read_source(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document as often as drawn for its source, with sources tempered towards equal shares, in random order."""
    return mixture.mix_sources(docs, mixture.tempered_weights(docs)).select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The corpus with the shard that each document belongs to."""
    return placement.place(docs, placement.shard_tree(SHARDS))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixture", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus made of the folder's `documents`, one row per copy, with its shard."""
    folder = os.path.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_source(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
