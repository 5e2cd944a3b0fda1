"""Jobs over a source folder with `documents`, `labels`, `benchmark`, `pages` and `embeddings`.

Each takes (spark, source_dir), applies one operator to a whole table and returns
the decisions as rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgrid.llm import (
    decontaminate,
    importance,
    licences,
    line_dedup,
    mixture,
    near_duplicates,
    neighbours,
    placement,
    quality,
    token_files,
    toxicity,
    url_rules,
)
from reelgrid.sources.catalog import shared_dir
from reelgrid.sources.tables import read_source

SHARDS = 16


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, chosen by their CRC-32: their labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and decision of every document, learned from the labels that are not held out."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_source(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def place_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place in it of every document, and its shard once a region with one more shard is added."""
    docs = read_source(spark, source_dir, "documents")
    tree = placement.shard_tree(SHARDS)
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = placement.place(placement.place(sized, tree), placement.add_region(tree, "region-new", SHARDS), shard="grown_shard")
    numbered = placement.number_rows(placed, "shard", ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id, searched among all vectors."""
    vectors = read_source(spark, source_dir, "embeddings")
    return neighbours.search(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def judge_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_rules.judge_urls(read_source(spark, source_dir, "pages"), url_rules.rule_table(spark, url_rules.RULES))


def drop_repeated_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, dropped lines and digest of the remaining text of every document."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    deduped = line_dedup.drop_repeated_lines(docs)
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return deduped.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def group_near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set size and group of every document, linked at a similarity of 90 % over three-word shingles."""
    return near_duplicates.link_documents(read_source(spark, source_dir, "documents"), n=3, percent=90)


def scan_licences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence sentences, licences and their use classes of every document."""
    return licences.scan_licences(read_source(spark, source_dir, "documents"))


def token_files_job(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from a new token file.

    `tokenizer` is a tokenizer file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    folder = os.path.join(shared_dir(spark), f"tokens-{uuid.uuid4().hex}")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(read_source(spark, source_dir, "documents"), folder, path)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_benchmark_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words inside benchmark passages, and the items they come from, of every document."""
    found = decontaminate.find_passages(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda total, span: total + span["end"] - span["start"]).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def mix_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus with its sources tempered towards equal shares: every document as often as drawn, shuffled."""
    docs = read_source(spark, source_dir, "documents")
    return mixture.mix_sources(docs, mixture.tempered_weights(docs))


def draw_like_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of every document for resembling the benchmark's texts, and the rank of the tenth that is drawn."""
    docs, benchmark = read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark")
    return importance.rank_by_importance(docs, benchmark, percent=10, n=1, buckets=10_000, min_words=20, seed=2024)


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, learned from the labels that are not held out."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_source(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
