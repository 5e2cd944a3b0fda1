"""Draw the documents that most resemble a target collection, by importance resampling.

Texts are compared as bags of hashed word n-grams. A bucket's gain is the logarithm of
how much commoner it is in the target than in the corpus, and a document's weight is
the sum of its n-grams' gains. Adding Gumbel noise, decided by each document's id, and
taking the highest scores draws documents without replacement in proportion to their
weights.

Features are made by Arrow kernels: texts are lower-cased and split as columns, words
become dictionary indices, and shifted indices form n-grams. Only the distinct n-grams
of a batch are hashed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.common import cut, text_pieces
from reelgrid.llm.placement import number_rows

# Words are runs of letters, digits and characters outside ASCII; A-Z are lower-cased first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Text turned into features at once; a longer text is a piece of its own.
PIECE_BYTES = 8_000_000


def word_features(texts: pa.Array, n: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """(words per text, for each size from 1 to n: the text and the bucket of every n-gram)."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    encoded = pc.list_flatten(lists).dictionary_encode()
    ids = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = [word.encode("utf-8", "surrogatepass") for word in encoded.dictionary.to_pylist()]
    # A text that starts or ends with a separator has an empty string there.
    real = np.array([word != b"" for word in words], dtype=bool)[ids]
    ids, owner = ids[real], owner[real]
    codes, sums = ids, np.array([crc32(word) for word in words], dtype=np.int64)
    out = [(owner, sums[codes] % buckets)]
    for size in range(2, n + 1):
        # Each n-gram is one a word shorter and the word after it; those that reach into the next text are left out below.
        pairs, codes = np.unique(codes[:-1] * len(words) + ids[size - 1 :], return_inverse=True)
        longer = [crc32(b" " + words[pair % len(words)], int(sums[pair // len(words)])) for pair in pairs.tolist()]
        sums = np.array(longer, dtype=np.int64)
        inside = owner[: len(codes)] == owner[size - 1 :]
        out.append((owner[: len(codes)][inside], sums[codes[inside]] % buckets))
    return np.bincount(owner, minlength=len(texts)), out


def bucket_counts(texts: DataFrame, n: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts (the only column) fall in each bucket: `buckets` numbers, whatever the table's size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for piece in text_pieces(batch.column(0), PIECE_BYTES):
                for _, found in word_features(piece, n, buckets)[1]:
                    total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "times"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).collect():
        counts[row["bucket"]] = row["times"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    ratios = [(t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, n: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight) per row of `docs`: its words, its n-grams and the sum of their gains."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in text_pieces(batch.column("text"), PIECE_BYTES):
                words, grams = word_features(piece, n, len(shared.value))
                features, weight = np.zeros(len(piece), dtype=np.int64), np.zeros(len(piece), dtype=np.int64)
                for owner, found in grams:
                    ends = np.searchsorted(owner, np.arange(len(piece) + 1))
                    features += np.diff(ends)
                    weight += np.diff(np.concatenate(([0], np.cumsum(shared.value[found])))[ends])
                columns = [batch.column("doc_id").slice(at, len(piece)), pa.array(words, pa.int64()), pa.array(features), pa.array(weight)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])
                at += len(piece)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Thousandths of a Gumbel draw decided by the seed and the id, rounded down. Rows without an id share one draw."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(uniform)))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    n: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """Per row of `docs`: (doc_id, n_features, weight, score, rank).

    `rank` numbers the drawn documents from 1, highest score first, ties by smaller id; it
    is null for the others. Of the documents with at least `min_words` words, `percent` %
    are drawn, rounded down. Null texts have no words. Repeated rows are documents of
    their own. An empty target weighs commoner buckets down.
    """
    gains = bucket_gains(bucket_counts(docs.select(text), n, buckets), bucket_counts(target.select(target_text), n, buckets))
    weighed = weigh(docs, gains, n, doc_id, text).select(
        "doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise("doc_id", seed)).alias("score"), (F.col("n_words") < min_words).alias("_short")
    )
    order = [F.col("_short"), F.col("score").desc(), F.col("doc_id")]
    # In partitions that follow one another, so that numbers run on from one to the next and no task sorts all rows.
    scored = cut(weighed)
    drawn = scored.where(~F.col("_short")).count() * percent // 100
    ranked = number_rows(scored.repartitionByRange(*order).withColumn("_all", F.lit(0)), "_all", order)
    rank = F.when(F.col("slot") < drawn, F.col("slot") + 1)
    return ranked.select(F.col("doc_id").alias(doc_id), "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, doc_id: str = "doc_id", **parameters) -> DataFrame:
    """The drawn rows of `docs`, with all their columns. An id that repeats is drawn whole; rows without an id are not drawn."""
    drawn = rank_by_importance(docs, target, percent, doc_id=doc_id, **parameters).where("rank IS NOT NULL").select(F.col(doc_id).alias("_drawn"))
    return docs.join(drawn, F.col(doc_id) == F.col("_drawn"), "left_semi")
