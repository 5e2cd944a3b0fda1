"""Score toxicity with boosted trees over dense text features and calibrate the scores.

The lexicon is learned from labelled documents: words and word beginnings that are far
commoner in toxic ones, so that inflected forms are known by their stems. Trees see how
densely a text uses it, how often near a second person, and the text's capitals,
punctuation and disguised words. Isotonic regression turns their output into
probabilities.

A document's own label never shapes its own training features: the labelled documents
are dealt into two halves, and each half is measured with the lexicon of the other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.llm.common import broadcast_if_small, cut
from reelgrid.llm.quality import Trees, fit_trees

FEATURES = (
    "hits", "hit_density", "distinct_hits", "strongest", "strength_density", "stem_hits", "near_second_person",
    "capitals", "shouted_words", "exclamations", "punctuation", "disguised_words", "disguised_hits", "log_words",
)
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie ihnen tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro".split()
)
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
_EDGES = ".,;:!?\"'()[]{}<>«»“”„…*_~#&%-–—"
_DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!|*#%&]+[^\W\d_]")
NEAR = 4  # words
STEMS = range(4, 8)  # characters of word beginnings in the lexicon
MAX_TERMS = 20_000
_CACHED_WORDS = 1_000_000


def words_of(text: str | None) -> list[str]:
    return (text or "").split()


def terms_of(word: str) -> list[str]:
    """A word and its beginnings; beginnings end with '-'."""
    return [word, *(word[:size] + "-" for size in STEMS if size <= len(word))] if word else []


class Lexicon(dict):
    """Strength of each word met so far: (of the word itself or of its strongest stem, whether a stem, whether disguised, whether second person)."""

    def __init__(self, terms: dict[str, float]):
        super().__init__()
        self.terms = terms

    def __missing__(self, raw: str) -> tuple[float, bool, bool, bool]:
        word = raw.lower().strip(_EDGES)
        whole = self.terms.get(word, 0.0)
        strength = max([whole, *(self.terms.get(term, 0.0) for term in terms_of(word)[1:])])
        disguised = False
        if not strength and _DISGUISED.search(word):
            plain = word.translate(DISGUISES)
            strength = max((self.terms.get(term, 0.0) for term in terms_of(plain)), default=0.0)
            disguised = strength > 0
        if len(self) > _CACHED_WORDS:
            self.clear()
        value = self[raw] = strength, strength > whole, disguised, word in SECOND_PERSON
        return value


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The features named in FEATURES; null counts as an empty text."""
    text = text or ""
    words = words_of(text)
    known = list(map(lexicon.__getitem__, words))
    n, size = max(1, len(words)), max(1, len(text))
    hits = [at for at, value in enumerate(known) if value[0]]
    strengths = [known[at][0] for at in hits]
    near = sum(any(value[3] for value in known[max(0, at - NEAR) : at + NEAR + 1]) for at in hits)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=128)
    return [
        float(len(hits)), 1000 * len(hits) / n, float(len({words[at].lower().strip(_EDGES) for at in hits})), max(strengths, default=0.0),
        1000 * sum(strengths) / n, float(sum(known[at][1] for at in hits)), near / max(1, len(hits)),
        float(raw[65:91].sum() / size), sum(map(str.isupper, words)) / n, float(raw[33] / n), float(raw[33:48].sum() / size),
        sum(bool(_DISGUISED.search(word)) for word in set(words)) / n if raw[33:65].sum() else 0.0, float(sum(known[at][2] for at in hits)), math.log1p(len(words)),
    ]


def count_terms(examples: DataFrame) -> DataFrame:
    """(half, term, toxic, clean): in how many toxic and clean examples of each half a term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[tuple[int, int], Counter] = {(half, label): Counter() for half in (0, 1) for label in (0, 1)}
        for batch in batches:
            for half, label, text in zip(*(batch.column(c).to_pylist() for c in ("half", "label", "text")), strict=True):
                words = {word.strip(_EDGES) for word in words_of((text or "").lower())}
                times[half, label].update({term for word in words for term in terms_of(word)})
        for (half, label), own in times.items():
            seen = np.fromiter(own.values(), dtype=np.int64, count=len(own))
            columns = [pa.array(np.full(len(own), half)), pa.array(list(own), pa.string()), pa.array(seen * label), pa.array(seen * (1 - label))]
            yield pa.RecordBatch.from_arrays(columns, ["half", "term", "toxic", "clean"])

    counted = examples.mapInArrow(count, "half long, term string, toxic long, clean long")
    return counted.groupBy("half", "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_terms(counts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Terms that are clearly commoner in toxic examples, with their log-odds ratios; the surest MAX_TERMS of them."""
    ratio = F.ln((F.col("toxic") + 0.5) / (toxic + 1)) - F.ln((F.col("clean") + 0.5) / (clean + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    sure = counts.where("toxic >= 3").select("term", ratio.alias("ratio"), (ratio / error).alias("sure")).where("ratio > 2 AND sure > 2.5")
    return {row["term"]: row["ratio"] for row in sure.orderBy(F.col("sure").desc(), "term").limit(MAX_TERMS).collect()}


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and calibrated probabilities at the steps of the best rising fit, by pooling neighbours that fall."""
    if not len(scores):
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    at, group = np.unique(scores, return_inverse=True)
    weights, sums = np.bincount(group).astype(float), np.bincount(group, weights=labels)
    blocks: list[list[float]] = []  # first score, last score, weight, sum of labels
    for score, weight, total in zip(at, weights, sums, strict=True):
        blocks.append([score, score, weight, total])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            _, last, weight, total = blocks.pop()
            blocks[-1][1:] = [last, blocks[-1][2] + weight, blocks[-1][3] + total]
    edges = np.array([[first, last] for first, last, _, _ in blocks]).ravel()
    # Half an example of the common share keeps small blocks from claiming certainty.
    common = labels.mean()
    heights = np.repeat([(total + 0.5 * common) / (weight + 0.5) for _, _, weight, total in blocks], 2)
    return edges, np.maximum.accumulate(heights)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, trees and calibration steps."""

    terms: dict[str, float]
    trees: Trees
    steps: tuple[np.ndarray, np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.score(rows), *self.steps)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text", max_examples: int = 20_000
) -> ToxicityModel:
    """A model fitted on at most `max_examples` labelled documents, those with the smallest hashes of their ids.

    Rows without an id, or with a label other than 0 and 1, are left out. Without
    examples every document scores 0.5.
    """
    usable = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
    sample = cut(usable.orderBy(F.xxhash64("_id"), "_id", "label").limit(max_examples))
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(broadcast_if_small(sample), "_id")
    examples = texts.select((F.pmod(F.xxhash64("_id"), F.lit(1024)) % 2).cast("int").alias("half"), "label", "text")
    counts = cut(count_terms(examples))
    totals = {(row["half"], row["label"]): row["count"] for row in examples.groupBy("half", "label").count().collect()}
    size = lambda value, *halves: sum(totals.get((half, value), 0) for half in halves)
    # The terms that examples of half 0 and of half 1 are measured with, and those for new documents.
    lexicons = [learn_terms(counts.where(F.col("half") == other), size(1, other), size(0, other)) for other in (1, 0)]
    terms = learn_terms(counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), size(1, 0, 1), size(0, 0, 1))
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def measure(halves: pd.Series, own: pd.Series) -> pd.Series:
        known = [Lexicon(terms) for terms in shared.value]
        return pd.Series([text_features(text, known[half]) for half, text in zip(halves, own, strict=True)], dtype=object)

    # At most `max_examples` short rows of numbers, in an order that does not depend on how they were read.
    measured = examples.select("half", "label", measure("half", "text").alias("row")).toPandas()
    measured = measured.assign(key=measured["row"].map(tuple)).sort_values(["half", "label", "key"])
    rows = np.array(measured["row"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    known, half = measured["label"].to_numpy(dtype=np.float64), measured["half"].to_numpy()
    unseen = np.zeros(len(rows))
    for part in (0, 1):
        unseen[half == part] = fit_trees(rows[half != part], known[half != part], depth=3).score(rows[half == part])
    steps = fit_isotonic(unseen, known) if len(rows) else (np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    return ToxicityModel(terms, fit_trees(rows, known, depth=3), steps)


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Callable[[Column], Column]:
    """A function from a text column to the probability that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(shared.value.terms)
        for texts in batches:
            rows = np.array([text_features(text, lexicon) for text in texts], dtype=np.float64).reshape(-1, len(FEATURES))
            yield pd.Series(shared.value.score(rows))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """`docs` with `score` (0 to 1) and `predicted` (1 when the score reaches `threshold`); columns of these names are replaced.

    Every row is scored from its whole text alone; null and empty texts score alike.
    """
    scored = docs.withColumn("score", toxicity_score(docs, model)(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
