"""Score document quality with histogram gradient-boosted trees over text statistics.

Statistics of every document are computed where its partition lies. The trees are
fitted on a bounded sample of labelled documents, binned into histograms, and are
complete: all splits of a level lie in one array, so a batch of documents goes down
all trees at once with a few numpy lookups per level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgrid.llm.common import broadcast_if_small, cut

STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "distinct_words", "repeated_next", "commonest_word", "upper", "digits",
    "punctuation", "symbols", "beyond_ascii", "distinct_lines", "line_words", "single_marks",
)
_UPPER, _DIGITS = list(range(65, 91)), list(range(48, 58))
_PUNCTUATION, _SYMBOLS = list(b".,;:'\"()-?!"), list(b"#$%&*+/<=>@[\\]^_`{|}~")


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The statistics named in STATISTICS; null counts as an empty text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size = max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    times = Counter(words)
    lines = [line for line in raw.split(b"\n") if line]
    return (
        float(np.log1p(len(raw))),
        float(np.log1p(len(words))),
        (len(raw) - counts[32] - counts[10]) / n,
        len(times) / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        max(times.values(), default=0) / n,
        counts[_UPPER].sum() / size,
        counts[_DIGITS].sum() / size,
        counts[_PUNCTUATION].sum() / size,
        counts[_SYMBOLS].sum() / size,
        counts[128:].sum() / size,
        len(set(lines)) / max(1, len(lines)),
        float(np.log1p(n / max(1, len(lines)))),
        sum(len(word) == 1 for word in times) / max(1, len(times)),
    )


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth. Node i's children are 2i+1 and 2i+2; leaves are counted from the left."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of statistics."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), dtype=np.int64)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            right = rows[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(axis=1)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, penalty: float = 1.0) -> Trees:
    """Boost `trees` regression trees on the logistic loss, splitting at borders of `bins` quantile bins."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(mean / (1 - mean)))
    inner, n_features = 2**depth - 1, rows.shape[1]
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(rows) == 0:
        return Trees(feature, threshold, leaf, base)
    borders = np.quantile(rows, np.arange(1, bins) / bins, axis=0)
    codes = np.stack([np.searchsorted(borders[:, f], rows[:, f]) for f in range(n_features)])
    total = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cells = (node - first) * bins
            gain = np.zeros((n_features, width, bins - 1))
            for f in range(n_features):
                sums = [np.bincount(cells + codes[f], weights=x, minlength=width * bins).reshape(width, bins).cumsum(axis=1) for x in (slope, curve)]
                (g, h), (all_g, all_h) = [x[:, :-1] for x in sums], [x[:, -1:] for x in sums]
                gain[f] = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            flat = gain.transpose(1, 0, 2).reshape(width, -1)
            best = flat.argmax(axis=1)
            found = flat[np.arange(width), best] > 1e-9
            chosen, border = best // (bins - 1), best % (bins - 1)
            feature[tree, first : first + width] = chosen
            threshold[tree, first : first + width] = np.where(found, borders[border, chosen], np.inf)
            at = node - first
            right = found[at] & (codes[chosen[at], np.arange(len(rows))] > border[at])
            node = 2 * node + 1 + right
        at = node - inner
        g, h = (np.bincount(at, weights=x, minlength=inner + 1) for x in (slope, curve))
        leaf[tree] = rate * g / (h + penalty)
        total += leaf[tree, at]
    return Trees(feature, threshold, leaf, base)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([list(map(float, text_statistics(text))) for text in texts], dtype=object)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", max_examples: int = 20_000) -> Trees:
    """Trees that tell label 1 from label 0, fitted on at most `max_examples` labelled documents.

    The sample takes the labels with the smallest hashes of their ids, so it is the same
    in every run and does not depend on the order of rows. Rows without an id, or with a
    label other than 0 and 1, are left out. Without examples every document scores 0.5.
    """
    usable = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label"))
    sample = cut(usable.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_examples))
    examples = (
        docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
        .join(broadcast_if_small(sample), "_id")
        .select("_id", "_label", _statistics("_text").alias("_row"))
        .orderBy(F.xxhash64("_id"), "_id", "_label", "_row")
        .limit(max_examples)
        .toPandas()
    )
    rows = np.array(examples["_row"].tolist(), dtype=np.float64).reshape(-1, len(STATISTICS))
    return fit_trees(rows, examples["_label"].to_numpy(dtype=np.float64))


def quality_score(docs: DataFrame, trees: Trees) -> Callable[[Column], Column]:
    """A function from a text column to the probability of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(text) for text in texts], dtype=np.float64).reshape(-1, len(STATISTICS))
        return pd.Series(shared.value.score(rows))

    return score


def score_quality(docs: DataFrame, trees: Trees, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """`docs` with `score` (0 to 1) and `predicted` (1 when the score reaches `threshold`); columns of these names are replaced.

    Every row is scored from its whole text alone; null and empty texts score alike.
    """
    scored = docs.withColumn("score", quality_score(docs, trees)(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
