"""Mix sources to target weights by Poisson replication.

A source that should fill a share w of the mixture and holds b of its bytes is
repeated w * total / b times on average. Each document's own number of copies is
drawn from the Poisson distribution with that mean, by inverting the distribution
at a number that the hash of the document decides. So every document is decided
alone, a rerun gives the same mixture, and the expected weights are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.common import broadcast_if_small, cut, uniform

# A mean above this is the sum of several independent draws with smaller means, so
# that exp(-mean) stays far from zero and the table of the distribution stays short.
MEAN_PER_DRAW = 4.0
# A draw with mean 4 exceeds this with a probability below 2^-53, the grain of the hash.
MOST_PER_DRAW = 34


def tempered_weights(docs: DataFrame, exponent: float = 0.5, source: str = "source", text: str = "text") -> DataFrame:
    """Target weights (source, weight) in proportion to each source's bytes to the power `exponent`.

    1 keeps the sources' own shares, 0 gives every source the same share.
    """
    return (
        docs.groupBy(F.col(source).alias("source"))
        .agg(F.sum(F.octet_length(F.coalesce(F.col(text), F.lit("")))).cast("double").alias("bytes"))
        .select("source", F.pow("bytes", F.lit(exponent)).alias("weight"))
    )


def _distribution(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable X."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_PER_DRAW)), start, add, lambda state: state["sums"])


def repetition_rates(docs: DataFrame, targets: DataFrame, epochs: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """One row per source: (source, rate, draws, sums), the mean number of copies and its distribution.

    The mixture has `epochs` times the bytes of `docs` on average. A source with no
    target, a target that is null or not positive, or no bytes has rate 0.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.octet_length(F.coalesce(F.col(text), F.lit("")))).cast("double").alias("bytes"))
    wanted = targets.where(F.col("weight") > 0).groupBy(F.col("source").alias("target")).agg(F.sum("weight").alias("weight"))
    both = sizes.join(wanted, F.col("source").eqNullSafe(F.col("target")), "left")
    total = both.agg(F.sum("bytes").alias("total_bytes"), F.sum(F.when(F.col("bytes") > 0, F.col("weight"))).alias("total_weight")).first()
    all_bytes, all_weight = float(total["total_bytes"] or 0.0), float(total["total_weight"] or 1.0)
    rate = F.when(
        (F.col("bytes") > 0) & F.col("weight").isNotNull(),
        F.col("weight") / F.lit(all_weight) * F.lit(epochs * all_bytes) / F.col("bytes"),
    ).otherwise(0.0)
    rates = both.select("source", rate.alias("rate")).withColumn("draws", F.greatest(F.ceil(F.col("rate") / MEAN_PER_DRAW), F.lit(1)).cast("int"))
    return rates.withColumn("sums", _distribution(F.col("rate") / F.col("draws")))


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    epochs: float = 1.0,
    seed: int = 17,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """The mixture: every document as often as drawn, shuffled globally.

    `targets` holds (source, weight); null is a source like any other. Returns the
    columns of `docs` plus `copy` (from 1) and `order_key`, the random number by which
    rows are dealt to partitions and sorted in them; columns of these names in `docs`
    are replaced. Rows equal in id and text get equal numbers of copies. Empty and
    null texts add no bytes, yet are repeated like the other documents of their source.
    """
    rates = repetition_rates(docs, targets, epochs, source, text).select(
        F.col("source").alias("_source"), F.col("draws").alias("_draws"), F.col("sums").alias("_sums")
    )
    # A source takes about 400 bytes here. Where there are too many to broadcast, texts are shuffled to meet them.
    rates = broadcast_if_small(cut(rates), max_rows=200_000)
    key = F.xxhash64(F.col(doc_id), F.col(text))

    def drawn(total: Column, draw: Column) -> Column:
        number = uniform(F.lit(seed), F.col("_key"), draw)
        return total + F.size(F.filter(F.col("_sums"), lambda reached: reached <= number))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), drawn)
    kept = [c for c in docs.columns if c not in ("copy", "order_key")]
    return (
        docs.select(*kept)
        .withColumn("_key", key)
        .join(rates, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where(F.col("_copies") > 0)
        .select(*kept, "_key", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
        .withColumn("order_key", F.xxhash64(F.lit(seed + 1), F.col("_key"), F.col("copy")))
        .drop("_key")
        .repartition("order_key")
        .sortWithinPartitions("order_key")
    )
