"""Group documents whose word n-grams overlap, by an exact parity-sketch join.

A document is the set of its n-grams. Each n-gram's 64-bit hash is XORed into one
of K lanes, so two sketches differ in at most as many lanes as the sets differ in
members. Sets of a + b members that reach the wanted similarity differ in at most
D(a + b) members; with more than D lanes some lanes must therefore be equal. So
similar documents meet in an equi-join on single lanes, within bands of set sizes
that share a K. No similar pair is missed, and two different lanes are equal only
by a 64-bit accident.

Pairs that meet are screened by a second sketch of parity bits, as many as the set has
members or more. Its Hamming distance is also a lower bound of the difference, and it
tells most pairs apart that are not similar. The others are verified on the sets.

Texts are turned into n-grams once: sketches and join keys are written to the shared folder.

Groups never expand into all their pairs. Documents with equal sets count as one, and
lanes that hold the same documents count as one.
In each lane, all members are first compared with one pivot only; documents that
this links are then one component, and only pairs that are still in different
components and pass the screen are verified afterwards.
"""

from __future__ import annotations

import math
import os
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.llm.common import LOWER_ASCII, broadcast_if_small, cut
from reelgrid.operators.components import components
from reelgrid.sources.catalog import shared_dir

SCREEN_WORDS = 8  # fewest 64-bit words of a screening sketch
EMPTY = np.uint64(0x9E3779B97F4A7C15)  # stands for a lane without members
# About 40 MB in each Python worker.
_CACHED_WORDS = 300_000
_TEXTS_AT_ONCE = 500


class _WordHashes(dict):
    """64-bit hashes of words, each computed once per task."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _scrambled(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, n: int, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams; a shorter text is one n-gram, a text without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    single = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = len(words) - n + 1
    joined = _scrambled(single[:size])
    for i in range(1, n):
        joined = _scrambled(joined + single[i : size + i])
    return np.unique(joined)


class Bands:
    """Bands of set sizes, and the number of lanes of each, for a similarity of `percent` %."""

    def __init__(self, percent: int):
        if not 50 <= percent < 100:
            raise ValueError("percent must be from 50 to 99")
        self.percent = percent
        self._starts = [1]
        self._lanes: dict[int, tuple[int, int]] = {}

    def difference(self, sizes: int) -> int:
        """Most members in which two similar sets of `sizes` members together may differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def start(self, band: int) -> int:
        """The smallest size of a band."""
        growth = (100 / self.percent) ** 2.5
        while len(self._starts) <= band:
            self._starts.append(max(self._starts[-1] + 1, math.floor(self._starts[-1] * growth)))
        return self._starts[band]

    def band(self, size: int) -> int:
        while self._starts[-1] <= size:
            self.start(len(self._starts))
        return bisect_right(self._starts, size) - 1

    def lanes(self, band: int) -> tuple[int, int]:
        """(lanes, spare): similar sets have at least `spare` equal lanes.

        The spare lanes outnumber those that stay empty in nearly every set, so that a
        common empty lane need not count as an equal one.
        """
        if band not in self._lanes:
            smallest, most, spare = self.start(band) * self.percent / 100, self.difference(2 * (self.start(band + 1) - 1)), 1
            for _ in range(20 if most else 0):
                empty = (most + spare) * math.exp(-smallest / (most + spare))
                spare = 1 + math.ceil(empty + 2 * math.sqrt(empty))
            self._lanes[band] = most + spare, spare
        return self._lanes[band]

    def keys(self, members: np.ndarray) -> np.ndarray:
        """The join keys of a set: its lanes in its own band and in those of larger similar sets."""
        size = len(members)
        out = []
        for band in range(self.band(size), self.band(size * 100 // self.percent) + 1):
            lanes, spare = self.lanes(band)
            # Members are sorted, so equal ranges of the hash space cut them into lanes.
            edges = np.searchsorted(members, (np.arange(lanes, dtype=np.float64) * (2.0**64 / lanes)).astype(np.uint64))
            filled = np.diff(np.append(edges, size)) > 0
            sketch = np.full(lanes, EMPTY)
            sketch[filled] = np.bitwise_xor.reduceat(members, edges[filled])
            number = np.arange(lanes, dtype=np.uint64) + np.uint64(band << 32)
            keys = _scrambled(sketch + _scrambled(number))
            # With `spare` equal lanes, at most `empty` of them empty, the last ones can be left out: one of the
            # others is still equal. A set with more empty lanes might meet another in those alone and keeps them.
            empty = lanes - int(filled.sum())
            out.append(keys[: lanes - (spare - 1 - empty)][filled[: lanes - (spare - 1 - empty)]] if empty < spare else keys)
        return np.concatenate(out)


def screen(members: np.ndarray) -> np.ndarray:
    """Parity bits: each member flips the bit that its hash names. Twice as many bits hold the same sketch in two halves."""
    bits = 64 * SCREEN_WORDS
    while bits < len(members):
        bits *= 2
    flips = np.bincount((members >> np.uint64(7)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _list_column(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(row) for row in rows]))).astype(np.int32)
    values = np.concatenate([*rows, np.empty(0, dtype=np.int64)]).astype(np.int64, copy=False)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sets(n: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    hashes = _WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            if len(hashes) > _CACHED_WORDS:
                hashes.clear()
            some = batch.slice(start, _TEXTS_AT_ONCE)
            yield some, [shingles(text, n, hashes) for text in some.column("text").to_pylist()]


def sketches(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: (doc_id, size, set_1, set_2, bits, lanes), written to the shared folder.

    These are its set's size, 128-bit hash, screening sketch and join keys. Keys are cut to
    about a million times as many values as there are documents, which keeps them short and
    lets hardly any unequal lanes meet. Documents without an id have none, nor has a text that its task has seen already: equal texts
    have equal sets.
    """
    shift = np.uint64(max(0, 64 - 20 - max(1, docs.count()).bit_length()))
    kinds = {"size": pa.int64(), "set_1": pa.int64(), "set_2": pa.int64()}

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen, none = Bands(percent), set(), np.empty(0, dtype=np.int64)
        for batch, sets in _sets(n, batches):
            rows, bits, lanes = [], [], []
            for doc_id, members in zip(batch.column("doc_id").to_pylist(), sets, strict=True):
                whole = xxhash.xxh3_128_digest(members.tobytes())
                fresh = doc_id is not None and len(members) > 0 and whole not in seen
                if fresh:
                    seen.add(whole)
                rows.append((len(members), *np.frombuffer(whole, dtype=np.int64).tolist()))
                bits.append(screen(members))
                lanes.append((bands.keys(members) >> shift).view(np.int64) if fresh else none)
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, _list_column(bits), _list_column(lanes)], ["doc_id", *kinds, "bits", "lanes"])

    path = os.path.join(shared_dir(docs.sparkSession), f"sketches-{uuid.uuid4().hex}")
    docs.mapInArrow(sketch, "doc_id long, size long, set_1 long, set_2 long, bits array<long>, lanes array<long>").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def members_of(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, members): each document's set."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(n, batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _list_column([members.view(np.int64) for members in sets])], ["doc_id", "members"])

    return docs.mapInArrow(emit, "doc_id long, members array<long>")


def _apart(x: Column, y: Column) -> Column:
    """Hamming distance of two screening sketches; the longer one is folded to the length of the other."""
    words = F.least(F.size(x), F.size(y))
    fold = lambda bits: F.when(F.size(bits) > words, F.zip_with(F.slice(bits, 1, words), F.slice(bits, words + 1, words), lambda a, b: a.bitwiseXOR(b))).otherwise(bits)
    long = F.aggregate(F.zip_with(fold(x), fold(y), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    short = sum((F.bit_count(F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i)))) for i in range(SCREEN_WORDS)), F.lit(0))
    return F.when(F.greatest(F.size(x), F.size(y)) == SCREEN_WORDS, short).otherwise(long)


def _can_link(percent: int, a: str, b: str) -> Column:
    """Whether two sets' sizes and screening sketches allow the wanted similarity."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    near = 100 * F.least(f"{a}.size", f"{b}.size") >= percent * F.greatest(f"{a}.size", f"{b}.size")
    # Sets of similar sizes have sketches of equal length or twice that.
    return F.when(near, _apart(F.col(f"{a}.bits"), F.col(f"{b}.bits")) * (100 + percent) <= sizes * (100 - percent)).otherwise(F.lit(False))


def verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets reach the similarity."""
    pairs = cut(pairs)
    wanted = cut(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    sets = members_of(docs.join(broadcast_if_small(wanted), "doc_id", "left_semi"), n)
    left, right = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common))
        .select("a", "b")
    )


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: (doc_id, n_shingles, component_id).

    Two documents are linked when the Jaccard similarity of their sets of word
    n-grams is at least `percent` %. `component_id` is the smallest id reachable by
    links, the document's own included. Words are split at blanks, A-Z lower-cased.
    A text with fewer than `n` words is one n-gram; one without words is linked with
    nothing. Rows that repeat an id are one document, linked when any of them is. Rows
    without an id are linked with nothing and have no component.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = sketches(texts, n, percent)
    named = rows.where(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    same = ["size", "set_1", "set_2"]
    repeated = cut(named.groupBy(*same).agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times"))
    # One node per distinct set; `nodes` leads from ids to nodes. A repeated id can lead to several.
    nodes = named.select("doc_id", *same, "bits").join(broadcast_if_small(repeated), same, "left").withColumn("node", F.coalesce("node", "doc_id"))
    nodes = cut(nodes.select("doc_id", "node", "size", "bits").distinct())
    home = nodes.groupBy("doc_id").agg(F.min("node").alias("node"))
    versions = nodes.join(home.toDF("doc_id", "home"), "doc_id").where("node <> home").select(F.col("node").alias("a"), F.col("home").alias("b"))
    sets = nodes.where("doc_id = node").select("node", F.struct("size", "bits").alias("set"))

    known = texts.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    keys = named.select(F.explode("lanes").alias("lane"), "doc_id")
    shared = keys.groupBy("lane").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("lane")
    ids = cut(nodes.select("doc_id", "node"))
    met = cut(keys.join(shared, "lane").join(broadcast_if_small(ids), "doc_id").select("lane", "node").distinct())

    lanes = met.groupBy("lane").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last"), F.count(F.lit(1)).alias("nodes"),
        F.bit_xor(F.xxhash64("node")).alias("nodes_1"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("nodes_2"),
    )
    # Of the lanes that hold the same nodes one is enough.
    pivots = lanes.where("pivot < last").groupBy("pivot", "nodes", "nodes_1", "nodes_2").agg(F.min("lane").alias("lane")).select("lane", "pivot")
    others = cut(met.join(pivots, "lane").where("node <> pivot").select("lane", "pivot", "node"))
    with_pivot = others.select("pivot", "node").distinct()
    screened = (
        with_pivot.join(sets.toDF("pivot", "x"), "pivot").join(sets.toDF("node", "y"), "node")
        .where(_can_link(percent, "x", "y"))
        .select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    )
    links = cut(verified(screened, known, n, percent).union(versions))

    grouped = components(links)
    # A lane's pivot is done with. The others still meet each other where they are not yet in one component.
    at = others.join(grouped, "node", "left").select("lane", "node", F.coalesce("component", "node").alias("component"))
    apart = at.groupBy("lane").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("lane")
    rest = at.join(apart, "lane").join(sets, "node")
    x, y = rest.select("lane", "node", "component", "set").alias("l"), rest.select("lane", "node", "component", "set").alias("r")
    across = (
        x.join(y, (F.col("l.lane") == F.col("r.lane")) & (F.col("l.node") < F.col("r.node")) & (F.col("l.component") != F.col("r.component")) & _can_link(percent, "l.set", "r.set"))
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
        .join(screened, ["a", "b"], "left_anti")
    )
    more = verified(across, known, n, percent)
    final = components(links.union(more))
    return (
        rows.select("doc_id", "size").join(home, "doc_id", "left").join(final, "node", "left")
        .select(F.col("doc_id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component", "node", "doc_id").alias("component_id"))
    )


def keep_one_per_group(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id one stays. Rows without an id all stay.
    """
    found = cut(link_documents(docs, n, percent, doc_id, text).groupBy(doc_id).agg(F.min("component_id").alias("_component"), F.count(F.lit(1)).alias("_rows")))
    drop = cut(found.where(F.col("_component") < F.col(doc_id)).select(doc_id))
    repeated = cut(found.where((F.col("_component") == F.col(doc_id)) & (F.col("_rows") > 1)).select(doc_id))
    kept = docs.join(broadcast_if_small(drop), doc_id, "left_anti")
    once = kept.join(broadcast_if_small(repeated), doc_id, "left_anti")
    return once.unionByName(kept.join(broadcast_if_small(repeated), doc_id, "left_semi").dropDuplicates([doc_id])).select(*docs.columns)
