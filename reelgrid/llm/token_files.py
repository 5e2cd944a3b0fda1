"""Write token ids as compact binary blocks in document order, and read them back.

Ids are numbered again by frequency, so that common tokens have small numbers, and
written byte-aligned: a control stream holds two bits per number, its length in
bytes, and a data stream holds the bytes. Readers turn control bytes into lengths
with a table of 256 rows and decode a block with a few numpy operations.

A token file is a folder with two Parquet tables. `blocks` has a row per block: the
documents in it, in ascending order of their ids over the whole folder, and both
streams. `vocabulary` has the number of each token id. Spark writes both, so any
storage that Spark reaches will do, and a lost task is written again.
"""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelgrid.llm.common import text_pieces
from reelgrid.sources.catalog import shared_dir

BLOCK_TOKENS = 1 << 18  # a block ends with the piece that reaches this
PIECE_BYTES = 4_000_000  # text encoded at once
# Known words, about 50 MB in each Python worker, and letters or marks that are parts of words.
_CACHED_WORDS, _CACHED_PARTS = 1_000_000, 100_000
BLOCKS = "part int, block int, doc_ids array<long>, lengths array<int>, control binary, data binary"
# Length in bytes (1 to 4) of each of the four numbers that a control byte describes.
LENGTHS = 1 + (np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], dtype=np.uint8) & 3)

# The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others for 256 and on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
# Latin, Greek and Cyrillic letters, up to here, are normalised one by one; those of other scripts can join.
LAST_LETTER, UNKNOWN = "\u052f", "\0"


class WordTokenizer:
    """Encodes texts word by word, each distinct word once per process as long as it is in use.

    Known words are an Arrow array, which takes a tenth of a Python dictionary's memory and
    is searched for all words of a piece of text at once. When it is full, the half that
    was not used for longest goes.
    For tokenizers that drop white space and never join letters and punctuation marks
    in one token: there, a text's ids are its words' ids one after another.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.spellings = {code: self.spelling(chr(code)) for code in range(ord(LAST_LETTER) + 1) if chr(code).isalpha()}
        # Words are often met with several marks behind them.
        self.part_ids = lru_cache(_CACHED_PARTS)(self.word_ids)
        self.words = pa.array([], pa.string())
        self.ids, self.ends = np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
        self.used, self.pieces = np.empty(0, dtype=np.int64), 0

    def word_ids(self, word: str) -> list[int]:
        letters = word.rstrip(string.punctuation)
        spelled = letters.lower() if letters.isascii() else letters.translate(self.spellings)
        if not letters.isalpha() or max(letters) > LAST_LETTER or UNKNOWN in spelled:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if letters != word:
            return [*self.part_ids(letters), *self.part_ids(word[len(letters) :])]
        # Letters alone are one word to the model.
        return [token.id for token in self.tokenizer.model.tokenize(spelled)]

    def spelling(self, letter: str) -> str:
        """The characters that stand for a letter's bytes once it is normalised; UNKNOWN when it becomes more than a letter, as capitals with marks can."""
        normalizer = self.tokenizer.normalizer
        plain = normalizer.normalize_str(letter) if normalizer else letter
        return plain.encode().decode("latin-1").translate(BYTE_CHARACTERS) if plain.isalpha() else UNKNOWN

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Places of distinct words among the known ones, which those not met before join."""
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        ids = [self.word_ids(word) for word in new.to_pylist()]
        places = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)))
        self.used = np.concatenate((self.used, np.zeros(len(new), dtype=np.int64)))
        self.pieces += 1
        self.used[places] = self.pieces
        return places

    def forget(self) -> None:
        """Drop the words that were not used for longest, half of them or more."""
        kept = np.flatnonzero(self.used > np.median(self.used))
        self.ids, lengths = self.spans(kept)
        self.words, self.used = self.words.take(pa.array(kept)), self.used[kept]
        self.ends = np.concatenate(([0], np.cumsum(lengths)))

    def spans(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of the words at `places` one after another, number of ids of each)."""
        starts, lengths = self.ends[places], self.ends[places + 1] - self.ends[places]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())], lengths

    def encode(self, texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids of each text)."""
        if len(self.words) > _CACHED_WORDS:
            self.forget()
        split = pc.ascii_split_whitespace(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        words = pc.list_flatten(split).dictionary_encode()
        ids, lengths = self.spans(self.numbers(words.dictionary.cast(pa.string()))[words.indices.to_numpy()])
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return ids, np.diff(ends[np.cumsum(pc.list_value_length(split).to_numpy())], prepend=0)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from task to task."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) streams of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, dtype="<u4")
    lengths = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    codes[: len(numbers)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) < lengths[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers of both streams."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    padded = np.frombuffer(data + b"\0\0\0", dtype=np.uint8)
    numbers = np.zeros(count, dtype=np.uint32)
    for byte in range(int(lengths.max(initial=0))):
        numbers |= np.where(lengths > byte, padded[ends - lengths + byte], 0).astype(np.uint32) << np.uint32(8 * byte)
    return numbers


def _tokenize(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part, block = word_tokenizer(path), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        kind = np.uint16 if max(tokenizer.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32

        def row() -> pa.RecordBatch:
            all_ids = np.concatenate(held)
            times = np.bincount(all_ids)
            seen = np.flatnonzero(times)
            values = [[part], [block], [doc_ids], [np.concatenate(lengths)], [all_ids.tobytes()], [seen], [times[seen]]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            names = ["part", "block", "doc_ids", "lengths", "ids", "tokens", "times"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            done = 0
            for texts in text_pieces(batch.column("text"), PIECE_BYTES):
                ids, counts = tokenizer.encode(pc.fill_null(texts, ""))
                held.append(np.insert(ids.astype(kind), np.cumsum(counts), end_id))
                lengths.append(counts + 1)
                doc_ids += batch.column("doc_id").slice(done, len(texts)).to_pylist()
                done += len(texts)
                if sum(map(len, held)) >= BLOCK_TOKENS:
                    yield row()
                    doc_ids, held, lengths, block = [], [], [], block + 1
        if held:
            yield row()

    return encode


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text of `docs` and write a token file to the new folder `folder`.

    `tokenizer` is the path of a tokenizer file that every executor can read. Each
    document ends with `end_id`; null is an empty text. Documents lie in ascending
    order of their ids, those without an id first, rows that repeat an id by text.
    """
    spark = docs.sparkSession
    encoded = os.path.join(shared_dir(spark), f"token-ids-{uuid.uuid4().hex}")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # Spark samples these keys to find the ranges; the start of a text is enough to part rows that repeat an id.
    ordered = texts.repartitionByRange("doc_id", F.substring("text", 1, 32)).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_tokenize(tokenizer, end_id), "part int, block int, doc_ids array<long>, lengths array<int>, ids binary, tokens array<int>, times array<int>").write.parquet(encoded)
    blocks = spark.read.parquet(encoded)
    # As many rows as the vocabulary has ids, whatever the size of the corpus.
    counts = blocks.select(F.inline(F.arrays_zip("tokens", "times"))).groupBy(F.col("tokens").alias("token")).agg(F.sum("times").alias("times")).collect()
    by_rank = [row["token"] for row in sorted(counts, key=lambda row: (-row["times"], row["token"]))]
    spark.createDataFrame(list(enumerate(by_rank)), "number int, token int").coalesce(1).write.parquet(os.path.join(folder, "vocabulary"))
    numbers = np.zeros(max(by_rank, default=0) + 1, dtype=np.uint32)
    numbers[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(numbers)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [pc.sum(lengths.values).as_py() for lengths in batch.column("lengths")]
            # Ids of small vocabularies have two bytes each.
            kinds = [np.dtype(f"<u{len(ids.as_buffer()) // total}") for ids, total in zip(batch.column("ids"), totals, strict=True)]
            packed = [pack(shared.value[np.frombuffer(ids.as_buffer(), dtype=kind)]) for ids, kind in zip(batch.column("ids"), kinds, strict=True)]
            streams = [pa.array([pair[i] for pair in packed], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("part", "block", "doc_ids", "lengths")], *streams], ["part", "block", "doc_ids", "lengths", "control", "data"])

    blocks.drop("tokens", "times").mapInArrow(compress, BLOCKS).write.parquet(os.path.join(folder, "blocks"))
    path = spark._jvm.org.apache.hadoop.fs.Path(encoded)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document of a token file.

    `start` is the number of ids before the document in the whole file; `ids` holds its
    ids as little-endian unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.schema(BLOCKS).parquet(os.path.join(folder, "blocks"))
    vocabulary = spark.read.parquet(os.path.join(folder, "vocabulary")).orderBy("number").collect()
    shared = spark.sparkContext.broadcast(np.array([row["token"] for row in vocabulary], dtype="<u4"))
    # Starts add up within a part's blocks, and over the parts, of which there are as many as tasks that wrote.
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("in_part", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(parts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                lengths = np.array(block["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                raw = shared.value[unpack(block["control"], block["data"], int(ends[-1]))]
                # One buffer with all documents' ids; a document is the bytes between two bounds.
                bounds = pa.array(4 * np.concatenate(([0], ends)), pa.int64())
                ids = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, bounds.buffers()[1], pa.py_buffer(raw)]).cast(pa.binary())
                columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + ends - lengths), pa.array(lengths), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
