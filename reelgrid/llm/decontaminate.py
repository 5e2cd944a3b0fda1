"""Find and remove benchmark passages with a suffix automaton of the benchmark items.

The automaton is built once over the words of all items and holds every run of
words that occurs in any of them. A document streams through it word by word,
which keeps the length of the longest run of item words ending at each word. A
run as long as a window means that every one of its words is part of a benchmark
passage. So the cost per document follows its length, however many items there are.

The automaton is the only thing sent to the executors. A benchmark of more than
`part_bytes` becomes several automata, and a worker holds one of them at a time: the
texts pass through each, and what the automata find in a text is united before
anything is decided about it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of letters, digits and bytes outside ASCII; A-Z are lower-cased. The table keeps
# every byte's place, so word positions in it are positions in the text.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
# An automaton takes about 150 bytes of memory per byte of benchmark text.
PART_BYTES = 2_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of several items' word sequences, with the items of each window."""

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set] = [set()]
        whole: list[tuple[int, object, int]] = []
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary) + 1))
                self.items[last].add(item)
            if 0 < len(words) < window:
                whole.append((last, item, len(words)))
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True)
        # An item that holds a run also holds the run's suffixes. Runs shorter than a window need no items.
        for state in order:
            parent = self.link[state]
            if self.length[parent] >= window:
                self.items[parent] |= self.items[state]
        # Items shorter than a window count as a whole: their last state, seen from every run that ends in them.
        self.short: list[tuple[tuple[int, object], ...]] = [()] * len(self.length)
        for state, item, size in whole:
            self.short[state] += ((size, item),)
        for state in reversed(order):
            self.short[state] += self.short[self.link[state]]
        self.shortest = min([window, *(size for _, _, size in whole)])

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the current item's words up to and with `word`."""
        known = self.steps[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = -1 if known is not None else self._state(self.length[last] + 1, {}, 0)
        state = last
        while new >= 0 and state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        target = self.steps[state][word]
        if self.length[target] != self.length[state] + 1:
            split = self._state(self.length[state] + 1, dict(self.steps[target]), self.link[target])
            self.items[split] |= self.items[target]
            self.link[target] = split
            while state >= 0 and self.steps[state].get(word) == target:
                self.steps[state][word] = split
                state = self.link[state]
            target = split
        if new < 0:
            return target
        self.link[new] = target
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of hit words as (start, end), ascending and apart, and the items whose windows occur."""
        ids = list(map(self.vocabulary.get, words, repeat(0)))
        spans: list[tuple[int, int]] = []
        found: set = set()
        # Only stretches of item words that are long enough for a window are streamed.
        gaps = np.concatenate(([-1], np.flatnonzero(np.array(ids, dtype=np.int64) == 0), [len(ids)]))
        for gap in np.flatnonzero(np.diff(gaps) > self.shortest):
            self._stream(ids, int(gaps[gap]) + 1, int(gaps[gap + 1]), spans, found)
        return joined(spans), found

    def _stream(self, ids: list[int], start: int, end: int, spans: list[tuple[int, int]], found: set) -> None:
        steps, link, length, window = self.steps, self.link, self.length, self.window
        state = size = 0
        for at in range(start, end):
            word = ids[at]
            while state and word not in steps[state]:
                state = link[state]
                size = length[state]
            state = steps[state][word]
            size += 1
            if size >= window:
                spans.append((at + 1 - size, at + 1))
                holder = state
                while length[link[holder]] >= window:
                    holder = link[holder]
                found |= self.items[holder]
            for short, item in self.short[state]:
                if short <= size:
                    spans.append((at + 1 - short, at + 1))
                    found.add(item)


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in ascending order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and the characters between them."""
    raw = text.encode("utf-8", "surrogatepass")
    marked = np.frombuffer(b" " + raw.translate(WORD_BYTES) + b" ", dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(marked.astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    out, at = [], 0
    for first, last in spans:
        out.append(raw[at : starts[first]])
        at = int(ends[last - 1])
    return b"".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")


def pieces(words: list[bytes], window: int, part_bytes: int) -> Iterator[list[bytes]]:
    """An item's words in runs of about `part_bytes` at most. Runs share words, so that each window is whole in one of them."""
    start = size = 0
    for at, word in enumerate(words):
        size += len(word) + 1
        if size > part_bytes and at - start >= window:
            yield words[start:at]
            start = at - window + 1
            size = sum(len(own) + 1 for own in words[start : at + 1])
    yield words[start:]


def item_parts(items: Iterable[tuple[object, str]], window: int, part_bytes: int, short_items: bool = True) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items with their words, in parts of about `part_bytes` at most; one empty part when there are no items.

    Without `short_items`, those of fewer words than a window are left out.
    """
    part: list[tuple[object, list[bytes]]] = []
    size = 0
    for item, text in items:
        for words in pieces(words_of(text), window, part_bytes):
            if not short_items and len(words) < window:
                continue
            own = sum(map(len, words)) + len(words)
            if part and size + own > part_bytes:
                yield part
                part, size = [], 0
            part.append((item, words))
            size += own
    yield part


def share_automata(benchmark: DataFrame, window: int, part_bytes: int, short_items: bool = True, item_id: str = "item_id", text: str = "text") -> list[Broadcast]:
    """The automata of a benchmark's items, built and sent one by one. Null texts have no words; an item without an id is found but not named."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Many items come partition by partition, so that the driver never holds them all.
    rows = items.distinct().collect() if size <= part_bytes else items.distinct().toLocalIterator()
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(ItemAutomaton(part, window)) for part in item_parts(rows, window, part_bytes, short_items)]


def _matches(automaton: ItemAutomaton, words: list[bytes], starts: Iterable[int] | None, ends: Iterable[int] | None) -> tuple[list[tuple[int, int]], set]:
    """What the automaton finds, its spans united with the earlier ones from `starts` to `ends`."""
    spans, items = automaton.matches(words)
    return (spans if starts is None else joined([*spans, *zip(map(int, starts), map(int, ends), strict=True)])), items


def passages(shared: Broadcast) -> Callable[..., Column]:
    """A function of a text column and of earlier spans' starts and ends: struct (n_words, spans of hit words, items as sorted strings)."""

    @F.pandas_udf("n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    def found(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *earlier in zip(texts, starts, ends, strict=True):
            words = words_of(text)
            spans, items = _matches(shared.value, words, *earlier)
            rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(str(item) for item in items if item is not None)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return found


def _with_earlier(docs: DataFrame, automata: list[Broadcast], text: str) -> DataFrame:
    """`docs` with what `automata` find in each text as `_starts`, `_ends` and `_items`, null where they find nothing.

    Each automaton reads the texts in tasks of its own. Findings are brought back to the
    rows by the texts' digests, so rows that repeat a text or an id get theirs too.
    """
    nothing = {"_starts": "array<int>", "_ends": "array<int>", "_items": "array<string>"}
    if not automata:
        return docs.withColumns({name: F.lit(None).cast(kind) for name, kind in nothing.items()})
    digest, none = F.sha2(F.col(text).cast("binary"), 256), F.lit(None).cast("array<int>")
    each = [docs.select(digest.alias("_digest"), passages(shared)(F.col(text), none, none).alias("_found")) for shared in automata]
    hits = reduce(DataFrame.union, each).where(F.size("_found.spans") > 0)
    # Copies of a text have equal findings, which are combined before the shuffle.
    united = hits.groupBy("_digest").agg(F.flatten(F.collect_set("_found.spans")).alias("_spans"), F.array_distinct(F.flatten(F.collect_set("_found.items"))).alias("_items"))
    united = united.select("_digest", F.col("_spans.start").alias("_starts"), F.col("_spans.end").alias("_ends"), "_items")
    return docs.withColumn("_digest", digest).join(united, "_digest", "left").drop("_digest")


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Per row of `docs`: (doc_id, n_words, spans, items).

    A window is `window` consecutive words of an item, or a shorter item as a whole.
    `spans` are the document's words inside occurrences of windows, as word positions
    (start, end) from 0 with `end` left out; `items` are the ids of the items whose
    windows occur, sorted as strings. Null and empty texts have no words.
    """
    *others, last = share_automata(benchmark, window, part_bytes)
    rows = _with_earlier(docs.select(F.col(doc_id), F.col(text).alias("_text")), others, "_text")
    found = rows.select(doc_id, passages(last)("_text", "_starts", "_ends").alias("_found"), "_items")
    items = F.when(F.col("_items").isNull(), F.col("_found.items")).otherwise(F.array_sort(F.array_union("_found.items", "_items")))
    return found.select(doc_id, "_found.n_words", "_found.spans", items.alias("items"))


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    text: str = "text",
    n_chars: str = "n_chars",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """`docs` without benchmark passages; same columns.

    Every run of `window` or more words that an item has too is cut out of the text. Items
    of fewer words are too common to be cut out.
    A document is dropped when such runs cover more than `max_coverage` of its words.
    Column `n_chars`, if there, follows a changed text. Other rows stay as they are.
    """
    *others, last = share_automata(benchmark, window, part_bytes, short_items=False)

    @F.pandas_udf("coverage double, text string")
    def clean(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for value, *earlier in zip(texts, starts, ends, strict=True):
            words = words_of(value)
            spans, _ = _matches(last.value, words, *earlier)
            share = sum(end - start for start, end in spans) / max(1, len(words))
            rows.append((share, without_words(value, spans) if 0 < share <= max_coverage else None))
        return pd.DataFrame(rows, columns=["coverage", "text"])

    cleaned = _with_earlier(docs, others, text).withColumn("_clean", clean(F.col(text), "_starts", "_ends")).where(F.col("_clean.coverage") <= max_coverage)
    changed = F.col("_clean.coverage") > 0
    columns = {text: F.when(changed, F.col("_clean.text")).otherwise(F.col(text))}
    if n_chars in docs.columns:
        columns[n_chars] = F.when(changed, F.char_length("_clean.text").cast(docs.schema[n_chars].dataType)).otherwise(F.col(n_chars))
    return cleaned.withColumns(columns).select(*docs.columns)
