"""Removal of benchmark passages from training texts.

Each shard of documents gets an FM-index over its words. All windows of the benchmark
items are searched in it backwards, their occurrences located, and overlapping ones
merged into the spans to remove. Words that no item uses cannot be part of a match,
so the index holds only stretches of benchmark words long enough for a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm import word_hashes
from varejo.llm.common import by_bytes, string_buffers
from varejo.llm.fm_index import FMIndex

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
#: Every task holds the benchmark's words as numbers, so its size is checked first.
MAX_BENCHMARK_BYTES = 256 << 20
SEARCHED_TOGETHER = 100_000
#: Words are digits, letters and everything outside ASCII.
IS_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


@dataclass
class Phrases:
    """The benchmark items' words as numbers into a vocabulary of word hashes."""

    vocabulary: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    items: list[str | None]
    window_words: int

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window_words: int) -> Phrases:
        hashes, bounds = word_hashes.words(*string_buffers(pa.array([text for _, text in items], pa.string())), IS_WORD)
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        return cls(vocabulary, numbers.astype(np.int32) + 1, bounds, [item for item, _ in items], window_words)

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(patterns, index of each one's item), patterns of one length at a time."""
        sizes = np.minimum(np.diff(self.bounds), self.window_words)
        for size in np.unique(sizes[sizes > 0]):
            of = np.flatnonzero(sizes == size)
            counts = self.bounds[of + 1] - self.bounds[of] - size + 1
            owner = np.repeat(of, counts)
            starts = np.arange(counts.sum()) + np.repeat(self.bounds[of] - (np.cumsum(counts) - counts), counts)
            views = np.lib.stride_tricks.sliding_window_view(self.words, size)
            for at in range(0, len(starts), SEARCHED_TOGETHER):
                some = slice(at, at + SEARCHED_TOGETHER)
                yield views[starts[some]].astype(np.int64), owner[some]

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, 0 for words that no item uses."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """(start words, window size, item) of every window that occurs in the shard."""
        symbols = self.symbols(hashes)
        sizes = np.diff(self.bounds)
        shortest = min(self.window_words, int(sizes[sizes > 0].min(initial=self.window_words)))
        # Stretches of known words, ending where their document does.
        breaks = np.zeros(len(symbols) + 1, bool)
        breaks[bounds] = True
        known = symbols > 0
        starts = np.flatnonzero(known & (breaks[:-1] | ~np.append(False, known[:-1])))
        stops = np.flatnonzero(known & (breaks[1:] | ~np.append(known[1:], False))) + 1
        long = stops - starts >= shortest
        starts, sizes = starts[long], (stops - starts)[long] + 1  # one more for a break between
        if not len(starts):
            return
        place = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        text = np.append(symbols, 0)[place]
        text[np.cumsum(sizes) - 1] = len(self.vocabulary) + 1
        index = FMIndex(text)
        for patterns, owners in self.windows():
            low, high = index.search(patterns)
            for k in np.flatnonzero(high > low):
                yield place[index.locate(np.arange(low[k], high[k]))], patterns.shape[1], int(owners[k])


def search_shard(texts: pa.Array, phrases: Phrases, with_text: bool) -> dict[str, list]:
    """What one shard's index says about each of its documents."""
    raw, byte_bounds = string_buffers(texts)
    hashes, bounds, starts, ends = word_hashes.placed_words(raw, byte_bounds, IS_WORD)
    cover = np.zeros(len(hashes) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for at, size, item in phrases.find(hashes, bounds):
        np.add.at(cover, at, 1)
        np.add.at(cover, at + size, -1)
        if phrases.items[item] is not None:
            for doc in np.unique(np.searchsorted(bounds, at, side="right") - 1):
                items[doc].add(phrases.items[item])
    hit = np.cumsum(cover)[:-1] > 0
    hits_before = np.append(0, np.cumsum(hit))
    found = {"n_words": np.diff(bounds), "n_hit": np.diff(hits_before[bounds]), "items": [sorted(x) for x in items]}
    if with_text:
        cleaned = texts.to_pylist()
        for doc in np.flatnonzero(found["n_hit"]):
            begin, end = int(byte_bounds[doc]), int(byte_bounds[doc + 1])
            words = np.arange(bounds[doc], bounds[doc + 1])[hit[bounds[doc]:bounds[doc + 1]]]
            breaks = np.flatnonzero(np.diff(words) > 1)
            kept, at = [], begin
            for first, last in zip(words[np.append(0, breaks + 1)], words[np.append(breaks, len(words) - 1)], strict=True):
                kept.append(raw[at:starts[first]].tobytes())
                at = int(ends[last])
            cleaned[doc] = b"".join([*kept, raw[at:end].tobytes()]).decode()
        found["clean_text"] = cleaned
    return found


def shared_phrases(benchmark: DataFrame, window_words: int, item_col: str, item_text_col: str) -> Broadcast[Phrases]:
    """The benchmark's words for all tasks, once its size is known to allow it."""
    size = benchmark.agg(F.sum(F.octet_length(F.col(item_text_col).cast("string")))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; search it in parts of at most {MAX_BENCHMARK_BYTES}")
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string")).collect()
    return benchmark.sparkSession.sparkContext.broadcast(Phrases.of([tuple(row) for row in items], window_words))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                            id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", with_text: bool = False) -> DataFrame:
    """doc_id, n_words, n_hit and items (sorted ids) of every row of ``docs``, and with
    ``with_text`` also clean_text, the text without the passages found.

    A window is ``window_words`` neighbouring words of an item, or all of a shorter
    item's. A word inside any occurrence is hit. Words are compared in lower case
    (A-Z) whatever stands between them. A null text has no words and stays null; items
    without words are never found, and an item without an id is found but not listed.
    """
    shared = shared_phrases(benchmark, window_words, item_col, item_text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kinds = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "clean_text": pa.string()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for shard in by_bytes(whole, "text", SHARD_BYTES):
                found = search_shard(shard.column("text"), shared.value, with_text)
                yield pa.RecordBatch.from_arrays(
                    [shard.column("doc_id"), *(pa.array(v, kinds[k]) for k, v in found.items())], ["doc_id", *found])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {id_type}, n_words long, n_hit long, items array<string>"
                                   + (", clean_text string" if with_text else ""))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                              text_col: str = "text", item_col: str = "item_id",
                              item_text_col: str = "text") -> DataFrame:
    """``docs`` with the passages found taken out of their texts; a document that
    consists of such passages alone goes. All others stay as they are."""
    shared = shared_phrases(benchmark, window_words, item_col, item_text_col)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for shard in by_bytes(whole, text_col, SHARD_BYTES):
                found = search_shard(shard.column(text_col), shared.value, with_text=True)
                at = shard.schema.get_field_index(text_col)
                cleaned = shard.set_column(at, shard.schema.field(at), pa.array(found["clean_text"], shard.schema.field(at).type))
                yield cleaned.filter(pa.array((found["n_hit"] == 0) | (found["n_hit"] < found["n_words"])))

    return docs.mapInArrow(remove, docs.schema)
