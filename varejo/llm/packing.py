"""Packing documents into training sequences with a steady mixture of sources.

Each source is a queue of token ids. The packed stream is laid out in mixture
windows; each window adds a quantum, the source's target share, to every queue's
deficit and takes as many whole tokens as the deficit holds. What is left carries
into the next window. The deficit after any number of windows has a closed form,
so each document's place in the stream follows from the queue totals alone: tasks
lay out their documents independently and still continue one another's deficits.
The stream is cut every ``sequence_tokens`` tokens, so only its end is padded.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.llm.chunk_memory import ChunkMemory
from varejo.llm.common import by_bytes, stored

SEQUENCE_TOKENS = 1024
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
BATCH_BYTES = 6 << 20
JOINED_CHUNKS = 1000
#: The tokenizer's own split never joins text across a lone space before a word.
BEFORE_WORD = re.compile(r"(?<=\S) (?=\S)")

_encoders: dict = {}


class Encoder:
    """Token ids of whole texts as bytes, two per id where the vocabulary allows."""

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.end = array(self.kind, [end_id]).tobytes()
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str("One two, three's\n four") if self.tokenizer.pre_tokenizer else []
        if [piece for piece, _ in split][:2] != ["One", "Ġtwo"]:
            raise ValueError(f"{path}: this tokenizer does not split texts before a space")
        self.begins_with_space = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.begins_with_space[[code for token, code in self.tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True
        self.memory = ChunkMemory(self._encode)
        self.wide_memory = ChunkMemory(self._encode_wide, limit=0)

    def _encode(self, chunks: list[str | bytes]) -> list[bytes | None]:
        """The ids of chunks, each with the space before it; a text's first chunk, which
        has none, comes as bytes. None where white space at a chunk's ends belongs
        together with the space beside it.

        Most chunks are encoded as one text, which is faster than each alone: only their
        first tokens begin with a space.
        """
        plain = [x for x in chunks if isinstance(x, str) and x and not x[0].isspace() and not x[-1].isspace()]
        known: dict[str | bytes, bytes | None] = {}
        parts = [plain[at:at + JOINED_CHUNKS] for at in range(0, len(plain), JOINED_CHUNKS)]
        joined = self.tokenizer.encode_batch_fast([" " + " ".join(part) for part in parts], add_special_tokens=False)
        for part, found in zip(parts, joined, strict=True):
            ids = np.array(found.ids, f"u{len(self.end)}")
            starts = np.flatnonzero(self.begins_with_space[ids]) * len(self.end)
            if len(starts) == len(part) and not starts[0]:  # else a special token took a space
                raw, starts = ids.tobytes(), starts.tolist()
                known.update(zip(part, map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)])), strict=True))
        apart = [x for x in chunks if x not in known]
        for x, ids in zip(apart, self._encode_wide(apart), strict=True):
            known[x] = None if x != b"" and (not x or x[:1].isspace() or x[-1:].isspace()) else ids
        return list(map(known.__getitem__, chunks))

    def _encode_wide(self, chunks: list[str | bytes]) -> list[bytes]:
        texts = [" " + x if isinstance(x, str) else x.decode() for x in chunks]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.kind, x.ids).tobytes() for x in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids with the end id after them."""
        chunked = [self._chunks(text.split(" ")) if text else [] for text in texts]
        known = self.memory.look_up(chunked)
        found: list[bytes | None] = []
        for chunks in chunked:
            try:
                found.append(b"".join(map(known, chunks)) + self.end)
            except TypeError:  # a None: wide spaces
                found.append(None)
        wide = [k for k, ids in enumerate(found) if ids is None]
        if wide:
            apart = [self._chunks(BEFORE_WORD.split(texts[k])) for k in wide]
            known = self.wide_memory.look_up(apart)
            for k, chunks in zip(wide, apart, strict=True):
                found[k] = b"".join(map(known, chunks)) + self.end
        return found

    @staticmethod
    def _chunks(parts: list) -> list[str | bytes]:
        parts[0] = parts[0].encode()
        return parts


def encoder(path: str, end_id: int) -> Encoder:
    if (path, end_id) not in _encoders:
        _encoders[path, end_id] = Encoder(path, end_id)
    return _encoders[path, end_id]


def encoded_queues(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str,
                   source_col: str) -> DataFrame:
    """Every document's ids and its place in the part of its source's queue that
    one task fills: doc_id, source, task, before, n_tokens, id_bytes, ids."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, totals, task = encoder(tokenizer_path, end_id), {}, TaskContext.get().partitionId()
        width = len(codes.end)
        for whole in batches:
            for batch in by_bytes(whole, "text", BATCH_BYTES):
                ids = codes.encode(batch.column("text").to_pylist())
                before, sizes = [], [len(x) // width for x in ids]
                for source, size in zip(batch.column("source").to_pylist(), sizes, strict=True):
                    before.append(totals.get(source, 0))
                    totals[source] = before[-1] + size
                n = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("source"), pa.array([task] * n, pa.int32()),
                     pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array([width] * n, pa.int32()),
                     pa.array(ids, pa.binary())],
                    ["doc_id", "source", "task", "before", "n_tokens", "id_bytes", "ids"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {id_type}, source string, task int, before long, n_tokens long, "
                                   "id_bytes int, ids binary")


class Mixture:
    """Where each queue's tokens go in the packed stream.

    ``totals`` are the queues' tokens. ``weights`` are the target proportions; by
    default every queue gets its share of all tokens, so all last to the end. With
    other weights a queue may run out; the others then share what follows, in
    their own proportions. Such a stretch between two ends is a phase.
    """

    def __init__(self, totals: Mapping[str, int], weights: Mapping[str, float] | None = None,
                 window_tokens: int = WINDOW_TOKENS):
        self.window_tokens = window_tokens
        self.sources = sorted(source for source, total in totals.items() if total)
        left = {source: totals[source] for source in self.sources}
        share = {s: Fraction((weights or totals).get(s, 0)).limit_denominator(10**12) for s in self.sources}
        self.phases: list[tuple[int, int, list[int], list[int]]] = []  # start, tokens, by queue: tokens, before
        start, taken = 0, dict.fromkeys(self.sources, 0)
        while any(left.values()):
            active = [s for s in self.sources if left[s] and share[s]] or [s for s in self.sources if left[s]]
            rates = {s: share[s] or Fraction(1) for s in active}
            until = min(left[s] / rates[s] for s in active)
            take = [min(left[s], int(rates[s] * until)) if s in rates else 0 for s in self.sources]
            total = sum(take)
            self.phases.append((start, total, take, [taken[s] for s in self.sources]))
            for s, n in zip(self.sources, take, strict=True):
                left[s] -= n
                taken[s] += n
            start += total

    def _taken(self, phase: int, windows: int) -> list[int]:
        """Each queue's tokens in the phase's first windows: the whole part of its
        quanta so far. The fraction left over is its deficit."""
        _, total, take, _ = self.phases[phase]
        share = min(windows * self.window_tokens, total)
        return [tokens * share // total for tokens in take]

    def pieces(self, source: str, begin: int, end: int) -> Iterator[tuple[int, int]]:
        """(position in the stream, length) of the queue's tokens begin to end, in order."""
        k = self.sources.index(source)
        phase = bisect_right([p[3][k] for p in self.phases], begin) - 1
        while begin < end:
            start, total, take, before = self.phases[phase]
            if begin >= before[k] + take[k]:
                phase += 1
                continue
            at = begin - before[k]
            # The last window whose tokens of this queue begin at or before this one.
            window = ((at + 1) * total - 1) // (take[k] * self.window_tokens)
            begins, ends = self._taken(phase, window), self._taken(phase, window + 1)
            place = start + sum(begins) + sum(ends[:k]) - sum(begins[:k])
            n = min(end - begin, ends[k] - at)
            yield place + at - begins[k], n
            begin += n


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 0, mixture: Mapping[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, window_tokens: int = WINDOW_TOKENS, with_ids: bool = False,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The pieces of all documents in the packed sequences.

    Returns doc_id, source, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id
    and offset, and ``ids`` when asked for. A document is its token ids and the end
    id; a null or empty text has the end id alone. Documents without a source form a
    queue of their own. The number of sources, not of documents, bounds what the
    layout keeps in memory.
    """
    queues = stored(encoded_queues(docs, tokenizer_path, end_id, id_col, text_col, source_col), "token-queues")
    parts = stored(queues.groupBy("task", "source").agg(F.sum("n_tokens").alias("part_tokens"))
                   .withColumn("queue_start", F.sum("part_tokens").over(Window.partitionBy("source").orderBy("task"))
                               - F.col("part_tokens")), "queue-parts")
    totals = {r[0]: r[1] for r in parts.groupBy("source").agg(F.sum("part_tokens")).collect()}
    layout = Mixture(totals, mixture, window_tokens)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            out: list[list] = [[] for _ in range(9)]
            for doc, source, begin, size, width, ids in zip(
                    *(rows[c] for c in ("row", "source", "begin", "n_tokens", "id_bytes", "ids")), strict=True):
                codes = memoryview(np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes())
                start = 0
                for place, length in layout.pieces(source, begin, begin + size):
                    while length:
                        sequence, offset = divmod(place, sequence_tokens)
                        n = min(length, sequence_tokens - offset)
                        piece = codes[4 * start:4 * (start + n)]
                        values = (doc, source, start, n, zlib.crc32(piece), size, sequence, offset,
                                  bytes(piece) if with_ids else None)
                        for column, value in zip(out, values, strict=True):
                            column.append(value)
                        start, place, length = start + n, place + n, length - n
            doc_ids = batch.column("doc_id").take(pa.array(out[0], pa.int64()))
            arrays = [doc_ids, pa.array(out[1], pa.string()), *(pa.array(c, pa.int64()) for c in out[2:8]),
                      pa.array(out[8], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    id_type = queues.schema["doc_id"].dataType.simpleString()
    placed = queues.join(parts, ["task", "source"]).select(
        "doc_id", "source", (F.col("queue_start") + F.col("before")).alias("begin"), "n_tokens", "id_bytes", "ids")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return lay_out(b.append_column("row", pa.array(range(len(b)), pa.int64())) for b in batches)

    pieces = placed.mapInArrow(numbered, f"doc_id {id_type}, source string, start long, length long, ids_crc32 long, "
                                         "doc_tokens long, sequence_id long, offset long, ids binary")
    return pieces if with_ids else pieces.drop("ids")
