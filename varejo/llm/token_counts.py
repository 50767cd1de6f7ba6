"""Token counts of whole texts.

The tokenizer runs inside Arrow functions and only lengths leave them. A text is
split where no vocabulary piece can cross, before a space that follows another
character, so a long text never reaches the tokenizer whole and a chunk seen
before costs one dictionary lookup. Unseen chunks are encoded together in batches
balanced by bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm.chunk_memory import ChunkMemory
from varejo.llm.common import by_bytes

BATCH_BYTES = 4 << 20
BEFORE_SPACE = re.compile(r"(?<=[^ ])(?= )")

_counters: dict = {}


def safe_chunks(text: str) -> list[str | None]:
    """The text cut before each run of spaces; a chunk's own first space is taken
    off, since the tokenizer puts one before every text it gets. None is a
    single space at the end."""
    if not text:
        return []
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    first, *rest = BEFORE_SPACE.split(text)
    return [first, *(chunk[1:] if len(chunk) > 1 else None for chunk in rest)]


class ChunkCounter:
    """Sums the token counts of a text's chunks."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.memory = ChunkMemory(lambda chunks: list(map(len, encode(chunks))), {None: 1})

    def count(self, texts: list[str | None]) -> list[int]:
        chunked = [safe_chunks(text or "") for text in texts]
        known = self.memory.look_up(chunked)
        return [sum(map(known, chunks)) for chunks in chunked]


class WholeTextCounter:
    """Counts through a ``tokenizers`` file, which defines its own splitting."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def count(self, texts: list[str | None]) -> list[int]:
        found = self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
        return [len(x) for x in found]


def counter(path: str) -> ChunkCounter | WholeTextCounter:
    """The worker's counter for a vocabulary file, loaded once per process."""
    if path not in _counters:
        _counters[path] = _load(path)
    return _counters[path]


def _load(path: str) -> ChunkCounter | WholeTextCounter:
    if not path.endswith(".model"):
        return WholeTextCounter(path)
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    crossing = any("▁" in piece.lstrip("▁") for piece in pieces)
    plain = model.encode("a") == model.encode("a b")[:1] and len(model.encode("a  b")) > 1
    if crossing or not plain or model.encode("ﬁ") == model.encode("fi"):
        raise ValueError(f"{path}: this vocabulary joins or rewrites text across spaces")
    return ChunkCounter(lambda batch: model.encode(batch, num_threads=1))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) of every row.

    Counts are those of the file's own library (sentencepiece for .model,
    tokenizers otherwise) without begin, end or padding tokens. A null text is
    empty and has no tokens. ``tokenizer_path`` must be readable by executors.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(tokenizer_path)
        for whole in batches:
            for batch in by_bytes(whole, "text", BATCH_BYTES):
                texts = batch.column("text").to_pylist()
                n_bytes = [len(t.encode()) if t else 0 for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n_bytes, pa.int64()),
                     pa.array(counts.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
