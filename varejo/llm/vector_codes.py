"""Short codes for vectors, by product quantisation in whole numbers.

A vector's components become integers and are cut into equal parts. Each part position
has a codebook, and a vector's code names the nearest entry of every codebook.

Distances are taken between Walsh-Hadamard transforms. The transform of integers needs
only additions, and it multiplies every squared distance by the same power of two, so
comparisons stay exact. It gathers most of a smooth vector in its first coefficients,
those of the lowest sequency (fewest sign changes): added up in that order, the sum for
a far entry soon exceeds the distance to a near one, and the entry is dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm.common import stored
from varejo.operators.joins import bounded_broadcast

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Rows whose distances to all entries are in memory together.
BLOCK_ROWS = 2048


def sequency_order(size: int) -> np.ndarray:
    """The coefficients of a transform of ``size`` values, fewest sign changes first."""
    signs = transformed(np.eye(size, dtype=np.int64), np.arange(size))
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")


def transformed(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, padded with zeros to ``len(order)``."""
    size = len(order)
    out = np.zeros((len(values), size), np.int64)
    out[:, :values.shape[1]] = values
    half = 1
    while half < size:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
        half *= 2
    return out[:, order]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of equally near ones, and its squared distance."""
    order = sequency_order(1 << (parts.shape[1] - 1).bit_length())
    rows, books = transformed(parts, order), transformed(entries, order)
    sums = (rows[:, :1] - books[:, 0]) ** 2
    # The entry that looks best so far sets the distance which the others must not exceed.
    limit = ((rows - books[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for k in range(1, len(order)):
        sums = sums + (rows[row, k] - books[entry, k]) ** 2
        left = np.flatnonzero(sums <= limit[row])
        row, entry, sums = row[left], entry[left], sums[left]
    # What is left lies in the order of rows and entries, and every row has its limit's entry.
    least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(parts))))
    best = np.flatnonzero(sums == least[row])
    first = best[np.searchsorted(row[best], np.arange(len(parts)))]
    return entry[first], least // len(order)


@dataclass
class Codebooks:
    """``entries[part, entry]`` are the integer components of a codebook entry."""

    entries: np.ndarray

    @property
    def size(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def split(self, values: pa.Array) -> np.ndarray:
        """Stored integer vectors as (row, part, component), short ones padded with zeros."""
        lengths = pc.binary_length(values).to_numpy(zero_copy_only=False) // 4
        out = np.zeros((len(values), self.size), np.int64)
        out[np.arange(self.size) < lengths[:, None]] = np.frombuffer(b"".join(values.to_pylist()), np.int32)
        return out.reshape(len(values), self.entries.shape[0], self.entries.shape[2])

    def encode(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, squared distances), one column for each part."""
        found = [nearest(parts[:, p], self.entries[p]) for p in range(len(self.entries))]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def decode(self, code: str) -> np.ndarray:
        """The integer vector that a code stands for."""
        return np.concatenate([book[int(code[2 * p:2 * p + 2], 16)] for p, book in enumerate(self.entries)])

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def largest_component(length: int) -> int:
    """The largest component whose distances fit 64 bits in parts of ``length``."""
    return 1 << ((62 - 2 * (length - 1).bit_length() - 4) // 2)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int, limit: int) -> DataFrame:
    """vec_id, label and values (32-bit integers) of every usable vector."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
            bounds = np.concatenate([[0], np.cumsum(np.maximum(sizes, 0))])
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            keep = np.flatnonzero((sizes >= 0) & (bad[bounds[1:]] == bad[bounds[:-1]]))
            with np.errstate(invalid="ignore", over="ignore"):
                whole = np.nan_to_num(np.clip(np.floor(flat * scale), -limit, limit)).astype(np.int32)
            values = [whole[bounds[k]:bounds[k + 1]].tobytes() for k in keep]
            kept = batch.select(["vec_id", "label"]).take(pa.array(keep))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(values, pa.binary())], ["vec_id", "label", "values"])

    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(convert, f"vec_id {types['vec_id']}, label {types['label']}, values binary")


def refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of the parts assigned to them.

    Every task adds up its own vectors, so what is shuffled and sent to the driver has
    the size of the codebooks. An entry that no part chose stays.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                parts = books.split(batch.column("values").slice(at, BLOCK_ROWS))
                codes = books.encode(parts)[0]
                for p in range(len(totals)):
                    np.add.at(totals[p], codes[:, p], parts[:, p])
                    counts[p] += np.bincount(codes[:, p], minlength=counts.shape[1])
        used = np.flatnonzero(np.repeat(counts.ravel(), totals.shape[2]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals.ravel()[used]), pa.array(np.repeat(counts.ravel(), totals.shape[2])[used])],
            ["cell", "total", "n"])

    entries = books.entries.copy()
    sums = (vectors.select("values").mapInArrow(add_up, "cell long, total long, n long")
            .groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    for cell, total, n in sums.collect():
        entries.ravel()[cell] = int(total) // n
    return Codebooks(entries)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
             id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks learned from them.

    The codes are vec_id, label, code (two hexadecimal digits for each part) and error,
    the squared distance between the vector's integers and what its code stands for.
    At most 256 ``entries`` fit a code.

    A component x counts as floor(scale * x). Codebooks start as the vectors with the
    smallest ids (a null id comes last) and are refined in ``rounds``. A vector that is
    null or holds a null or non-finite component has no code and no part in learning.
    Vectors shorter than the longest count as padded with zeros, and so does the last
    part of a length that the parts don't divide. Components beyond the range in which
    distances fit 64 bits (over 500,000 for parts of four) count as its end. Repeated
    rows each get their code. Without usable vectors, no codes and empty codebooks result.
    """
    longest = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0
    limit = largest_component(max(1, -(-max(longest, 0) // parts)))
    whole = stored(integer_vectors(vectors, id_col, vector_col, label_col, scale, limit), "integer-vectors")
    used = whole.agg(F.max(F.octet_length("values"))).first()[0] or 0
    length = max(1, -(-used // 4 // parts))
    first = [r["values"] for r in whole.orderBy(F.asc_nulls_last("vec_id"), "values").limit(entries).collect()]
    books = Codebooks(np.zeros((parts, 0, length), np.int64))
    if first:
        start = books.split(pa.array(map(bytes, first), pa.binary()))
        books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
        for _ in range(rounds):
            books = refined(whole, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, len(whole_batch), BLOCK_ROWS):
                batch = whole_batch.slice(at, BLOCK_ROWS)
                codes, errors = books.encode(books.split(batch.column("values")))
                text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()), pa.array(errors.sum(axis=1))],
                    ["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error, the error of all vectors that have the same label
    (null is one)."""
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded_broadcast(totals), codes["label"].eqNullSafe(totals["of_label"])).drop("of_label")
