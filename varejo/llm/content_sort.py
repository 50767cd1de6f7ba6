"""Exact deduplication by sorting contents.

Texts are range-partitioned by sampled splitters and sorted inside each range,
so equal texts become neighbours and are compared in full. A text with very many
copies is cut into slices by document id: the splitters can then place the
slices in different ranges, and one small row per slice decides which document
of the whole group stays. Everything is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varejo.llm.common import stored

SLICES = 256
SPLITTER_CHARS = 48


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", normalise: Callable[[Column], Column] | None = None,
                     carry: Sequence[str] = (), slices: int = SLICES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256
    and the columns named in ``carry`` (as ``carried``, a struct, when there are any).

    Texts are equal when they are identical after ``normalise`` (default: as they
    are). Of equal texts the row with the smallest id stays, or the largest with
    ``keep="largest"``; a null id loses against any other. A null text counts as
    empty, and empty texts are equal to each other. When a whole row is repeated,
    exactly one of its copies is kept. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    text = normalise(text) if normalise else text
    doc_id = F.col(id_col)
    columns = [doc_id.alias("doc_id"), text.alias("text")]
    if carry:
        columns.append(F.struct(*[F.col(c) for c in carry]).alias("carried"))
    # Splitters are sampled from a bounded head of the text, a hash of the whole
    # text and the slice, so their size does not depend on the length of texts.
    rows = (docs.select(*columns)
            .withColumn("head", F.substring("text", 1, SPLITTER_CHARS))
            .withColumn("mark", F.xxhash64("text"))
            .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices))))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(partitions, "head", "mark", "slice")
    first = F.col("doc_id").desc_nulls_last() if keep == "largest" else F.col("doc_id").asc_nulls_last()
    equal = Window.partitionBy("head", "mark", "slice", "text").orderBy(first)
    ordered = stored(
        ranges.withColumn("place", F.row_number().over(equal))
        .select("doc_id", "slice", "place", F.sha2("text", 256).alias("text_sha256"),
                *(["carried"] if carry else [])),
        "content-sort")
    best = F.max if keep == "largest" else F.min
    heads = ordered.groupBy("text_sha256", "slice").agg(
        best("doc_id").alias("slice_keep"), F.count(F.lit(1)).alias("slice_size"))
    # An id decides its slice, so the winning slice is the one the kept id falls in.
    groups = (heads.groupBy("text_sha256")
              .agg(best("slice_keep").alias("keep_id"), F.sum("slice_size").alias("group_size"))
              .withColumn("keep_slice", F.pmod(F.xxhash64("keep_id"), F.lit(slices))))
    # Joined by slice as well, a text with very many copies is spread over tasks.
    decided = heads.select("text_sha256", "slice").join(groups, "text_sha256")
    return ordered.join(decided, ["text_sha256", "slice"]).select(
        "doc_id", "keep_id", "group_size",
        ((F.col("place") == 1) & (F.col("slice") == F.col("keep_slice"))).alias("kept"),
        "text_sha256", *(["carried"] if carry else []))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    found = exact_duplicates(docs, id_col, text_col, keep, carry=docs.columns)
    return found.where("kept").select("carried.*")
