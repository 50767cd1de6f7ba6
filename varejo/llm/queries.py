"""The corpus operators applied to a folder of Parquet tables.

Every function takes (spark, folder) and returns a DataFrame over all rows of
``documents`` or ``pages``. Vocabulary files are read from the folder that the
environment variable TOKENIZER_DIR names, which executors must see too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm import (content_sort, decontamination, language, license_scan, main_text, near_duplicates,
                        packing, repeated_passages, site_lines, token_counts, vector_codes, web_archive)
from varejo.llm.common import stored
from varejo.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's lines without those that its host repeats on many pages."""
    pages = table(spark, folder, "pages").select(
        "page_id", site_lines.host_of(F.col("url")).alias("host"), site_lines.page_lines(F.col("html")).alias("text"))
    # The lines are needed twice, to count them and to drop them; markup is read once.
    return site_lines.drop_site_boilerplate(stored(pages, "page-lines"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    return token_counts.token_counts(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated archives and list the records read back."""
    pages = table(spark, folder, "pages")
    path = new_run_dir(spark, "archives")
    web_archive.write_archives(pages, path)
    records = web_archive.resolve_revisits(web_archive.read_archives(spark, path))
    id_type = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast(id_type).alias("refers_to"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of identical texts; the newest (largest id) stays."""
    return content_sort.exact_duplicates(table(spark, folder, "documents"), keep="largest")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = table(spark, folder, "documents")
    model = language.fit_language_model(docs.where(~language.held_out(F.col("doc_id"))))
    return language.identify_languages(docs, model).withColumn("held_out", language.held_out(F.col("doc_id")))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that also stand in benchmark items, and whose."""
    found = decontamination.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without its passages of 400 bytes that recur."""
    return repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, with its error and that of all vectors of its label."""
    codes, books = vector_codes.compress(table(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(stored(codes, "vector-codes")).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, by exact phrases and by whole notices."""
    found = license_scan.scan_licenses(table(spark, folder, "documents"))
    starts = F.transform("phrases", lambda x: x["first_word"])
    named = F.transform("phrases", lambda x: x["label"])
    noticed = F.transform("notices", lambda x: x["label"])
    shares = F.transform(F.concat("phrases", "notices"), lambda x: x["share"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))
