"""Typed tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RECEIPT_LINES = "receipt_lines"
SHOPPERS = "shoppers"
PRODUCTS = "products"
FEED_FILES = "feed_files"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RetailTables:
    """The sales fact, the two masters and the raw deliveries of one dataset."""

    lines: DataFrame
    shoppers: DataFrame
    products: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "RetailTables":
        return cls(
            lines=read_table(spark, base_dir, RECEIPT_LINES),
            shoppers=read_table(spark, base_dir, SHOPPERS),
            products=read_table(spark, base_dir, PRODUCTS),
        )


def read_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered archive members: archive, member, dataset, body, arrived_at."""
    return read_table(spark, base_dir, FEED_FILES)
