"""Relational table sink.

``replace_table`` drops the table, creates it from the DataFrame's schema and
fills it in transactions of at most ``batch_size`` rows: Spark's JDBC writer
commits once per partition and rolls the partition back on error, so the data
is split into partitions of at most ``batch_size`` rows. A failed batch fails
the job. Running the job twice leaves one copy of each row, because every run
starts from a dropped table. Speculative execution should stay off for this
sink so no partition is written twice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 100_000


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  batch_size: int = BATCH_ROWS, rows: int | None = None) -> None:
    """Drop and recreate ``table`` from ``df``'s schema, then append its rows
    in committed batches of at most ``batch_size`` rows."""
    props = dict(properties or {})
    df.limit(0).write.mode("overwrite").jdbc(url, table, properties=props)
    n = df.count() if rows is None else rows
    parts = max(1, math.ceil(n / batch_size))
    (df.repartition(parts).write.mode("append")
     .option("batchsize", str(min(batch_size, 10_000)))
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=props))


def read_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def run_query(spark: SparkSession, url: str, query: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of any SQL query run by the database."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .options(**dict(properties or {})).load())
