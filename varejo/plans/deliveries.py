"""Accounting for deliveries: what was loaded, what was rejected, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame

from varejo.sources import feeds


def reconcile(feed: DataFrame, out_dir: str) -> DataFrame:
    """Write the fate of every delivered record under ``out_dir`` and return the counts of
    each member.

    ``registros`` holds a row for every record, and ``rejeitados`` one for every reason for
    which a member or record was rejected, with the rejected cells. Members are read once.
    """
    spark = feed.sparkSession
    feeds.load_outcomes(feed).write.mode("overwrite").parquet(f"{out_dir}/registros")
    outcomes = spark.read.parquet(f"{out_dir}/registros")
    feeds.rejected_records(outcomes).write.mode("overwrite").parquet(f"{out_dir}/rejeitados")
    return feeds.load_reconciliation(feed, outcomes)
