"""File sinks: ordered CSV reports, one-column id lists, and month-partitioned
Parquet.

CSV reports keep a plain dialect: comma separator, header, '"' quoting with
doubled quotes, NULL written as an empty field and no whitespace trimming.
A report is a folder of part files written in sort order; a single file is
written only on request and only for outputs known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.functions.dates import sale_date

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` (already ordered) as CSV with a header. Part files follow
    the sort order; ``single_file`` gathers a small report into one file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report back; quoted values may hold line breaks."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def in_written_order(report: DataFrame) -> DataFrame:
    """Rows just read from a report's files, in the order in which they were written."""
    return (report.select("*", F.col("_metadata.file_name").alias("__file"),
                          F.monotonically_increasing_id().alias("__row"))
            .orderBy("__file", "__row").drop("__file", "__row"))


def write_id_list_csv(ids: DataFrame, path: str) -> None:
    """A one-column id list as a folder of CSV parts, each with the header; an
    empty list still writes a header-only part, and a null id is written as
    "" so that its row survives."""
    (ids.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("nullValue", '""').csv(path))


def with_calendar_parts(enriched: DataFrame) -> DataFrame:
    """Enriched lines plus ano, mes and dia (integers, unpadded) from the sale
    date; all three null for a missing or impossible date."""
    d = sale_date(F.col("num_anomesdia"))
    return (enriched.withColumn("ano", F.year(d)).withColumn("mes", F.month(d))
            .withColumn("dia", F.dayofmonth(d)))


def write_month_partitions(df: DataFrame, path: str) -> None:
    """Write Parquet under ano=Y/mes=M, replacing only the months present in
    ``df`` (months absent from the input survive). Null dates go to the
    default partition. A rebalance on the partition columns lets AQE split a
    large month over several files instead of one task."""
    (df.hint("rebalance", "ano", "mes")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ano", "mes").parquet(path))


def read_month_partitions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def export_named_reports(reports: dict[str, DataFrame], path_prefix: str) -> None:
    """Write each report of ``reports`` as ``<path_prefix>_<name>.csv``."""
    for name, df in reports.items():
        write_report_csv(df, f"{path_prefix}_{name}.csv")


def query_to_csv(spark: SparkSession, query: str, path: str) -> None:
    """Run a SQL query over the session's views and write its rows, in the
    query's order, as a CSV report."""
    write_report_csv(spark.sql(query), path)
