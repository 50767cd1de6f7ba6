"""Published outputs of the enriched sales table: the six indicator CSVs, the
discrepancy lists, the month-partitioned Parquet export and the customer
document collection.

Each function writes its sink and returns what the sink holds, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.functions.dates import SALE_DATE_SQL, sale_date
from varejo.operators import enrich, indicators
from varejo.schema import ARRIVED_AT, CUSTOMER, CUSTOMER_NAME, DAY, DISCOUNT, ENRICHED_COLUMNS, PRODUCT
from varejo.sinks import documents, files

# Indicator report files, in publishing order: file name -> (builder, the weighted
# columns it reads, or None where it reads the lines themselves).
INDICATORS = {
    "produtos_mais_vendidos": (indicators.best_selling_products, [PRODUCT]),
    "clientes_mais_compraram": (indicators.most_active_customers, [CUSTOMER]),
    "vendas_por_dia": (indicators.receipts_per_day, None),
    "produtos_distintos_por_dia": (indicators.distinct_products_per_day, None),
    "produtos_maior_desconto": (indicators.most_discounted_products, [PRODUCT, DISCOUNT]),
    "top20_melhor_dia_semana": (indicators.top_customers_best_weekday, [CUSTOMER, DAY]),
}

DISCREPANCY_LISTS = ("clientes_nao_encontrados", "produtos_nao_encontrados")


def indicator_frames(lines: DataFrame, weighted: Callable[[list[str]], DataFrame]) -> dict[str, DataFrame]:
    """The six indicators, ordered as published. ``weighted`` gives the named columns
    of the lines with the enriched rows they stand for."""
    return {name: build(weighted(columns) if columns else lines)
            for name, (build, columns) in INDICATORS.items()}


def write_indicator_reports(lines: DataFrame, weighted: Callable[[list[str]], DataFrame], out_dir: str) -> DataFrame:
    """Write each indicator as ``<out_dir>/<name>.csv`` (a folder of ordered
    parts with headers) and return (relatorio, linhas) read back."""
    spark = lines.sparkSession
    summary = None
    for name, df in indicator_frames(lines, weighted).items():
        path = f"{out_dir}/{name}.csv"
        files.write_report_csv(df, path)
        back = files.read_report_csv(spark, path, df.schema)
        part = back.agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(name).alias("relatorio"), "linhas")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def discrepancy_lists(lines: DataFrame, products: DataFrame, shoppers: DataFrame) -> dict[str, DataFrame]:
    return {
        "clientes_nao_encontrados": enrich.unresolved_customers(lines, shoppers)
        .select(F.col(CUSTOMER).alias("clientes_nao_encontrados")),
        "produtos_nao_encontrados": enrich.unresolved_products(lines, products)
        .select(F.col(PRODUCT).alias("produtos_nao_encontrados")),
    }


def write_discrepancies(lines: DataFrame, products: DataFrame, shoppers: DataFrame,
                        out_dir: str) -> DataFrame:
    """Write each id list as ``<out_dir>/<list>.csv`` (one column named after
    the list, header even when empty, null as "") and return (lista, id)."""
    spark = lines.sparkSession
    out = None
    for name, ids in discrepancy_lists(lines, products, shoppers).items():
        path = f"{out_dir}/{name}.csv"
        files.write_id_list_csv(ids, path)
        schema = T.StructType([T.StructField(name, T.LongType())])
        back = files.read_report_csv(spark, path, schema).select(
            F.lit(name).alias("lista"), F.col(name).alias("id"))
        out = back if out is None else out.unionByName(back)
    return out


def export_months(enriched: DataFrame, path: str) -> None:
    """Write enriched lines under ano=Y/mes=M with ano, mes and dia, replacing
    only the months present."""
    files.write_month_partitions(files.with_calendar_parts(enriched), path)


def in_months_of(enriched: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The enriched lines whose month also occurs in ``new_lines``; missing and
    impossible dates together are one month."""
    month = F.trunc(sale_date(F.col(DAY)), "month")
    months = new_lines.select(DAY).distinct().select(month.alias("__month")).distinct()  # at most 12 a year
    # As a column of its own, a line's month is worked out once, not for every part of the join's key.
    dated = enriched.withColumn("__of_line", month)
    return dated.join(F.broadcast(months), F.col("__of_line").eqNullSafe(F.col("__month")), "left_semi").drop("__of_line")


def read_months(spark: SparkSession, path: str, with_day: bool = True) -> DataFrame:
    back = files.read_month_partitions(spark, path)
    cols = [F.col(c) for c in ENRICHED_COLUMNS]
    cols += [F.col("ano").cast("int").alias("ano"), F.col("mes").cast("int").alias("mes")]
    if with_day:
        cols.append(F.col("dia").cast("int").alias("dia"))
    return back.select(*cols)


def reload_months(enriched_with_arrival: DataFrame, path: str, cutoff: dt.datetime) -> None:
    """Export lines that arrived before ``cutoff``, then those from it on; the
    second load replaces only the months it holds."""
    cut = int(cutoff.replace(tzinfo=cutoff.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    early = F.unix_micros(F.col(ARRIVED_AT)) < cut
    for part in (enriched_with_arrival.where(early), enriched_with_arrival.where(~early)):
        export_months(part.drop(ARRIVED_AT), path)


COLLECTION_SCHEMA = T.StructType([T.StructField(CUSTOMER, T.LongType()),
                                  T.StructField(CUSTOMER_NAME, T.StringType())])


def write_customer_collection(snapshot: DataFrame, path: str) -> None:
    """Replace the offline customer collection with the snapshot's pairs."""
    documents.write_json_collection(snapshot.select(CUSTOMER, CUSTOMER_NAME), path)


def read_customer_collection(spark: SparkSession, path: str) -> DataFrame:
    return documents.read_json_collection(spark, path, COLLECTION_SCHEMA)


# Reference SQL (DuckDB over receipt_lines, products, shoppers).
DISCREPANCY_EXPORT_SQL = enrich.ENRICHED_LINES_SQL + """
SELECT DISTINCT 'clientes_nao_encontrados' AS lista, cod_id_cliente AS id
FROM enriched WHERE nom_nome IS NULL
UNION ALL
SELECT DISTINCT 'produtos_nao_encontrados', cod_id_produto FROM enriched WHERE des_produto IS NULL
"""

_CALENDAR_SQL = ("CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes")

MONTHLY_PARQUET_EXPORT_SQL = enrich.ENRICHED_LINES_SQL + """
SELECT * EXCLUDE (d), """ + _CALENDAR_SQL + """, CAST(day(d) AS INTEGER) AS dia
FROM (SELECT *, """ + SALE_DATE_SQL.format(c="num_anomesdia") + """ AS d FROM enriched)
"""

CUSTOMER_COLLECTION_REFRESH_SQL = enrich.CUSTOMER_SNAPSHOT_SQL

MONTH_PARTITION_RELOAD_SQL = enrich.ENRICHED_LINES_SQL.replace(
    "k.val_quantidade_kg, p.des_produto, c.nom_nome",
    "k.val_quantidade_kg, p.des_produto, c.nom_nome, k.arrived_at") + """
, m AS (
  SELECT * EXCLUDE (d, arrived_at), """ + _CALENDAR_SQL + """,
         arrived_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS late_run
  FROM (SELECT *, """ + SALE_DATE_SQL.format(c="num_anomesdia") + """ AS d FROM enriched)
), second AS (SELECT DISTINCT ano, mes FROM m WHERE late_run)
SELECT * EXCLUDE (late_run) FROM m WHERE late_run
UNION ALL
SELECT * EXCLUDE (late_run) FROM m
WHERE NOT late_run AND NOT EXISTS (
  SELECT 1 FROM second s WHERE s.ano IS NOT DISTINCT FROM m.ano AND s.mes IS NOT DISTINCT FROM m.mes)
"""
