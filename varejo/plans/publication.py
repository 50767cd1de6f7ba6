"""All published outputs under one folder, with a manifest of what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.dates import sale_date
from varejo.operators import enrich
from varejo.plans import reports
from varejo.schema import DAY

EXPORT = "vendas_parquet"


def publish(lines: DataFrame, products: DataFrame, shoppers: DataFrame, out_dir: str) -> DataFrame:
    """Publish the monthly export, the discrepancy lists and the six indicators under
    ``out_dir`` and return the manifest: saida, ano, mes and linhas.

    The manifest has a row for every CSV and for every month exported in this run, and is
    written last: outputs that it doesn't describe yet belong to a run that failed and are
    replaced by repeating it. Months absent from ``lines`` stay as they were. Lines with
    malformed keys are written to ``quarentena``.
    """
    spark = lines.sparkSession
    enrich.key_violations(lines).write.mode("overwrite").parquet(f"{out_dir}/quarentena")
    reports.export_months(enrich.enrich_sales(lines, products, shoppers), f"{out_dir}/{EXPORT}")
    lists = reports.write_discrepancies(lines, products, shoppers, f"{out_dir}/divergencias")
    indicators = reports.write_indicator_reports(
        lines, lambda columns: enrich.weighted_lines(lines, products, shoppers, columns), f"{out_dir}/indicadores_sql")

    date = sale_date(F.col(DAY))
    now = (enrich.repaired_lines(lines).select(DAY).distinct()
           .select(F.year(date).alias("__ano"), F.month(date).alias("__mes")).distinct())
    months = (reports.read_months(spark, f"{out_dir}/{EXPORT}").groupBy("ano", "mes").agg(F.count(F.lit(1)).alias("linhas"))
              .join(F.broadcast(now), F.col("ano").eqNullSafe(F.col("__ano")) & F.col("mes").eqNullSafe(F.col("__mes")), "left_semi"))
    named = spark.createDataFrame([(name,) for name in reports.DISCREPANCY_LISTS], "saida string")
    counted = lists.groupBy(F.col("lista").alias("saida")).agg(F.count(F.lit(1)).alias("linhas"))
    files = (named.join(counted, "saida", "left").select("saida", F.coalesce("linhas", F.lit(0).cast("long")).alias("linhas"))
             .unionByName(indicators.select(F.col("relatorio").alias("saida"), "linhas")))
    none = F.lit(None).cast("int")
    manifest = months.select(F.lit(EXPORT).alias("saida"), "ano", "mes", "linhas").unionByName(
        files.select("saida", none.alias("ano"), none.alias("mes"), "linhas"))
    manifest.write.mode("overwrite").parquet(f"{out_dir}/manifesto")
    return spark.read.parquet(f"{out_dir}/manifesto")


# Reference SQL (DuckDB over receipt_lines, products and shoppers) for the manifest.
PUBLISH_OUTPUTS_SQL = reports.MONTHLY_PARQUET_EXPORT_SQL.replace("SELECT * EXCLUDE (d)", ", dated AS (SELECT * EXCLUDE (d)", 1) + """)
SELECT 'vendas_parquet' AS saida, ano, mes, count(*) AS linhas FROM dated GROUP BY ano, mes
UNION ALL
SELECT saida, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), linhas FROM (
  SELECT 'clientes_nao_encontrados' AS saida, count(DISTINCT coalesce(CAST(cod_id_cliente AS VARCHAR), 'null')) AS linhas
  FROM enriched WHERE nom_nome IS NULL
  UNION ALL
  SELECT 'produtos_nao_encontrados', count(DISTINCT coalesce(CAST(cod_id_produto AS VARCHAR), 'null'))
  FROM enriched WHERE des_produto IS NULL
  UNION ALL SELECT 'produtos_mais_vendidos', count(DISTINCT coalesce(CAST(cod_id_produto AS VARCHAR), 'null')) FROM enriched
  UNION ALL SELECT 'clientes_mais_compraram', count(DISTINCT coalesce(CAST(cod_id_cliente AS VARCHAR), 'null')) FROM enriched
  UNION ALL SELECT 'vendas_por_dia', count(DISTINCT coalesce(CAST(num_anomesdia AS VARCHAR), 'null')) FROM enriched
  UNION ALL SELECT 'produtos_distintos_por_dia', count(DISTINCT coalesce(CAST(num_anomesdia AS VARCHAR), 'null')) FROM enriched
  UNION ALL SELECT 'produtos_maior_desconto', count(DISTINCT coalesce(CAST(cod_id_produto AS VARCHAR), 'null')) FROM enriched
  UNION ALL
  SELECT 'top20_melhor_dia_semana', count(DISTINCT cod_id_cliente) FROM dated WHERE ano IS NOT NULL AND cod_id_cliente IN (
    SELECT cod_id_cliente FROM enriched GROUP BY 1 ORDER BY count(*) DESC, cod_id_cliente NULLS LAST LIMIT 20))
"""
