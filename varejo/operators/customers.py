"""Customer analytics: recency, frequency and value, purchase gaps, and new
versus returning customers per month.

Work is reduced to per-customer (or per-customer-and-date) aggregates before
any window runs, so the counter-sale account, which carries a large share of
all lines, never puts its lines into one task: partial aggregation combines
them in every task first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.functions.dates import SALE_DATE_SQL
from varejo.operators.enrich import REPAIRED_LINES_SQL, repaired_lines
from varejo.operators.sales import with_sale_date
from varejo.schema import CUSTOMER, DAY, NET, RECEIPT

RFM_REFERENCE_DATE = dt.date(2025, 1, 1)
CHURN_GAPS = 3


def customer_rfm(lines: DataFrame, reference: dt.date = RFM_REFERENCE_DATE) -> DataFrame:
    """Per non-null customer: last purchase date, days from it to ``reference``,
    distinct receipts and exact net value (valid-dated, well-keyed lines)."""
    per_receipt = (with_sale_date(repaired_lines(lines)).where(F.col(CUSTOMER).isNotNull())
                   .groupBy(CUSTOMER, RECEIPT)
                   .agg(F.max("data").alias("ultima"), F.sum(NET).alias("net")))
    return (per_receipt.groupBy(CUSTOMER)
            .agg(F.max("ultima").alias("ultima_compra"),
                 F.count(F.lit(1)).alias("frequencia"),
                 F.sum("net").cast("decimal(28,4)").alias("valor"))
            .select(CUSTOMER, "ultima_compra",
                    F.datediff(F.lit(reference), F.col("ultima_compra")).cast("int").alias("recencia_dias"),
                    "frequencia", "valor"))


def customer_interpurchase_gaps(lines: DataFrame) -> DataFrame:
    """Days between consecutive distinct purchase dates of each customer."""
    dates = (with_sale_date(lines).where(F.col(CUSTOMER).isNotNull())
             .select(CUSTOMER, "data").distinct())
    prev = F.lag("data").over(Window.partitionBy(CUSTOMER).orderBy("data"))
    return (dates.withColumn("anterior", prev).where(F.col("anterior").isNotNull())
            .select(CUSTOMER, "data", "anterior",
                    F.datediff("data", "anterior").cast("int").alias("dias")))


def new_vs_returning_customers(lines: DataFrame) -> DataFrame:
    """Per month: customers whose first valid-dated purchase month it is
    (``novos``) and the other customers buying that month (``recorrentes``)."""
    months = (with_sale_date(lines).where(F.col(CUSTOMER).isNotNull())
              .select(CUSTOMER, (F.year("data") * 12 + F.month("data") - 1).alias("m"))
              .distinct())
    first = F.min("m").over(Window.partitionBy(CUSTOMER))
    flagged = months.withColumn("novo", F.col("m") == first)
    return (flagged.groupBy("m")
            .agg(F.count(F.when(F.col("novo"), 1)).alias("novos"),
                 F.count(F.when(~F.col("novo"), 1)).alias("recorrentes"))
            .select((F.floor(F.col("m") / 12)).cast("int").alias("ano"),
                    (F.col("m") % 12 + 1).cast("int").alias("mes"), "novos", "recorrentes"))


def customer_churn_flags(lines: DataFrame, reference: dt.date = RFM_REFERENCE_DATE,
                         gaps: int = CHURN_GAPS) -> DataFrame:
    """Customers away at ``reference`` for more than ``gaps`` times their median
    days between purchase dates; one purchase date alone gives no gap."""
    until = lines.where(F.col(DAY) <= int(reference.strftime("%Y%m%d")))
    habits = (customer_interpurchase_gaps(until).groupBy(CUSTOMER)
              .agg(F.max("data").alias("ultima_compra"), F.median("dias").alias("intervalo_mediano")))
    return (habits.select(CUSTOMER, "ultima_compra",
                          F.datediff(F.lit(reference), "ultima_compra").cast("int").alias("dias_sem_compra"),
                          "intervalo_mediano")
            .where(F.col("dias_sem_compra") > gaps * F.col("intervalo_mediano")))


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and each later month: customers of the cohort,
    those of them buying in that month, and their share."""
    months = (with_sale_date(lines).where(F.col(CUSTOMER).isNotNull())
              .select(CUSTOMER, F.trunc("data", "month").alias("mes")).distinct())
    first = months.withColumn("coorte", F.min("mes").over(Window.partitionBy(CUSTOMER)))
    active = (first.groupBy("coorte", F.months_between("mes", "coorte").cast("int").alias("meses"))
              .agg(F.count(F.lit(1)).alias("ativos")))
    # Everyone buys in their first month, so it holds the cohort's size.
    size = F.max(F.when(F.col("meses") == 0, F.col("ativos"))).over(Window.partitionBy("coorte"))
    return (active.withColumn("clientes", size)
            .select("coorte", "meses", "clientes", "ativos",
                    (F.col("ativos") / F.col("clientes")).alias("retencao")))


# Reference SQL (DuckDB over receipt_lines).
_DATED = ("SELECT *, " + SALE_DATE_SQL.format(c="num_anomesdia") + " AS data FROM {src}")

CUSTOMER_RFM_SQL = REPAIRED_LINES_SQL + ", x AS (" + _DATED.format(src="repaired") + """)
SELECT cod_id_cliente, max(data) AS ultima_compra,
       CAST(date_diff('day', max(data), DATE '2025-01-01') AS INTEGER) AS recencia_dias,
       count(DISTINCT cod_id_venda_unico) AS frequencia,
       CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS valor
FROM x WHERE data IS NOT NULL AND cod_id_cliente IS NOT NULL GROUP BY cod_id_cliente
"""

CUSTOMER_INTERPURCHASE_GAPS_SQL = "WITH x AS (" + _DATED.format(src="receipt_lines") + """),
d AS (SELECT DISTINCT cod_id_cliente, data FROM x
      WHERE data IS NOT NULL AND cod_id_cliente IS NOT NULL),
g AS (SELECT cod_id_cliente, data,
             lag(data) OVER (PARTITION BY cod_id_cliente ORDER BY data) AS anterior FROM d)
SELECT cod_id_cliente, data, anterior, CAST(date_diff('day', anterior, data) AS INTEGER) AS dias
FROM g WHERE anterior IS NOT NULL
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = "WITH x AS (" + _DATED.format(src="receipt_lines") + """),
m AS (SELECT DISTINCT cod_id_cliente, year(data) * 12 + month(data) - 1 AS m FROM x
      WHERE data IS NOT NULL AND cod_id_cliente IS NOT NULL),
f AS (SELECT *, min(m) OVER (PARTITION BY cod_id_cliente) AS first FROM m)
SELECT CAST(m // 12 AS INTEGER) AS ano, CAST(m % 12 + 1 AS INTEGER) AS mes,
       count(*) FILTER (WHERE m = first) AS novos, count(*) FILTER (WHERE m > first) AS recorrentes
FROM f GROUP BY m
"""

CUSTOMER_CHURN_FLAGS_SQL = "WITH x AS (" + _DATED.format(src="receipt_lines") + """),
d AS (SELECT DISTINCT cod_id_cliente, data FROM x
      WHERE data <= DATE '2025-01-01' AND cod_id_cliente IS NOT NULL),
g AS (SELECT cod_id_cliente, data,
             date_diff('day', lag(data) OVER (PARTITION BY cod_id_cliente ORDER BY data), data) AS dias FROM d),
c AS (SELECT cod_id_cliente, max(data) AS ultima_compra, quantile_cont(dias, 0.5) AS intervalo_mediano
      FROM g GROUP BY cod_id_cliente)
SELECT cod_id_cliente, ultima_compra,
       CAST(date_diff('day', ultima_compra, DATE '2025-01-01') AS INTEGER) AS dias_sem_compra,
       CAST(intervalo_mediano AS DOUBLE) AS intervalo_mediano
FROM c WHERE date_diff('day', ultima_compra, DATE '2025-01-01') > 3 * intervalo_mediano
"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH x AS (" + _DATED.format(src="receipt_lines") + """),
m AS (SELECT DISTINCT cod_id_cliente, CAST(date_trunc('month', data) AS DATE) AS mes FROM x
      WHERE data IS NOT NULL AND cod_id_cliente IS NOT NULL),
f AS (SELECT cod_id_cliente, min(mes) AS coorte FROM m GROUP BY cod_id_cliente),
n AS (SELECT coorte, count(*) AS clientes FROM f GROUP BY coorte)
SELECT coorte, CAST(date_diff('month', coorte, mes) AS INTEGER) AS meses, any_value(clientes) AS clientes,
       count(*) AS ativos, count(*) / any_value(clientes) AS retencao
FROM m JOIN f USING (cod_id_cliente) JOIN n USING (coorte) GROUP BY coorte, mes
"""
