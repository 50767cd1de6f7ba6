"""Sales analytics over receipt lines: revenue by day, store, month, receipt,
category, weekday and customer type.

Sale dates are yyyyMMdd integers; analytics that need a calendar read them
strictly and leave out lines whose date is missing or impossible. Money sums are
exact decimal sums (decimal(18,4) inputs give decimal(28,4)), so partitioning
cannot change a total. Receipts are repaired keys; lines with a malformed key
are quarantined wherever receipts are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.functions.dates import (MICROS_PER_DAY, SALE_DATE_SQL, micros_after_day_start,
                                    sale_date, weekday_number, whole_days_between)
from varejo.functions.text import code
from varejo.operators.enrich import (ENRICHED_LINES_SQL, REPAIRED_LINES_SQL, WEIGHT,
                                     repaired_lines)
from varejo.operators.joins import bounded_broadcast
from varejo.schema import (ARRIVED_AT, CATEGORY, CUSTOMER_SEX, CUSTOMER_TYPE,
                           DAY, DISCOUNT, GROSS, NET, PRODUCT, QUANTITY, RECEIPT, STORE)

LATE_AFTER_DAYS = 2


def with_sale_date(lines: DataFrame, name: str = "data") -> DataFrame:
    """Lines with a valid sale date in column ``name``; others left out. The
    eight-digit range test is pushed down to the Parquet scan."""
    return (lines.where(F.col(DAY).between(10000101, 99991231))
            .withColumn(name, sale_date(F.col(DAY))).where(F.col(name).isNotNull()))


def _year_month(date_col: str = "data") -> list:
    return [F.year(date_col).alias("ano"), F.month(date_col).alias("mes")]


def _money_sum(col: str, alias: str) -> F.Column:
    return F.sum(F.col(col)).cast("decimal(28,4)").alias(alias)


def sales_per_year_month(weighted: DataFrame) -> DataFrame:
    """Enriched lines and net amount per calendar year and month of sale;
    missing or impossible dates form the group with both null."""
    d = sale_date(F.col(DAY))
    return (weighted.groupBy(F.year(d).alias("ano"), F.month(d).alias("mes"))
            .agg(F.sum(WEIGHT).alias("linhas"),
                 F.sum(NET).cast("decimal(28,4)").alias("valor_liquido")))


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Gross, discount, net, quantity and lines per valid sale date."""
    return (with_sale_date(lines).groupBy("data")
            .agg(_money_sum(GROSS, "bruto"), _money_sum(DISCOUNT, "desconto"),
                 _money_sum(NET, "liquido"), _money_sum(QUANTITY, "kg"),
                 F.count(F.lit(1)).alias("linhas")))


def monthly_store_revenue(lines: DataFrame) -> DataFrame:
    """Net amount, lines and distinct receipts per store and month.

    Aggregated in two levels, first per receipt within the group and then per
    group, so the distinct count needs no expanded copy of the lines and each
    task combines its lines before any shuffle.
    """
    per_receipt = (with_sale_date(repaired_lines(lines))
                   .groupBy(STORE, *_year_month(), RECEIPT)
                   .agg(F.sum(NET).alias("net"), F.count(F.lit(1)).alias("n")))
    return (per_receipt.groupBy(STORE, "ano", "mes")
            .agg(_money_sum("net", "liquido"), F.sum("n").alias("linhas"),
                 F.count(F.lit(1)).alias("cupons")))


def receipt_totals(lines: DataFrame) -> DataFrame:
    """Per repaired receipt: lines, distinct products, amounts, quantity and the
    smallest store and date seen on it (two-level aggregation, first per
    receipt and product)."""
    per_product = (repaired_lines(lines).groupBy(F.col(RECEIPT).alias("cupom"), PRODUCT)
                   .agg(F.min(STORE).alias("loja"), F.min(DAY).alias("dia"),
                        F.count(F.lit(1)).alias("n"), F.sum(GROSS).alias("g"),
                        F.sum(DISCOUNT).alias("d"), F.sum(NET).alias("v"),
                        F.sum(QUANTITY).alias("q")))
    return (per_product.groupBy("cupom")
            .agg(F.min("loja").alias(STORE), F.min("dia").alias(DAY),
                 F.sum("n").alias("linhas"), F.count(PRODUCT).alias("produtos"),
                 _money_sum("g", "bruto"), _money_sum("d", "desconto"),
                 _money_sum("v", "liquido"), _money_sum("q", "kg")))


def average_ticket_by_store_month(lines: DataFrame) -> DataFrame:
    """Receipts and mean receipt net amount per store and month. A receipt whose
    lines fall in two groups counts in each with only those lines; receipts
    whose net amounts are all null are left out."""
    per_receipt = (with_sale_date(repaired_lines(lines))
                   .groupBy(STORE, *_year_month(), RECEIPT)
                   .agg(F.sum(NET).alias("net"))
                   .where(F.col("net").isNotNull()))
    return (per_receipt.groupBy(STORE, "ano", "mes")
            .agg(F.count(F.lit(1)).alias("cupons"),
                 F.avg("net").cast("double").alias("ticket_medio")))


def category_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, net amount and quantity per product category and month.

    A product id repeated in the master counts its lines once per master row.
    Lines are first summed per (product, month) so only those sums meet the
    product master, which is broadcast when its measured size allows.
    """
    per_product = (with_sale_date(lines).groupBy(PRODUCT, *_year_month())
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(NET).alias("net"),
                        F.sum(QUANTITY).alias("qty")))
    cats = bounded_broadcast(products.select(F.col(PRODUCT).alias("__p"), CATEGORY))
    joined = per_product.join(cats, per_product[PRODUCT] == cats["__p"], "left")
    return (joined.groupBy(CATEGORY, "ano", "mes")
            .agg(F.sum("n").alias("linhas"), _money_sum("net", "liquido"),
                 _money_sum("qty", "kg")))


def weekday_sales_profile(lines: DataFrame) -> DataFrame:
    """Distinct receipts, lines and net amount per store and weekday."""
    per_receipt = (with_sale_date(repaired_lines(lines))
                   .groupBy(STORE, weekday_number(F.col("data")).alias("dia_semana_num"), RECEIPT)
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(NET).alias("net")))
    return (per_receipt.groupBy(STORE, "dia_semana_num")
            .agg(F.count(F.lit(1)).alias("cupons"), F.sum("n").alias("linhas"),
                 _money_sum("net", "liquido")))


def store_day_over_day(lines: DataFrame) -> DataFrame:
    """Each store's daily net amount and its change from the previous selling
    day of the same store."""
    daily = (with_sale_date(lines).where(F.col(STORE).isNotNull())
             .groupBy(STORE, "data").agg(_money_sum(NET, "liquido")))
    prev = F.lag("liquido").over(Window.partitionBy(STORE).orderBy("data"))
    return (daily.withColumn("anterior", prev)
            .withColumn("variacao", (F.col("liquido") - F.col("anterior")).cast("decimal(29,4)")))


def cumulative_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Monthly net amount per store (null amounts as 0) and its running total
    through the months of the same year."""
    monthly = (with_sale_date(lines).where(F.col(STORE).isNotNull())
               .groupBy(STORE, *_year_month())
               .agg(F.sum(F.coalesce(F.col(NET), F.lit(0).cast("decimal(18,4)")))
                    .cast("decimal(28,4)").alias("liquido")))
    running = (Window.partitionBy(STORE, "ano").orderBy("mes")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("acumulado", F.sum("liquido").over(running).cast("decimal(38,4)"))


def customer_type_sex_mix(lines: DataFrame) -> DataFrame:
    """Lines and net amount by customer type and sex as recorded on the sale,
    compared trimmed and upper-cased; empty counts as null."""
    return (lines.groupBy(code(F.col(CUSTOMER_TYPE)).alias("tipo"),
                          code(F.col(CUSTOMER_SEX)).alias("sexo"))
            .agg(F.count(F.lit(1)).alias("linhas"), _money_sum(NET, "liquido")))


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Lines, late lines (arrived more than 48 hours after the start of the
    sale date) and the largest lateness in whole days, per store and month."""
    late = micros_after_day_start(F.col(ARRIVED_AT), F.col("data")) > LATE_AFTER_DAYS * MICROS_PER_DAY
    return (with_sale_date(lines).withColumn("late", late)
            .groupBy(STORE, *_year_month())
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.count(F.when(F.col("late"), 1)).alias("atrasadas"),
                 F.max(F.when(F.col("late"), whole_days_between(F.col("data"), F.col(ARRIVED_AT))))
                 .alias("atraso_max_dias")))


def top_products_per_store(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most lines in each store (ties to the lower id)."""
    counts = (lines.where(F.col(STORE).isNotNull() & F.col(PRODUCT).isNotNull())
              .groupBy(STORE, PRODUCT).agg(F.count(F.lit(1)).alias("linhas")))
    rank = F.row_number().over(Window.partitionBy(STORE).orderBy(F.desc("linhas"), F.asc(PRODUCT)))
    return (counts.withColumn("posicao", rank.cast("int")).where(F.col("posicao") <= n)
            .select(STORE, "posicao", PRODUCT, "linhas"))


def top_products_per_month(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest net amount in each month; all-null
    sums rank last, ties to the lower id."""
    sums = (with_sale_date(lines).where(F.col(PRODUCT).isNotNull())
            .groupBy(*_year_month(), PRODUCT).agg(_money_sum(NET, "liquido")))
    rank = F.row_number().over(Window.partitionBy("ano", "mes")
                               .orderBy(F.desc_nulls_last("liquido"), F.asc(PRODUCT)))
    return (sums.withColumn("posicao", rank.cast("int")).where(F.col("posicao") <= n)
            .select("ano", "mes", "posicao", PRODUCT, "liquido"))


def receipt_values(lines: DataFrame) -> DataFrame:
    """Net value of each repaired receipt (all-null receipts left out) with its
    smallest non-null store."""
    return (repaired_lines(lines).groupBy(RECEIPT)
            .agg(F.min(STORE).alias(STORE), F.sum(NET).alias("net"))
            .where(F.col("net").isNotNull()))


# Reference SQL (DuckDB over receipt_lines, products, shoppers) for each report.
_DATED_SQL = "SELECT *, " + SALE_DATE_SQL.format(c="num_anomesdia") + " AS data FROM {src}"

SALES_PER_YEAR_MONTH_SQL = ENRICHED_LINES_SQL + """
SELECT CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, count(*) AS linhas,
       CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS valor_liquido
FROM (SELECT *, """ + SALE_DATE_SQL.format(c="num_anomesdia") + """ AS d FROM enriched)
GROUP BY ALL
"""

DAILY_REVENUE_SQL = "WITH x AS (" + _DATED_SQL.format(src="receipt_lines") + """)
SELECT data, CAST(sum(val_valor_sem_desc) AS DECIMAL(28,4)) AS bruto,
       CAST(sum(val_valor_desconto) AS DECIMAL(28,4)) AS desconto,
       CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS liquido,
       CAST(sum(val_quantidade_kg) AS DECIMAL(28,4)) AS kg, count(*) AS linhas
FROM x WHERE data IS NOT NULL GROUP BY data
"""

MONTHLY_STORE_REVENUE_SQL = REPAIRED_LINES_SQL + ", x AS (" + _DATED_SQL.format(src="repaired") + """)
SELECT cod_id_loja, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
       CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS liquido, count(*) AS linhas,
       count(DISTINCT cod_id_venda_unico) AS cupons
FROM x WHERE data IS NOT NULL GROUP BY ALL
"""

RECEIPT_TOTALS_SQL = REPAIRED_LINES_SQL + """
SELECT cod_id_venda_unico AS cupom, min(cod_id_loja) AS cod_id_loja,
       min(num_anomesdia) AS num_anomesdia, count(*) AS linhas,
       count(DISTINCT cod_id_produto) AS produtos,
       CAST(sum(val_valor_sem_desc) AS DECIMAL(28,4)) AS bruto,
       CAST(sum(val_valor_desconto) AS DECIMAL(28,4)) AS desconto,
       CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS liquido,
       CAST(sum(val_quantidade_kg) AS DECIMAL(28,4)) AS kg
FROM repaired GROUP BY cod_id_venda_unico
"""

AVERAGE_TICKET_BY_STORE_MONTH_SQL = REPAIRED_LINES_SQL + ", x AS (" + _DATED_SQL.format(src="repaired") + """),
r AS (
  SELECT cod_id_loja, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
         cod_id_venda_unico, sum(val_valor_com_desc) AS net
  FROM x WHERE data IS NOT NULL GROUP BY ALL
)
SELECT cod_id_loja, ano, mes, count(*) AS cupons, CAST(avg(net) AS DOUBLE) AS ticket_medio
FROM r WHERE net IS NOT NULL GROUP BY ALL
"""

CATEGORY_SALES_SQL = "WITH x AS (" + _DATED_SQL.format(src="receipt_lines") + """)
SELECT p.cod_id_categoria_produto, CAST(year(data) AS INTEGER) AS ano,
       CAST(month(data) AS INTEGER) AS mes, count(*) AS linhas,
       CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS liquido,
       CAST(sum(val_quantidade_kg) AS DECIMAL(28,4)) AS kg
FROM x LEFT JOIN products p ON x.cod_id_produto = p.cod_id_produto
WHERE data IS NOT NULL GROUP BY ALL
"""

WEEKDAY_SALES_PROFILE_SQL = REPAIRED_LINES_SQL + ", x AS (" + _DATED_SQL.format(src="repaired") + """)
SELECT cod_id_loja, CAST(isodow(data) AS INTEGER) AS dia_semana_num,
       count(DISTINCT cod_id_venda_unico) AS cupons, count(*) AS linhas,
       CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS liquido
FROM x WHERE data IS NOT NULL GROUP BY ALL
"""

STORE_DAY_OVER_DAY_SQL = "WITH x AS (" + _DATED_SQL.format(src="receipt_lines") + """),
d AS (
  SELECT cod_id_loja, data, CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS liquido
  FROM x WHERE data IS NOT NULL AND cod_id_loja IS NOT NULL GROUP BY ALL
)
SELECT cod_id_loja, data, liquido,
       lag(liquido) OVER (PARTITION BY cod_id_loja ORDER BY data) AS anterior,
       CAST(liquido - lag(liquido) OVER (PARTITION BY cod_id_loja ORDER BY data) AS DECIMAL(29,4))
         AS variacao
FROM d
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = "WITH x AS (" + _DATED_SQL.format(src="receipt_lines") + """),
m AS (
  SELECT cod_id_loja, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
         CAST(sum(coalesce(val_valor_com_desc, 0)) AS DECIMAL(28,4)) AS liquido
  FROM x WHERE data IS NOT NULL AND cod_id_loja IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(liquido) OVER (PARTITION BY cod_id_loja, ano ORDER BY mes) AS DECIMAL(38,4))
  AS acumulado
FROM m
"""

CUSTOMER_TYPE_SEX_MIX_SQL = """
SELECT nullif(upper(trim(des_tipo_cliente)), '') AS tipo,
       nullif(upper(trim(des_sexo_cliente)), '') AS sexo, count(*) AS linhas,
       CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS liquido
FROM receipt_lines GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = "WITH x AS (" + _DATED_SQL.format(src="receipt_lines") + """),
y AS (
  SELECT *, arrived_at > CAST(data AS TIMESTAMPTZ) + INTERVAL 2 DAY AS late FROM x
  WHERE data IS NOT NULL
)
SELECT cod_id_loja, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
       count(*) AS linhas, count(*) FILTER (WHERE late) AS atrasadas,
       CAST(max(date_diff('day', data, CAST(arrived_at AS DATE))) FILTER (WHERE late) AS INTEGER)
         AS atraso_max_dias
FROM y GROUP BY ALL
"""

TOP_PRODUCTS_PER_STORE_SQL = """
SELECT cod_id_loja, CAST(posicao AS INTEGER) AS posicao, cod_id_produto, linhas FROM (
  SELECT cod_id_loja, cod_id_produto, count(*) AS linhas,
         row_number() OVER (PARTITION BY cod_id_loja ORDER BY count(*) DESC, cod_id_produto)
           AS posicao
  FROM receipt_lines WHERE cod_id_loja IS NOT NULL AND cod_id_produto IS NOT NULL
  GROUP BY cod_id_loja, cod_id_produto
) WHERE posicao <= 10
"""

TOP_PRODUCTS_PER_MONTH_SQL = "WITH x AS (" + _DATED_SQL.format(src="receipt_lines") + """),
s AS (
  SELECT CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
         cod_id_produto, CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS liquido
  FROM x WHERE data IS NOT NULL AND cod_id_produto IS NOT NULL GROUP BY ALL
)
SELECT ano, mes, CAST(posicao AS INTEGER) AS posicao, cod_id_produto, liquido FROM (
  SELECT *, row_number() OVER (PARTITION BY ano, mes
                               ORDER BY liquido DESC NULLS LAST, cod_id_produto) AS posicao
  FROM s
) WHERE posicao <= 10
"""
