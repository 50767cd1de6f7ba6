"""The six sales indicators and the top-customer operators.

Every indicator counts or sums enriched lines. Counts are sums of the fan-out
weight ``peso`` (see ``enrich.weighted_lines``), so a product or customer id
repeated in its master counts once per master row, as in the enriched table.
Distinct counts (receipts, products) are unaffected by fan-out and read the
repaired lines directly. Rankings state their NULL order and tie-breakers
explicitly: most first, then the lower id, the null id last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.dates import SALE_DATE_SQL, numbered_weekday, sale_date, weekday_name, weekday_number
from varejo.operators.enrich import ENRICHED_LINES_SQL, WEIGHT, repaired_lines
from varejo.schema import CUSTOMER, DAY, DISCOUNT, PRODUCT, RECEIPT

TOP_CUSTOMERS = 20


def best_selling_products(weighted: DataFrame) -> DataFrame:
    """Enriched lines per product (``qtd_vendas``), most sold first."""
    return (weighted.groupBy(PRODUCT).agg(F.sum(WEIGHT).alias("qtd_vendas"))
            .orderBy(F.desc("qtd_vendas"), F.asc_nulls_last(PRODUCT)))


def most_active_customers(weighted: DataFrame) -> DataFrame:
    """Enriched lines per customer (``qtd_compras``), the null id a group."""
    return (weighted.groupBy(CUSTOMER).agg(F.sum(WEIGHT).alias("qtd_compras"))
            .orderBy(F.desc("qtd_compras"), F.asc_nulls_last(CUSTOMER)))


def receipts_per_day(lines: DataFrame) -> DataFrame:
    """Distinct repaired receipt keys per stored sale date (``qtd_vendas``)."""
    return (repaired_lines(lines).groupBy(DAY)
            .agg(F.count_distinct(RECEIPT).alias("qtd_vendas"))
            .orderBy(F.asc_nulls_last(DAY)))


def distinct_products_per_day(lines: DataFrame) -> DataFrame:
    """Distinct non-null product ids per stored sale date."""
    return (repaired_lines(lines).groupBy(DAY)
            .agg(F.count_distinct(PRODUCT).alias("qtd_produtos_distintos"))
            .orderBy(F.asc_nulls_last(DAY)))


def most_discounted_products(weighted: DataFrame) -> DataFrame:
    """Exact sum of discount amounts per product; all-null sums are null and
    lead the ranking, then the largest totals."""
    return (weighted.groupBy(PRODUCT)
            .agg(F.sum(DISCOUNT).cast("decimal(28,4)").alias("total_desconto"))
            .orderBy(F.desc_nulls_first("total_desconto"), F.asc_nulls_last(PRODUCT)))


def top_customers(weighted: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``n`` customer groups with most enriched lines, ranked 1..n.

    Ties go to the lower id; the null group follows ids of equal count.
    """
    order = [F.desc("total_compras"), F.asc_nulls_last(CUSTOMER)]
    counts = weighted.groupBy(CUSTOMER).agg(F.sum(WEIGHT).alias("total_compras"))
    top = counts.orderBy(*order).limit(n)
    # Number the (at most n) selected groups: sort them as one array of structs
    # whose field order is the ranking order, then explode with positions.
    ranked = F.sort_array(F.collect_list(F.struct(
        (-F.col("total_compras")).alias("neg"), F.col(CUSTOMER).isNull().alias("null_id"),
        F.col(CUSTOMER).alias("id"), F.col("total_compras").alias("total"))))
    return (top.agg(ranked.alias("r")).select(F.posexplode("r").alias("pos", "e"))
            .select(F.col("e.id").alias(CUSTOMER), F.col("e.total").alias("total_compras"),
                    (F.col("pos") + 1).cast("int").alias("posicao")))


def top_customer_lines(enriched: DataFrame, top: DataFrame) -> DataFrame:
    """Enriched lines of the selected customers. Plain equality, so a selected
    null group matches nothing. The cohort has at most 20 ids, so it is
    broadcast."""
    cohort = F.broadcast(top.where(F.col(CUSTOMER).isNotNull()).select(CUSTOMER))
    return enriched.join(cohort, CUSTOMER, "left_semi").select(*enriched.columns)


def _dated(weighted: DataFrame) -> DataFrame:
    d = sale_date(F.col(DAY))
    return (weighted.withColumn("__d", d).where(F.col("__d").isNotNull())
            .withColumn("dia_semana_num", weekday_number(F.col("__d")))
            .withColumn("dia_semana", weekday_name(F.col("__d"))))


def customer_weekday_profile(weighted: DataFrame) -> DataFrame:
    """Enriched lines per customer and weekday; lines without a valid date are
    left out. The null customer is a group."""
    return (_dated(weighted).groupBy(CUSTOMER, "dia_semana_num", "dia_semana")
            .agg(F.sum(WEIGHT).alias("qtd"))
            .select(CUSTOMER, "dia_semana_num", "dia_semana", "qtd"))


def _best_weekday(profile: DataFrame) -> DataFrame:
    # Highest count wins; on a tie the earliest weekday from Monday.
    best = F.max(F.struct(F.col("qtd"), (-F.col("dia_semana_num")).alias("neg"),
                          F.col("dia_semana")))
    return (profile.groupBy(CUSTOMER)
            .agg(best.alias("b"), F.sum("qtd").alias("total"))
            .select(CUSTOMER, F.col("b.dia_semana").alias("melhor_dia_semana"),
                    F.col("b.qtd").alias("qtd"), "total"))


def customer_best_weekday_all(weighted: DataFrame) -> DataFrame:
    """For every non-null customer with a valid-dated line: the weekday with most
    lines (``qtd``) and the customer's valid-dated lines (``total``)."""
    profile = customer_weekday_profile(weighted.where(F.col(CUSTOMER).isNotNull()))
    return _best_weekday(profile)


def top_customers_best_weekday(weighted: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """The best weekday of each of the top ``n`` customers (a selected null group
    gives no row), ordered by that weekday's count, then id.

    One count per customer and weekday, undated lines included, gives both the
    ranking and the best weekday."""
    return best_weekday_of_top(weighted.groupBy(CUSTOMER, weekday_number(sale_date(F.col(DAY))).alias("numero"))
                               .agg(F.sum(WEIGHT).alias("qtd")), n)


def best_weekday_of_top(days: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """``top_customers_best_weekday`` from the lines (qtd) per customer and weekday (numero,
    null for undated lines)."""
    # Most lines first, then the earliest weekday, as one number: customers are then
    # added up as they come, which a maximum over structs would sort first.
    rank = F.col("qtd") * 8 - F.col("numero")
    top = (days.groupBy(CUSTOMER).agg(F.sum("qtd").alias("total"), F.max_by("numero", rank).alias("melhor"),
                                      F.max_by("qtd", rank).alias("qtd"))
           .orderBy(F.desc("total"), F.asc_nulls_last(CUSTOMER)).limit(n))
    return (top.where(F.col(CUSTOMER).isNotNull() & F.col("melhor").isNotNull())
            .select(CUSTOMER, numbered_weekday(F.col("melhor")).alias("melhor_dia_semana"), "qtd")
            .orderBy(F.desc("qtd"), F.asc(CUSTOMER)))


BEST_SELLING_PRODUCTS_SQL = ENRICHED_LINES_SQL + """
SELECT cod_id_produto, count(*) AS qtd_vendas FROM enriched GROUP BY cod_id_produto
ORDER BY qtd_vendas DESC, cod_id_produto ASC NULLS LAST
"""

MOST_ACTIVE_CUSTOMERS_SQL = ENRICHED_LINES_SQL + """
SELECT cod_id_cliente, count(*) AS qtd_compras FROM enriched GROUP BY cod_id_cliente
ORDER BY qtd_compras DESC, cod_id_cliente ASC NULLS LAST
"""

RECEIPTS_PER_DAY_SQL = ENRICHED_LINES_SQL + """
SELECT num_anomesdia, count(DISTINCT cod_id_venda_unico) AS qtd_vendas
FROM enriched GROUP BY num_anomesdia ORDER BY num_anomesdia ASC NULLS LAST
"""

DISTINCT_PRODUCTS_PER_DAY_SQL = ENRICHED_LINES_SQL + """
SELECT num_anomesdia, count(DISTINCT cod_id_produto) AS qtd_produtos_distintos
FROM enriched GROUP BY num_anomesdia ORDER BY num_anomesdia ASC NULLS LAST
"""

MOST_DISCOUNTED_PRODUCTS_SQL = ENRICHED_LINES_SQL + """
SELECT cod_id_produto, CAST(sum(val_valor_desconto) AS DECIMAL(28,4)) AS total_desconto
FROM enriched GROUP BY cod_id_produto
ORDER BY total_desconto DESC NULLS FIRST, cod_id_produto ASC NULLS LAST
"""

_TOP_SQL = """
, top AS (
  SELECT cod_id_cliente, count(*) AS total_compras,
         CAST(row_number() OVER (ORDER BY count(*) DESC, cod_id_cliente ASC NULLS LAST) AS INTEGER)
           AS posicao
  FROM enriched GROUP BY cod_id_cliente
  QUALIFY posicao <= 20
)
"""

TOP20_CUSTOMERS_SQL = ENRICHED_LINES_SQL + _TOP_SQL + """
SELECT cod_id_cliente, total_compras, posicao FROM top
"""

TOP_CUSTOMER_LINES_SQL = ENRICHED_LINES_SQL + _TOP_SQL + """
SELECT e.* FROM enriched e JOIN top t ON e.cod_id_cliente = t.cod_id_cliente
"""

_WEEKDAYS_SQL = """
, dated AS (
  SELECT *, """ + SALE_DATE_SQL.format(c="num_anomesdia") + """ AS d FROM enriched
), profile AS (
  SELECT cod_id_cliente, CAST(isodow(d) AS INTEGER) AS dia_semana_num, dayname(d) AS dia_semana,
         count(*) AS qtd
  FROM dated WHERE d IS NOT NULL GROUP BY ALL
), best AS (
  SELECT cod_id_cliente, dia_semana AS melhor_dia_semana, qtd,
         sum(qtd) OVER (PARTITION BY cod_id_cliente) AS total,
         row_number() OVER (PARTITION BY cod_id_cliente ORDER BY qtd DESC, dia_semana_num) AS rn
  FROM profile
)
"""

CUSTOMER_WEEKDAY_PROFILE_SQL = ENRICHED_LINES_SQL + _WEEKDAYS_SQL + """
SELECT cod_id_cliente, dia_semana_num, dia_semana, qtd FROM profile
"""

CUSTOMER_BEST_WEEKDAY_ALL_SQL = ENRICHED_LINES_SQL + _WEEKDAYS_SQL + """
SELECT cod_id_cliente, melhor_dia_semana, qtd, total FROM best
WHERE rn = 1 AND cod_id_cliente IS NOT NULL
"""

TOP_CUSTOMERS_BEST_WEEKDAY_SQL = ENRICHED_LINES_SQL + _TOP_SQL + _WEEKDAYS_SQL + """
SELECT b.cod_id_cliente, b.melhor_dia_semana, b.qtd FROM best b
JOIN top t ON b.cod_id_cliente = t.cod_id_cliente
WHERE b.rn = 1 ORDER BY b.qtd DESC, b.cod_id_cliente
"""
