"""What stores sell together and what they live on: basket sizes and ABC classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.functions.dates import SALE_DATE_SQL, sale_date
from varejo.operators.enrich import REPAIRED_LINES_SQL, repaired_lines
from varejo.schema import DAY, NET, PRODUCT, RECEIPT, STORE

#: Percent of a store's net sales held by its A products, and by A and B together.
A_PERCENT, B_PERCENT = 80, 95
#: The sales lines that one task groups, so that its memory doesn't grow with their number.
LINES_PER_TASK = 250_000
#: The most tasks among which the products of one receipt are dealt out.
RECEIPT_PARTS = 64


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Receipts per store, month and size, sizes being distinct products
    (``produtos``) and lines (``linhas``).

    A receipt counts once, at its smallest store id and in the month of its
    earliest real date; either is null where it has none.
    """
    store, date = F.min(STORE).alias(STORE), F.min("data").alias("data")
    tasks = lines.count() // LINES_PER_TASK + 1
    # Dealing a huge receipt out by its products spreads it over many tasks.
    by_product = (repaired_lines(lines)
                  .select(STORE, RECEIPT, PRODUCT, sale_date(F.col(DAY)).alias("data"),
                          F.pmod(F.hash(PRODUCT), F.lit(RECEIPT_PARTS)).alias("parte"))
                  .repartition(tasks, RECEIPT, "parte").groupBy(RECEIPT, "parte", PRODUCT)
                  .agg(F.count(F.lit(1)).alias("linhas"), store, date))
    parts = by_product.groupBy(RECEIPT, "parte").agg(
        F.count(PRODUCT).alias("produtos"), F.sum("linhas").alias("linhas"), store, date)
    receipts = parts.repartition(tasks, RECEIPT).groupBy(RECEIPT).agg(
        F.sum("produtos").alias("produtos"), F.sum("linhas").alias("linhas"), store, date)
    sizes = F.create_map(F.lit("produtos"), F.col("produtos"), F.lit("linhas"), F.col("linhas"))
    return (receipts.select(STORE, F.year("data").alias("ano"), F.month("data").alias("mes"),
                            F.explode(sizes).alias("medida", "tamanho"))
            .groupBy(STORE, "ano", "mes", "medida", "tamanho").agg(F.count(F.lit(1)).alias("cupons")))


def product_abc_classes(lines: DataFrame) -> DataFrame:
    """Each store's products by net sales, with their running share and class.

    A product is A while those before it hold less than 80% of the store's positive
    net sales, B below 95%, else C; one without positive sales is always C.
    """
    net = (lines.where(F.col(STORE).isNotNull() & F.col(PRODUCT).isNotNull()).groupBy(STORE, PRODUCT)
           .agg(F.coalesce(F.sum(NET), F.lit(0)).cast("decimal(28,4)").alias("liquido")))
    # The windows run over one row per product of a store, which the catalogue bounds.
    ranked = Window.partitionBy(STORE).orderBy(F.desc("liquido"), PRODUCT)
    gain = F.greatest("liquido", F.lit(0).cast("decimal(28,4)"))
    shares = net.select(
        "*", F.row_number().over(ranked).cast("long").alias("posicao"),
        F.sum(gain).over(ranked.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(30,4)").alias("ate"),
        F.sum(gain).over(Window.partitionBy(STORE)).cast("decimal(30,4)").alias("total"))
    before = (F.col("ate") - F.col("liquido")) * 100
    total = F.col("total")
    return shares.select(
        STORE, PRODUCT, "posicao", "liquido",
        F.when(total > 0, F.col("ate").cast("double") / total.cast("double")).alias("acumulado"),
        F.when(F.col("liquido") <= 0, "C").when(before < total * A_PERCENT, "A")
        .when(before < total * B_PERCENT, "B").otherwise("C").alias("classe"))


# Reference SQL (DuckDB over receipt_lines).
BASKET_SIZE_DISTRIBUTION_SQL = REPAIRED_LINES_SQL + """,
r AS (SELECT min(cod_id_loja) AS cod_id_loja, min(""" + SALE_DATE_SQL.format(c="num_anomesdia") + """) AS data,
             count(DISTINCT cod_id_produto) AS produtos, count(*) AS linhas
      FROM repaired GROUP BY cod_id_venda_unico),
s AS (SELECT *, 'produtos' AS medida, produtos AS tamanho FROM r
      UNION ALL SELECT *, 'linhas', linhas FROM r)
SELECT cod_id_loja, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes, medida, tamanho,
       count(*) AS cupons
FROM s GROUP BY ALL
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH n AS (SELECT cod_id_loja, cod_id_produto,
                  CAST(sum(coalesce(val_valor_com_desc, 0)) AS DECIMAL(28,4)) AS liquido
           FROM receipt_lines WHERE cod_id_loja IS NOT NULL AND cod_id_produto IS NOT NULL GROUP BY ALL),
w AS (SELECT *, row_number() OVER o AS posicao,
             sum(greatest(liquido, 0)) OVER (o ROWS UNBOUNDED PRECEDING) AS ate,
             sum(greatest(liquido, 0)) OVER (PARTITION BY cod_id_loja) AS total
      FROM n WINDOW o AS (PARTITION BY cod_id_loja ORDER BY liquido DESC, cod_id_produto))
SELECT cod_id_loja, cod_id_produto, posicao, liquido,
       CASE WHEN total > 0 THEN CAST(ate AS DOUBLE) / CAST(total AS DOUBLE) END AS acumulado,
       CASE WHEN liquido <= 0 THEN 'C' WHEN (ate - liquido) * 100 < total * 80 THEN 'A'
            WHEN (ate - liquido) * 100 < total * 95 THEN 'B' ELSE 'C' END AS classe
FROM w
"""
