"""The six sales indicators, kept current load after load.

A load reads its own sales lines and what the load before it kept, never older lines:

* sums per product, and per customer and weekday, are added to the kept sums;
* receipts and products of a day count once however many loads bring them, so the
  (day, receipt) and (day, product) pairs seen so far are kept, and a load looks up its
  own among those of the days it touches.

Loads are numbered from 1. What load n writes depends only on its lines and on what the
loads before it wrote, so repeating it, also after it failed midway, changes nothing.
Lines with a malformed receipt key go to ``quarentena`` and count nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.dates import sale_date, weekday_number
from varejo.operators.enrich import WEIGHT, key_violations, repaired_lines, weighted_lines
from varejo.operators.indicators import best_weekday_of_top
from varejo.schema import CUSTOMER, DAY, DISCOUNT, PRODUCT, RECEIPT

REPORT = ["indicador", "id", "dia_semana", "valor"]


def load(lines: DataFrame, products: DataFrame, shoppers: DataFrame, number: int, out_dir: str) -> DataFrame:
    """Add load ``number`` to the indicators under ``out_dir`` and return them.

    Each row of the result is one row of an indicator: ``id`` is its product, customer or
    stored sale date, ``valor`` its count or total, and ``carga`` the load since which it
    has stood there unchanged. An id that a master repeats counts as often as the master
    had it at the time of the load.
    """
    _write(key_violations(lines), out_dir, "quarentena", number)
    by_product = (weighted_lines(lines, products, shoppers, [PRODUCT, DISCOUNT]).groupBy(PRODUCT)
                  .agg(F.sum(WEIGHT).alias("linhas"), F.sum(DISCOUNT).cast("decimal(38,4)").alias("desconto")))
    by_weekday = (weighted_lines(lines, products, shoppers, [CUSTOMER, DAY])
                  .groupBy(CUSTOMER, weekday_number(sale_date(F.col(DAY))).alias("numero"))
                  .agg(F.sum(WEIGHT).alias("qtd")))
    sold = _added(by_product, [PRODUCT], out_dir, "produtos", number)
    bought = _added(by_weekday, [CUSTOMER, "numero"], out_dir, "clientes", number)
    receipts = _added(_new_per_day(lines, RECEIPT, out_dir, number), [DAY], out_dir, "recibos_por_dia", number)
    assortment = _added(_new_per_day(lines, PRODUCT, out_dir, number), [DAY], out_dir, "produtos_por_dia", number)
    customers = bought.groupBy(CUSTOMER).agg(F.sum("qtd").alias("qtd"))
    now = (_rows("produtos_mais_vendidos", sold, PRODUCT, "linhas")
           .unionByName(_rows("produtos_maior_desconto", sold, PRODUCT, "desconto"))
           .unionByName(_rows("clientes_mais_compraram", customers, CUSTOMER, "qtd"))
           .unionByName(_rows("vendas_por_dia", receipts, DAY, "n"))
           .unionByName(_rows("produtos_distintos_por_dia", assortment, DAY, "n"))
           .unionByName(_rows("top20_melhor_dia_semana", best_weekday_of_top(bought), CUSTOMER, "qtd", "melhor_dia_semana")))
    return _write(_since(now, number, out_dir), out_dir, "indicadores", number)


def _write(rows: DataFrame, out_dir: str, name: str, number: int) -> DataFrame:
    path = f"{out_dir}/{name}/carga={number}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _added(new: DataFrame, keys: list[str], out_dir: str, name: str, number: int) -> DataFrame:
    """The load's sums per ``keys`` added to those of the loads before it."""
    if number > 1:
        before = new.sparkSession.read.parquet(f"{out_dir}/{name}/carga={number - 1}").select(*new.columns)
        sums = [F.sum(c).cast(new.schema[c].dataType).alias(c) for c in new.columns if c not in keys]
        new = new.unionByName(before).groupBy(*keys).agg(*sums)
    return _write(new, out_dir, name, number)


def _new_per_day(lines: DataFrame, column: str, out_dir: str, number: int) -> DataFrame:
    """Per sale date of the load, how many values of ``column`` no earlier load had on it."""
    name = f"vistos/{column}"
    pairs = repaired_lines(lines).select(DAY, column).distinct()
    if number > 1:
        first, last = lines.agg(F.min(DAY), F.max(DAY)).first()
        seen = (lines.sparkSession.read.parquet(f"{out_dir}/{name}").where(F.col("carga") < number)
                .where(F.col(DAY).between(first, last) | F.col(DAY).isNull())
                .select(F.col(DAY).alias("__day"), F.col(column).alias("__value")))
        pairs = pairs.join(seen, F.col(DAY).eqNullSafe(F.col("__day")) & F.col(column).eqNullSafe(F.col("__value")), "left_anti")
    # In the order of days: a later load skips the pages of days it has no lines of.
    new = _write(pairs.sortWithinPartitions(DAY), out_dir, name, number)
    return new.groupBy(DAY).agg(F.count(column).alias("n"))


def _rows(indicator: str, found: DataFrame, key: str, value: str, weekday: str | None = None) -> DataFrame:
    return found.select(F.lit(indicator).alias("indicador"), F.col(key).cast("long").alias("id"),
                        (F.col(weekday) if weekday else F.lit(None).cast("string")).alias("dia_semana"),
                        F.col(value).cast("decimal(28,4)").alias("valor"))


def _since(now: DataFrame, number: int, out_dir: str) -> DataFrame:
    """``now`` with the load since which each row has stood in the report."""
    this = F.lit(number).cast("int")
    if number == 1:
        return now.withColumn("carga", this)
    before = now.sparkSession.read.parquet(f"{out_dir}/indicadores/carga={number - 1}").alias("before")
    same = F.lit(True)
    for column in REPORT:
        same = same & F.col(f"now.{column}").eqNullSafe(F.col(f"before.{column}"))
    return (now.alias("now").join(before, same, "left")
            .select(*[f"now.{c}" for c in REPORT], F.coalesce("before.carga", this).alias("carga")))
