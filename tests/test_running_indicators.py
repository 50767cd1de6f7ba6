"""The running indicators against a full recomputation after every load."""

from __future__ import annotations

import pytest
from conftest import data_dir

from varejo import jobs
from varejo.operators import indicators
from varejo.plans import running_indicators
from varejo.testing import diff, duckdb_rows, spark_rows

# Indicator: its SQL over all lines, and where its rows have id, weekday and value.
FULL = {
    "produtos_mais_vendidos": (indicators.BEST_SELLING_PRODUCTS_SQL, 0, None, 1),
    "clientes_mais_compraram": (indicators.MOST_ACTIVE_CUSTOMERS_SQL, 0, None, 1),
    "vendas_por_dia": (indicators.RECEIPTS_PER_DAY_SQL, 0, None, 1),
    "produtos_distintos_por_dia": (indicators.DISTINCT_PRODUCTS_PER_DAY_SQL, 0, None, 1),
    "produtos_maior_desconto": (indicators.MOST_DISCOUNTED_PRODUCTS_SQL, 0, None, 1),
    "top20_melhor_dia_semana": (indicators.TOP_CUSTOMERS_BEST_WEEKDAY_SQL, 0, 1, 2),
}


def recomputed(base):
    """Every indicator computed from all lines that had arrived by the end of each load."""
    standing = {}
    for number, end in enumerate([*jobs.LOAD_ENDS, None], 1):
        arrived = f"(SELECT * FROM receipt_lines WHERE arrived_at < TIMESTAMPTZ '{end}')" if end else "receipt_lines"
        now = {}
        for name, (sql, key, weekday, value) in FULL.items():
            for row in duckdb_rows(sql.replace("FROM receipt_lines", f"FROM {arrived}"), base)[1]:
                shown = (None if weekday is None else row[weekday], row[value])
                before = standing.get((name, row[key]))
                now[name, row[key]] = (*shown, before[2] if before and before[:2] == shown else number)
        standing = now
    return [(*key, *row) for key, row in standing.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_equal_a_full_recomputation(spark, folder):
    found = spark_rows(jobs.incremental_indicators(spark, data_dir(folder)))
    assert {row[4] for row in found} == {1, 2, 3, 4}
    gap = diff(found, recomputed(data_dir(folder)))
    assert not gap, gap


def lines_of(spark, *rows):
    """Made-up lines (day, customer, receipt, product, discount)."""
    schema = ("num_anomesdia long, cod_id_cliente long, cod_id_venda_unico string, cod_id_produto long, "
              "val_valor_desconto decimal(18,4), cod_id_loja long")
    found = spark.createDataFrame([(*r[:4], None, 1) for r in rows], schema)
    for column in ("des_tipo_cliente", "des_sexo_cliente"):
        found = found.selectExpr("*", f"cast(null as string) {column}")
    for column in ("val_valor_sem_desc", "val_valor_com_desc", "val_quantidade_kg"):
        found = found.selectExpr("*", f"cast(null as decimal(18,4)) {column}")
    return found.selectExpr("*", "timestamp'2024-01-01' arrived_at")


def test_a_repeated_load_changes_nothing(spark, scratch):
    products = spark.createDataFrame([(7, "rice"), (7, "rice 1 kg")], "cod_id_produto long, des_produto string")
    shoppers = spark.createDataFrame([(5, "Ana")], "cod_id_cliente long, nom_nome string")
    first = lines_of(spark, (20240101, 5, "1|1", 7), (20240101, None, "1|2", None), (None, 5, "1|3", 8), (20240101, 5, None, 7))
    second = lines_of(spark, (20240101, 5, "9|1", 7), (20240102, 5, "1|4", 8))
    for lines, number in ((first, 1), (first, 1), (second, 2), (second, 2), (first.limit(0), 3)):
        report = running_indicators.load(lines, products, shoppers, number, scratch)
    found = {(r.indicador, r.id): (r.dia_semana, r.valor, r.carga) for r in report.collect()}
    # The receipt 1|1 came with both loads, its second line under a wrong store.
    assert found["vendas_por_dia", 20240101] == (None, 2, 1)
    assert found["vendas_por_dia", 20240102] == (None, 1, 2)
    assert found["produtos_mais_vendidos", 7] == (None, 4, 2)
    assert found["produtos_mais_vendidos", None] == (None, 1, 1)
    assert found["produtos_maior_desconto", 7] == (None, None, 1)
    assert found["clientes_mais_compraram", 5] == (None, 6, 2)
    assert found["top20_melhor_dia_semana", 5][1:] == (4, 2)
    assert spark.read.parquet(f"{scratch}/quarentena").count() == 1
