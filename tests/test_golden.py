"""The eight-line golden fixture: every expected value was worked out by hand,
including row order, NULL order and tie-breaks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from varejo.operators import enrich, indicators
from varejo.plans import reports
from varejo.schema import LINE_COLUMNS

LINE_SCHEMA = ("cod_id_loja bigint, num_anomesdia bigint, cod_id_cliente bigint, "
               "des_tipo_cliente string, des_sexo_cliente string, cod_id_venda_unico string, "
               "cod_id_produto bigint, val_valor_sem_desc decimal(18,4), "
               "val_valor_desconto decimal(18,4), val_valor_com_desc decimal(18,4), "
               "val_quantidade_kg decimal(18,4), arrived_at timestamp")

T0 = dt.datetime(2024, 3, 1)


def _line(store, day, customer, key, product, discount):
    d = None if discount is None else Decimal(discount)
    return (store, day, customer, None, None, key, product, None, d, None, None, T0)


# store, date, customer, receipt key, product, discount ("1,50" in the delivery
# is not a number, so its discount is null).
SALES = [
    _line(1, 20240101, 10, "1|100", 500, "1.00"),
    _line(1, 20240101, 10, "9|100", 501, "0.50"),
    _line(2, 20240101, 11, "2|100", 502, "2.00"),
    _line(1, 20240102, 10, "01|101|A", 999, None),
    _line(2, 20240229, 11, "2|102", 500, "0.00"),
    _line(2, 20240229, 99, "|103", 500, "0.25"),
    _line(1, 20231231, None, "1|", 501, "0.25"),
    _line(1, 20231231, 12, "1|104", 503, "4.00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame(SALES, LINE_SCHEMA)
    shoppers = spark.createDataFrame(
        [(10, "PF", "Ana", "F", None), (11, "PF", "Bruno", "M", None), (12, "PF", None, "F", None),
         (13, "PF", "Caio", "M", None)],
        "cod_id_cliente bigint, des_tipo_cliente string, nom_nome string, "
        "des_sexo_cliente string, dat_data_nascimento string")
    products = spark.createDataFrame(
        [(500, 1, None, "Arroz", "KG", None), (501, 1, None, "Feijão", "KG", None),
         (502, 1, None, None, "UN", None), (503, 2, None, "Café A", "UN", None),
         (503, 2, None, "Café B", "UN", None)],
        "cod_id_produto bigint, cod_id_categoria_produto bigint, arr_categorias_produto string, "
        "des_produto string, des_unidade string, cod_codigo_barras string")
    return lines, products, shoppers


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_repaired_keys_in_input_order(tables):
    lines, _, _ = tables
    got = [r[0] for r in enrich.repaired_lines(lines).select("cod_id_venda_unico").collect()]
    assert got == ["1|100", "1|100", "2|100", "1|101|A", "2|102", "2|103", "1|", "1|104"]


def test_enrichment_fans_out_repeated_product(tables):
    assert enrich.enrich_sales(*tables).count() == 9


def test_unresolved_ids(tables):
    lines, products, shoppers = tables
    assert sorted(rows(enrich.unresolved_customers(lines, shoppers)), key=str) == \
        sorted([(12,), (99,), (None,)], key=str)
    assert sorted(rows(enrich.unresolved_products(lines, products))) == [(502,), (999,)]


def test_indicators_in_written_order(tables):
    lines, products, shoppers = tables
    w = enrich.weighted_lines(lines, products, shoppers)
    assert rows(indicators.best_selling_products(w)) == [(500, 3), (501, 2), (503, 2), (502, 1), (999, 1)]
    assert rows(indicators.most_active_customers(w)) == [(10, 3), (11, 2), (12, 2), (99, 1), (None, 1)]
    assert rows(indicators.receipts_per_day(lines)) == [
        (20231231, 2), (20240101, 2), (20240102, 1), (20240229, 2)]
    assert rows(indicators.distinct_products_per_day(lines)) == [
        (20231231, 2), (20240101, 3), (20240102, 1), (20240229, 1)]
    assert rows(indicators.most_discounted_products(w)) == [
        (999, None), (503, Decimal("8.0000")), (502, Decimal("2.0000")),
        (500, Decimal("1.2500")), (501, Decimal("0.7500"))]
    assert rows(indicators.top_customers_best_weekday(w)) == [
        (10, "Monday", 2), (12, "Sunday", 2), (11, "Monday", 1), (99, "Thursday", 1)]


def test_customer_snapshot(tables):
    lines, _, shoppers = tables
    assert sorted(rows(enrich.customer_snapshot(lines, shoppers)), key=str) == sorted(
        [(10, "Ana"), (11, "Bruno"), (12, None), (99, None), (None, None)], key=str)


def test_month_partitions(spark, tables, scratch):
    path = f"{scratch}/vendas_parquet"
    reports.export_months(enrich.enrich_sales(*tables), path)
    back = reports.read_months(spark, path).groupBy("ano", "mes").count().orderBy("ano", "mes")
    assert rows(back) == [(2023, 12, 3), (2024, 1, 4), (2024, 2, 2)]


def test_second_export_replaces_only_its_months(spark, tables, scratch):
    path = f"{scratch}/vendas_parquet"
    enriched = enrich.enrich_sales(*tables)
    reports.export_months(enriched, path)
    reports.export_months(enriched.where(F.col("num_anomesdia") == 20240229).limit(1), path)
    back = reports.read_months(spark, path).groupBy("ano", "mes").count().orderBy("ano", "mes")
    assert rows(back) == [(2023, 12, 3), (2024, 1, 4), (2024, 2, 1)]


def test_null_date_goes_to_default_partition(spark, scratch):
    df = spark.createDataFrame([_line(1, 20230229, 1, "1|1", 1, "0"), _line(1, None, 1, "1|2", 1, "0")],
                               LINE_SCHEMA)
    empty = spark.createDataFrame([], "cod_id_produto bigint, des_produto string")
    nobody = spark.createDataFrame([], "cod_id_cliente bigint, nom_nome string")
    path = f"{scratch}/p"
    reports.export_months(enrich.enrich_sales(df, empty, nobody), path)
    back = reports.read_months(spark, path)
    assert back.where(F.col("ano").isNull() & F.col("mes").isNull() & F.col("dia").isNull()).count() == 2


def test_malformed_key_stops_or_is_quarantined(spark):
    df = spark.createDataFrame([_line(1, 20240101, 1, "100", 1, "0"), _line(1, 20240101, 1, None, 1, "0"),
                                _line(1, 20240101, 1, "1|1", 1, "0")], LINE_SCHEMA)
    with pytest.raises(ValueError):
        enrich.assert_no_key_violations(df)
    assert sorted(r.motivo for r in enrich.key_violations(df).collect()) == ["null", "sem_separador"]
    assert enrich.repaired_lines(df).count() == 1


def test_null_store_keeps_key_and_null_ids_match(spark):
    df = spark.createDataFrame([_line(None, 20240101, None, "7|55", None, "0")], LINE_SCHEMA)
    products = spark.createDataFrame([(None, "sem id")], "cod_id_produto bigint, des_produto string")
    shoppers = spark.createDataFrame([(None, "anon")], "cod_id_cliente bigint, nom_nome string")
    out = enrich.enrich_sales(df, products, shoppers).first()
    assert (out.cod_id_venda_unico, out.des_produto, out.nom_nome) == ("7|55", "sem id", "anon")


def test_tie_across_rank_20_keeps_lowest_ids(spark):
    data = [_line(1, 20240101, c, f"1|{c}", 1, "0") for c in range(100, 125)]
    lines = spark.createDataFrame(data, LINE_SCHEMA)
    none_p = spark.createDataFrame([], "cod_id_produto bigint, des_produto string, cod_id_categoria_produto bigint")
    none_c = spark.createDataFrame([], "cod_id_cliente bigint, nom_nome string")
    top = indicators.top_customers(enrich.weighted_lines(lines, none_p, none_c))
    assert [r.cod_id_cliente for r in top.orderBy("posicao").collect()] == list(range(100, 120))


keys = st.text(alphabet="0123456789|A ", min_size=0, max_size=12)


@settings(max_examples=40, deadline=None)
@given(store=st.one_of(st.none(), st.integers(0, 999)), key=st.one_of(st.none(), keys))
def test_repair_is_idempotent_and_keeps_the_tail(spark, store, key):
    df = spark.createDataFrame([_line(store, 20240101, 1, key, 1, "0")], LINE_SCHEMA)
    once = enrich.key_repair_report(df).first()
    if key is None or "|" not in key:
        assert once.repaired is None and once.corrigido is None
        return
    assert once.repaired[once.repaired.index("|"):] == key[key.index("|"):]
    twice = enrich.key_repair_report(df.withColumn("cod_id_venda_unico", F.lit(once.repaired))).first()
    assert twice.repaired == once.repaired
    assert twice.corrigido is False


def test_line_columns_constant():
    assert LINE_COLUMNS[-1] == "arrived_at" and len(LINE_COLUMNS) == 12


def test_split_join_equals_broadcast_join(spark, odd):
    from varejo.operators.joins import left_join_null_safe, split_left_join
    from varejo.testing import diff, spark_rows

    lines = spark.read.parquet(f"{odd}/receipt_lines.parquet").select(
        "cod_id_cliente", "cod_id_venda_unico", "val_valor_com_desc")
    shoppers = spark.read.parquet(f"{odd}/shoppers.parquet").select("cod_id_cliente", "nom_nome")
    plain = left_join_null_safe(lines, shoppers, "cod_id_cliente")
    split = [split_left_join(lines, shoppers, "cod_id_cliente", most=n) for n in (1, 7)]
    forced = left_join_null_safe(lines, shoppers, "cod_id_cliente", limit=0)
    assert not any(diff(spark_rows(plain), spark_rows(df)) for df in split)
    assert not diff(spark_rows(plain), spark_rows(forced))


def test_hot_key_detection_finds_the_counter_sale_account(spark, medium):
    from varejo.operators.joins import hot_keys, split_left_join

    lines = spark.read.parquet(f"{medium}/receipt_lines.parquet").select("cod_id_cliente", "cod_id_venda_unico")
    assert hot_keys(lines, "cod_id_cliente", most=1) == [1000]
    shoppers = spark.read.parquet(f"{medium}/shoppers.parquet").select("cod_id_cliente", "nom_nome")
    joined = split_left_join(lines, shoppers, "cod_id_cliente", most=1)
    assert joined.count() == lines.join(shoppers, lines["cod_id_cliente"].eqNullSafe(shoppers["cod_id_cliente"]),
                                        "left").count()


def test_hot_keys_count_null_as_a_key(spark):
    from varejo.operators.joins import hot_keys, split_left_join

    lines = spark.createDataFrame([(None, 1), (None, 2), (5, 3), (6, 4)], "id long, line int")
    names = spark.createDataFrame([(None, "none"), (5, "a"), (5, "b")], "id long, name string")
    assert hot_keys(lines, "id", most=1) == [None]
    for most in (1, 2, 10):
        joined = split_left_join(lines, names, "id", most)
        assert sorted(map(tuple, joined.select("line", "name").collect())) == [
            (1, "none"), (2, "none"), (3, "a"), (3, "b"), (4, None)]


def test_indicators_do_not_depend_on_the_broadcast_limit(spark, tables, odd):
    from varejo import jobs
    from varejo.testing import diff, spark_rows

    checked = (jobs.sales_per_year_month, jobs.customer_weekday_profile, jobs.top20_customers,
               jobs.dimension_key_duplicates, jobs.enrichment_fanout)
    expected = [spark_rows(job(spark, odd)) for job in checked]
    spark.conf.set("varejo.broadcast.maxBytes", "0")
    try:
        test_indicators_in_written_order(tables)
        for job, known in zip(checked, expected, strict=True):
            assert not diff(known, spark_rows(job(spark, odd)))
    finally:
        spark.conf.unset("varejo.broadcast.maxBytes")


def test_published_indicators_come_back_in_order(spark, medium):
    from varejo import jobs

    counts = [row.qtd_compras for row in jobs.most_active_customers(spark, medium).collect()]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) > 10
