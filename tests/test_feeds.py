"""The delivered-member parser: edge cases, and agreement with a brute-force
single-process reader on the real feed tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

import feed_reference as ref
from varejo.sources import feeds
from varejo.testing import diff, spark_rows

FEED_SCHEMA = "archive string, member string, dataset string, body string, arrived_at timestamp"
T0 = dt.datetime(2024, 1, 2, 3, 4, 5)

# Made-up delivery members for the test: a CSV with a byte-order mark, padded,
# quoted and lower-case header names, CRLF line ends, a quoted field holding
# ';', '"' and a line break, an undeclared column and a missing declared one.
CSV_SALES = (
    "\ufeffcod_id_loja ; \"NUM_ANOMESDIA\";COD_ID_CLIENTE;DES_TIPO_CLIENTE;DES_SEXO_CLIENTE;"
    "COD_ID_VENDA_UNICO;COD_ID_PRODUTO;VAL_VALOR_SEM_DESC;VAL_VALOR_DESCONTO;VAL_VALOR_COM_DESC;OBS\r\n"
    "12.0;20240101;1e3;pf ;\"a;\"\"b\"\"\r\nc\";1|9;3000000000;1.23456;1,5;inf;x\r\n"
    "1.5;NA;abc;NULL;;2|9;12;;N/A;-0.5;\r\n"
)
JSON_ROWS = '[{"COD_ID_LOJA": 7, "NUM_ANOMESDIA": "20240102", "COD_ID_VENDA_UNICO": "7|1", ' \
            '"VAL_VALOR_COM_DESC": 10.5, "DES_SEXO_CLIENTE": null, "EXTRA": [1, 2]}]'
JSON_COLUMNS = '{"COD_ID_LOJA": {"0": 8, "1": "9.0"}, "COD_ID_VENDA_UNICO": {"0": "8|1", "1": "9|2"}}'
JSON_PRODUCTS = '[{"COD_ID_PRODUTO": "5", "COD_CODIGO_BARRAS": "007", "DES_PRODUTO": " Arroz "}]'


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame([
        ("vendas_1.zip", "vendas_01.csv", "vendas", CSV_SALES, T0),
        ("vendas_1.zip", "vendas_01.csv", "vendas", CSV_SALES, T0),  # a full repeat counts once
        ("vendas_1.zip", "vendas_02.json", "vendas", JSON_ROWS, T0),
        ("vendas_1.zip", "vendas_03.json", "vendas", JSON_COLUMNS, T0),
        ("produtos_1.zip", "produtos_01.json", "produtos", JSON_PRODUCTS, T0),
    ], FEED_SCHEMA)


def test_csv_edge_cases(feed):
    got = {r.cod_id_venda_unico: r for r in feeds.ingest(feed, "vendas").collect()}
    assert len(got) == 5
    a = got["1|9"]
    assert (a.cod_id_loja, a.num_anomesdia, a.cod_id_cliente, a.cod_id_produto) == (12, 20240101, 1000, 3000000000)
    assert a.des_tipo_cliente == "pf " and a.des_sexo_cliente == 'a;"b"\r\nc'
    assert a.val_valor_sem_desc == Decimal("1.2346")
    assert a.val_valor_desconto is None and a.val_valor_com_desc is None
    assert a.val_quantidade_kg is None
    b = got["2|9"]
    assert (b.cod_id_loja, b.num_anomesdia, b.cod_id_cliente, b.des_tipo_cliente) == (None, None, None, None)
    assert b.des_sexo_cliente is None and b.val_valor_com_desc == Decimal("-0.5000")


def test_json_shapes(feed):
    got = {r.cod_id_venda_unico: r for r in feeds.ingest(feed, "vendas").collect()}
    assert got["7|1"].cod_id_loja == 7 and got["7|1"].num_anomesdia == 20240102
    assert got["7|1"].val_valor_com_desc == Decimal("10.5000")
    assert (got["8|1"].cod_id_loja, got["9|2"].cod_id_loja) == (8, 9)


def test_barcodes_keep_leading_zeros(feed):
    row = feeds.ingest(feed, "produtos").first()
    assert (row.cod_id_produto, row.cod_codigo_barras, row.des_produto) == (5, "007", " Arroz ")


def test_header_check(feed):
    got = {r.member: r for r in feeds.header_check(feed).collect()}
    csv_member = got["vendas_01.csv"]
    assert csv_member.faltando == ["VAL_QUANTIDADE_KG"] and csv_member.extras == ["OBS"]
    assert csv_member.colisao is False
    assert got["vendas_02.json"].extras == ["EXTRA"]


def test_colliding_names_fail_the_sales_ingest(spark):
    bad = spark.createDataFrame([("v.zip", "v.csv", "vendas", "COD_ID_LOJA; cod_id_loja\n1;2\n", T0)],
                                FEED_SCHEMA)
    assert feeds.header_check(bad).first().colisao is True
    with pytest.raises(Exception):
        feeds.ingest(bad, "vendas", fail_on_collision=True).collect()


def test_value_audit(feed):
    got = {(r.dataset, r.coluna): r for r in feeds.value_audit(feed).collect()}
    loja = got[("vendas", "COD_ID_LOJA")]
    assert (loja.celulas, loja.nulos, loja.invalidos) == (5, 0, 1)
    kg = got.get(("vendas", "VAL_QUANTIDADE_KG"))
    assert kg is None
    sexo = got[("vendas", "DES_SEXO_CLIENTE")]
    assert (sexo.celulas, sexo.nulos, sexo.invalidos) == (3, 2, 0)


def test_duplicate_deliveries(spark):
    feed = spark.createDataFrame([
        ("a.zip", "m.csv", "vendas", "X\n1\n", T0),
        ("a.zip", "m.csv", "vendas", "X\n1\n", T0 + dt.timedelta(days=3)),
        ("a.zip", "n.csv", "vendas", "X\n1\n", T0),
    ], FEED_SCHEMA)
    rows = feeds.duplicate_deliveries(feed).collect()
    assert [(r.archive, r.member, r.copias) for r in rows] == [("a.zip", "m.csv", 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("dataset", ["vendas", "clientes", "produtos"])
def test_matches_brute_force_reader(spark, folder, dataset):
    from conftest import data_dir

    base = data_dir(folder)
    rows = duckdb.sql(f"select archive, member, dataset, body, arrived_at "
                      f"from '{base}/feed_files.parquet'").fetchall()
    got = spark_rows(feeds.ingest(spark.read.parquet(f"{base}/feed_files.parquet"), dataset))
    gap = diff(got, ref.ingest(rows, dataset))
    assert not gap, gap


def test_odd_bodies(spark):
    # Made-up deliveries: a CSV with only a header, an empty body, a nested value, a
    # body that starts with a newline, columns given as lists and a very long field.
    long = "x" * 200_000
    feed = spark.createDataFrame([
        ("v.zip", "b.csv", "vendas", "COD_ID_LOJA;COD_ID_VENDA_UNICO\r\n", T0),
        ("v.zip", "c.csv", "vendas", "", T0),
        ("v.zip", "d.json", "vendas", '[{"COD_ID_LOJA": 2, "COD_ID_VENDA_UNICO": {"x": [1]}}]', T0),
        ("v.zip", "e.json", "vendas", '\n [{"COD_ID_LOJA": 3, "COD_ID_VENDA_UNICO": "3|1"}]', T0),
        ("v.zip", "f.json", "vendas", '{"COD_ID_LOJA": [4, 5], "COD_ID_VENDA_UNICO": ["4|1", "5|1"]}', T0),
        ("v.zip", "g.csv", "vendas", f"COD_ID_LOJA;COD_ID_VENDA_UNICO\n6;{long};surplus\n", T0),
    ], FEED_SCHEMA)
    rows = feeds.ingest(feed, "vendas").collect()
    assert sorted((r.member, r.cod_id_loja, r.cod_id_venda_unico) for r in rows) == [
        ("d.json", 2, '{"x":[1]}'), ("e.json", 3, "3|1"), ("f.json", 4, "4|1"), ("f.json", 5, "5|1"), ("g.csv", 6, long)]


@pytest.mark.parametrize("body", ['[{"COD_ID_LOJA": 1, ', "not json"])
def test_unreadable_json_stops_the_job(spark, body):
    # A made-up truncated delivery.
    feed = spark.createDataFrame([("v.zip", "a.json", "vendas", body, T0)], FEED_SCHEMA)
    with pytest.raises(Exception, match="unreadable JSON member: v.zip/a.json"):
        feeds.ingest(feed, "vendas").collect()


def _feed_rows(base):
    return duckdb.sql(f"select archive, member, dataset, body, arrived_at "
                      f"from '{base}/feed_files.parquet'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_check_matches_brute_force(spark, folder):
    import json
    import re

    from conftest import data_dir

    base = data_dir(folder)
    expected = {}
    for archive, member, dataset, body, _ in _feed_rows(base):
        if member.lower().endswith(".json"):
            obj = json.loads(body.lstrip("\ufeff"))
            raw = list(dict.fromkeys(k for rec in obj for k in rec)) if isinstance(obj, list) else list(obj)
        else:
            raw = re.split(r"\r?\n", body, maxsplit=1)[0].split(";")
        names = [ref.norm_name(n) for n in raw]
        declared = set(ref.DECLARED[dataset])
        expected[(archive, member)] = (dataset, sorted(declared - set(names)),
                                       sorted(set(names) - declared), len(set(names)) < len(names))
    got = {(r.archive, r.member): (r.dataset, r.faltando, r.extras, r.colisao)
           for r in feeds.header_check(spark.read.parquet(f"{base}/feed_files.parquet")).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_audit_matches_brute_force(spark, folder):
    from collections import Counter

    from conftest import data_dir

    base = data_dir(folder)
    cells, nulls, bad = Counter(), Counter(), Counter()
    for archive, member, dataset, body, _ in set(_feed_rows(base)):
        for names, vals in ref.records(member, body):
            for n, v in zip(names, vals):
                col = ref.norm_name(n)
                kind = ref.DECLARED[dataset].get(col)
                if kind is None:
                    continue
                key = (dataset, col)
                cells[key] += 1
                if v is None or v in ref.NULL_TOKENS:
                    nulls[key] += 1
                elif kind == "integer" and ref.to_integer(v) is None:
                    bad[key] += 1
                elif kind == "measure" and ref.to_measure(v) is None:
                    bad[key] += 1
    expected = {k: (cells[k], nulls[k], bad[k]) for k in cells}
    got = {(r.dataset, r.coluna): (r.celulas, r.nulos, r.invalidos)
           for r in feeds.value_audit(spark.read.parquet(f"{base}/feed_files.parquet")).collect()}
    assert got == expected
