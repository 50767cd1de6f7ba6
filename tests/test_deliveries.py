"""What becomes of delivered records, against a plain reading of the same members."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import tracemalloc
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from conftest import data_dir

from feed_reference import norm_name
from varejo import jobs
from varejo.plans import deliveries
from varejo.sources import feeds

FEED_SCHEMA = "archive string, member string, dataset string, body string, arrived_at timestamp"
T0 = dt.datetime(2024, 1, 2, 3, 4, 5)
NULL_TOKENS = {None, "", "NA", "N/A", "NULL", "null", "NaN", "None"}


def quote_left_open(body: str) -> bool:
    """Walks through the cells: a quote opens one only at its start."""
    inside, start = False, True
    k = 0
    while k < len(body):
        c = body[k]
        if inside and c == '"':
            if body[k + 1:k + 2] == '"':
                k += 1
            else:
                inside = False
        elif not inside and c == '"' and start:
            inside = True
        start = not inside and c in ";\r\n"
        k += 1
    return inside


def plain_outcome(member: str, dataset: str, body: str):
    """(unreadable, records, wide ones, records with malformed keys) of one body."""
    wide = 0
    if member.lower().endswith(".json"):
        try:
            found = json.loads(body.lstrip("\ufeff"))
        except ValueError:
            return 1, 0, 0, 0
        if isinstance(found, dict):
            columns = [dict(enumerate(c)) if isinstance(c, list) else c for c in found.values()]
            if any(not isinstance(c, dict) for c in columns) or len({len(c) for c in found.values() if isinstance(c, list)}) > 1:
                return 1, 0, 0, 0
            columns = [{int(k): v for k, v in c.items()} for c in columns]
            rows = [dict(zip(found, (c.get(k) for c in columns), strict=True)) for k in {k for c in columns for k in c}]
            names = list(found)
        elif isinstance(found, list) and all(isinstance(r, dict) for r in found):
            rows, names = found, list({n for r in found for n in r})
        else:
            return 1, 0, 0, 0
        rows = [{norm_name(k): v for k, v in r.items()} for r in rows]
    else:
        table = [r for r in csv.reader(io.StringIO(body, newline=""), delimiter=";") if r]
        if not table or quote_left_open(body):
            return 1, 0, 0, 0
        names = table[0]
        wide = sum(len(r) > len(names) for r in table[1:])
        rows = [dict(zip(map(norm_name, names), r, strict=False)) for r in table[1:]]
    if len({norm_name(n) for n in names}) < len(names):
        return 1, 0, 0, 0
    bad = 0
    if dataset == "vendas":
        keys = [r.get("COD_ID_VENDA_UNICO") for r in rows]
        bad = sum(k in NULL_TOKENS or "|" not in k for k in keys)
    return 0, len(rows), wide, bad


def plain_reconciliation(rows):
    deliveries_of = Counter((a, m, d) for a, m, d, *_ in rows)
    totals = {key: [0, 0, 0, 0] for key in deliveries_of}
    for archive, member, dataset, body in {r[:4] for r in rows}:
        for k, n in enumerate(plain_outcome(member, dataset, body)):
            totals[archive, member, dataset][k] += n
    return sorted((*key, n, *totals[key], totals[key][1] - totals[key][3]) for key, n in deliveries_of.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_matches_a_plain_reading(spark, folder):
    rows = duckdb.sql(f"select archive, member, dataset, body from '{data_dir(folder)}/feed_files.parquet'").fetchall()
    found = jobs.feed_load_reconciliation(spark, data_dir(folder))
    assert sorted(map(tuple, found.collect())) == plain_reconciliation(rows)


# Made-up deliveries, each broken in its own way or not at all.
HEADER = "COD_ID_LOJA;COD_ID_VENDA_UNICO"
BODIES = {
    "good.csv": f"{HEADER}\n1;1|1\n\n2;2|2\n", "wide.csv": f"{HEADER}\n1;1|1\n2;2|2;x\n3;3|3;x;;y\n4\n",
    "keys.csv": f"{HEADER}\n1;NA\n2;22\n3;3|3;x\n4;|\n5;7;x\n", "open.csv": f'{HEADER}\n1;1|1\n2;"2|2\n3;3|3\n',
    "closed.csv": f'{HEADER}\r\n1;"1|1 ""a""\r\n;b"\r\n2;2|"2', "empty.csv": "", "blank.csv": "\n\n", "header.csv": HEADER,
    "names.csv": 'COD_ID_LOJA; "cod_id_loja" ;COD_ID_VENDA_UNICO\n1;2;1|1\n', "list.json": '[{"COD_ID_VENDA_UNICO": "1|1"}, {"X": 1}, {}]',
    "cut.json": '[{"COD_ID_LOJA": 1', "columns.json": '\n{"COD_ID_LOJA": {"0": 1, "5": 2}, "COD_ID_VENDA_UNICO": ["1|1", "2|2"]}',
    "ragged.json": '{"COD_ID_LOJA": [1, 2], "COD_ID_VENDA_UNICO": ["1|1"]}', "numbers.json": "[1, 2]", "text.json": '"x"',
    "index.json": '{"COD_ID_LOJA": 5}', "twice.json": '[{"a": "1"}, {"A ": "2"}]', "none.json": "[]",
}


def made_up_feed(spark):
    rows = [("v.zip", name, "vendas", body, T0) for name, body in BODIES.items()]
    rows += [("c.zip", "wide.csv", "clientes", "COD_ID_CLIENTE\n1;2\n", T0), ("v.zip", "good.csv", "vendas", BODIES["good.csv"], T0 + dt.timedelta(1)),
             ("v.zip", "good.csv", "vendas", f"{HEADER}\n9;9\n", T0)]
    return rows, spark.createDataFrame(rows, FEED_SCHEMA)


def test_every_broken_member_is_accounted_for(spark, scratch):
    rows, feed = made_up_feed(spark)
    found = sorted(map(tuple, deliveries.reconcile(feed, scratch).collect()))
    assert found == plain_reconciliation(rows)
    rejects = Counter((r.member, r.rec, r.motivo, tuple(r.celulas or ())) for r in spark.read.parquet(f"{scratch}/rejeitados").collect())
    assert rejects["wide.csv", 2, "celulas_a_mais", ("x", "", "y")] == 1 and rejects["open.csv", None, "aspas_abertas", ()] == 1
    assert {m for m, rec, *_ in rejects if rec is None} == {"open.csv", "empty.csv", "blank.csv", "names.csv", "cut.json", "ragged.json",
                                                           "numbers.json", "text.json", "index.json", "twice.json"}
    assert sum(n for (_, rec, reason, _), n in rejects.items() if reason == "chave_invalida") == sum(r[7] for r in found)


def test_surplus_cells_load_without_them(spark):
    body = f"{HEADER}\n1;1|1\n2;2|2;x\n3;3|3;x;y;z\n"
    feed = spark.createDataFrame([("v.zip", "a.csv", "vendas", body, T0), ("v.zip", "a.csv", "vendas", body, T0 + dt.timedelta(9))], FEED_SCHEMA)
    found = feeds.ingest(feed, "vendas", fail_on_collision=True).collect()
    assert sorted((r.cod_id_loja, r.cod_id_venda_unico) for r in found) == [(1, "1|1"), (2, "2|2"), (3, "3|3")]


@pytest.mark.parametrize("name", ["open.csv", "names.csv", "cut.json", "ragged.json"])
def test_unreadable_sales_stop_the_ingest(spark, name):
    feed = spark.createDataFrame([("v.zip", name, "vendas", BODIES[name], T0)], FEED_SCHEMA)
    with pytest.raises(Exception, match=f"unreadable .* member: v.zip/{name}"):
        feeds.ingest(feed, "vendas", fail_on_collision=True).collect()


def test_header_check_reads_every_form(spark):
    bodies = {"a.json": '\n [{"COD_ID_PRODUTO": 1, "X": 2}]', "b.json": '{"COD_ID_PRODUTO": [1], "des_produto": ["x"]}',
              "c.csv": '\ufeff"COD_ID_PRODUTO" ;OBS\n1;2;3\n', "d.csv": ""}
    feed = spark.createDataFrame([("p.zip", m, "produtos", b, T0) for m, b in bodies.items()]
                                 + [("p.zip", "c.csv", "produtos", "OLD\n1", T0 - dt.timedelta(1))], FEED_SCHEMA)
    found = {r.member: (6 - len(r.faltando), r.extras, r.colisao) for r in feeds.header_check(feed).collect()}
    assert found == {"a.json": (1, ["X"], False), "b.json": (2, [], False), "c.csv": (1, ["OBS"], False), "d.csv": (0, [], False)}


def test_bodies_leave_their_batch_one_at_a_time():
    body = "COD_ID_LOJA;DES_SEXO_CLIENTE\n1;" + "x" * 500_000  # made up for the test
    batch = pa.RecordBatch.from_pydict({
        "archive": ["vendas_1.zip"] * 60, "member": [f"{k}.csv" for k in range(60)], "dataset": ["vendas"] * 60,
        "arrived_at": [dt.datetime(2024, 1, 1)] * 60, "body": [body] * 60})
    tracemalloc.start()
    try:
        found = sum(1 for _ in feeds.member_rows(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 120
    assert peak < 10_000_000
