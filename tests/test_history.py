"""Enrichment with the masters of a moment, against masters rebuilt for every line."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from conftest import data_dir

import feed_reference as ref
from varejo import jobs
from varejo.operators import history
from varejo.schema import LINE_COLUMNS
from varejo.testing import diff, spark_rows


def delivered(base, dataset, name):
    """(arrival, archive, member, position, id, name) of every delivered record with an id."""
    rows = duckdb.sql(f"select archive, member, dataset, body, arrived_at from '{base}/feed_files.parquet'").fetchall()
    out = []
    for archive, member, of, body, arrived in set(rows):
        for k, (names, values) in enumerate(ref.records(member, body) if of == dataset else ()):
            cells = dict(zip(map(ref.norm_name, names), values, strict=False))
            key = ref.to_integer(cells.get(next(iter(ref.DECLARED[dataset]))))
            if key is not None:
                out.append((arrived, archive, member, k, key, ref.to_text(cells.get(name))))
    return sorted(out, key=lambda r: r[:4])


def names_at(original, sent, moment):
    known = [r[-1] for r in sent if r[0] <= moment]
    return known[-1:] or original or [None]


@pytest.mark.parametrize("folder,limit", [("sf0.001", None), ("odd", None), ("odd", "0")])
def test_names_are_those_of_the_lines_arrival(spark, folder, limit):
    base = data_dir(folder)
    masters = []
    for dataset, table, key, name in (("produtos", "products", "cod_id_produto", "des_produto"), ("clientes", "shoppers", "cod_id_cliente", "nom_nome")):
        original, sent = {}, {}
        for k, n in duckdb.sql(f"select {key}, {name} from '{base}/{table}.parquet'").fetchall():
            original.setdefault(k, []).append(n)
        for r in delivered(base, dataset, name.upper()):
            sent.setdefault(r[4], []).append(r)
        masters.append((original, sent))
    expected = []
    for line in duckdb.sql(f"select {', '.join(LINE_COLUMNS)} from '{base}/receipt_lines.parquet'").fetchall():
        store, receipt, moment = line[0], line[5], line[-1]
        if receipt is None or "|" not in receipt:
            continue
        fixed = receipt if store is None else f"{store}|{receipt.split('|', 1)[1]}"
        product, customer = (names_at(original.get(line[k]), sent.get(line[k], []), moment)
                             for (original, sent), k in zip(masters, (6, 2), strict=True))
        expected += [(*line[:5], fixed, *line[6:-1], p, c, moment) for p in product for c in customer]
    if limit is not None:
        spark.conf.set("varejo.broadcast.maxBytes", limit)
    try:
        gap = diff(spark_rows(jobs.sales_as_of_enrichment(spark, base)), expected)
    finally:
        spark.conf.unset("varejo.broadcast.maxBytes")
    assert not gap, gap


def test_history_keeps_changes_only(spark):
    """Made-up deliveries: the second repeats the first name, two arrive together."""
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    sent = [(day[1], "a", "m", 0, 7, "one"), (day[2], "a", "m", 0, 7, "one"), (day[3], "b", "m", 0, 7, None), (day[3], "a", "m", 9, 7, "lost"),
            (day[4], "a", "m", 0, None, "no id")]
    delivered = spark.createDataFrame(sent, "arrived_at timestamp, archive string, member string, rec long, id long, name string")
    master = spark.createDataFrame([(7, "old"), (7, "older"), (8, "kept")], "id long, name string")
    past = history.master_history(master, delivered, "id", "name")
    assert sum(len(r.versions or ()) for r in past.collect()) == 3
    lines = spark.createDataFrame([(7, d) for d in day] + [(8, day[0]), (9, day[0])], "id long, arrived_at timestamp")
    found = history.with_name_at(lines, past, "id", "name", lines["arrived_at"])
    assert sorted(((r.id, r.arrived_at.day, r.name) for r in found.collect()), key=str) == sorted([
        (7, 1, "old"), (7, 1, "older"), (7, 2, "one"), (7, 3, "one"), (7, 4, None), (7, 5, None), (8, 1, "kept"), (9, 1, None)], key=str)
