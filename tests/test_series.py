"""The nightly series against a plain replay of the nights, and with nights repeated."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from conftest import data_dir
from test_history import delivered, names_at

import feed_reference as ref
from varejo import jobs
from varejo.plans import nightly
from varejo.schema import SALES_COLUMNS
from varejo.testing import diff, spark_rows


def month_of(day):
    try:
        return (dt.datetime.strptime(str(day), "%Y%m%d") if len(str(day)) == 8 else None).timetuple()[:2]
    except (ValueError, AttributeError):
        return None, None


def replay(base):
    """The export after loading the nights one by one."""
    feed = duckdb.sql(f"select archive, member, dataset, body, arrived_at from '{base}/feed_files.parquet'").fetchall()
    masters = []
    for dataset, table, key, name in (("produtos", "products", "cod_id_produto", "des_produto"), ("clientes", "shoppers", "cod_id_cliente", "nom_nome")):
        original, sent = {}, {}
        for k, n in duckdb.sql(f"select {key}, {name} from '{base}/{table}.parquet'").fetchall():
            original.setdefault(k, []).append(n)
        for r in delivered(base, dataset, name.upper()):
            sent.setdefault(r[4], []).append(r)
        masters.append((original, sent))
    seen, months, export = set(), {}, {}
    for night in sorted({r[4].astimezone(dt.timezone.utc).date() for r in feed}):
        end = dt.datetime.combine(night, dt.time.max, dt.timezone.utc)
        new = {r[:4] for r in feed if r[2] == "vendas" and r[4].astimezone(dt.timezone.utc).date() == night} - seen
        seen |= new
        gained = set()
        for row in ref.ingest([(*r, None) for r in new], "vendas"):
            months.setdefault(month_of(row[3]), []).append(row[2:])
            gained.add(month_of(row[3]))
        for month in gained:
            export[month] = []
            for line in months[month]:
                store, receipt = line[0], line[5]
                if receipt is None or "|" not in receipt:
                    continue
                fixed = receipt if store is None else f"{store}|{receipt.split('|', 1)[1]}"
                product, customer = (names_at(original.get(line[k]), sent.get(line[k], []), end)
                                     for (original, sent), k in zip(masters, (6, 2), strict=True))
                export[month] += [(*line[:5], fixed, *line[6:], p, c, *month, night) for p in product for c in customer]
    return [row for rows in export.values() for row in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_series_equals_a_replay_of_the_nights(spark, folder):
    gap = diff(spark_rows(jobs.archive_nightly_series(spark, data_dir(folder))), replay(data_dir(folder)))
    assert not gap, gap


# Made-up deliveries of three nights: sales of two months, some of them sent again, and names that change.
HEADER = ";".join(c.upper() for c in SALES_COLUMNS)
SCHEMA = "archive string, member string, dataset string, body string, arrived_at timestamp"


def sales(name, day, *lines):
    body = "\n".join([HEADER, *(f"1;{date};5;;;1|{coupon};7;;;;" for date, coupon in lines)])
    return ("v.zip", name, "vendas", body, dt.datetime(2024, 3, day, 1))


def names(day, name):
    return ("c.zip", f"{day}.csv", "clientes", f"COD_ID_CLIENTE;NOM_NOME\n5;{name}", dt.datetime(2024, 3, day, 2))


FIRST = sales("a.csv", 1, ("20240115", 1), ("20240220", 2), ("0", 9))
FEED = [FIRST, names(1, "Ana"), (*sales("b.csv", 2, ("20240221", 3)),), (*FIRST[:4], dt.datetime(2024, 3, 2)), names(2, "Bia"), names(3, "Caio"),
        (*FIRST[:4], dt.datetime(2024, 3, 3))]


def tables(spark):
    return (spark.createDataFrame(FEED, SCHEMA), spark.createDataFrame([(5, "old")], "cod_id_cliente long, nom_nome string"),
            spark.createDataFrame([(7, "rice")], "cod_id_produto long, des_produto string"))


EXPECTED = [("1|1", "Ana", 1, 1), ("1|2", "Bia", 2, 2), ("1|3", "Bia", 2, 2), ("1|9", "Ana", None, 1)]


def test_nightly_job_counts_no_line_twice_after_a_failure(spark, scratch):
    """Night A fails after its lines were stored, night B runs, and A is repeated."""
    a = spark.createDataFrame(FEED[:2], SCHEMA)
    b = spark.createDataFrame(FEED[:5], SCHEMA)
    options = nightly.NightlyOptions(stop_after=nightly.STAGED)
    with pytest.raises(nightly.StopRequested):
        nightly.run(spark, a, scratch, options)
    for feed in (b, a, b):
        counts = {r.saida: r.linhas for r in nightly.run(spark, feed, scratch).collect()}
        assert counts["vendas_enriquecidas"] == counts["vendas_parquet"] == 4
