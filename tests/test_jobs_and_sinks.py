"""Sinks, upserts, streams and the resumable nightly job."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import sys

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import feed_reference as ref
from varejo import jobs
from varejo.operators import enrich
from varejo.plans import nightly, upserts
from varejo.schema import SALES_COLUMNS
from varejo.sinks import documents, files
from varejo.sources import feeds
from varejo.sources.tables import RetailTables
from varejo.testing import diff, spark_rows

# The stand-in collection below travels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_id_list_csv_keeps_null_and_header(spark, scratch):
    ids = spark.createDataFrame([(1,), (None,)], "clientes_nao_encontrados bigint")
    files.write_id_list_csv(ids, f"{scratch}/a.csv")
    text = "".join(open(p).read() for p in glob.glob(f"{scratch}/a.csv/part-*"))
    assert text.splitlines()[0] == "clientes_nao_encontrados"
    assert '""' in text.splitlines()
    files.write_id_list_csv(ids.limit(0), f"{scratch}/b.csv")
    text = "".join(open(p).read() for p in glob.glob(f"{scratch}/b.csv/part-*"))
    assert text.strip() == "clientes_nao_encontrados"


class FolderCollection:
    """A stand-in document collection kept as JSON files in a folder the test made."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return self

    def delete_many(self, _filter):
        for p in glob.glob(os.path.join(self.folder, "*.json")):
            os.remove(p)

    def insert_many(self, docs):
        name = os.path.join(self.folder, f"{os.getpid()}-{id(docs)}-{len(os.listdir(self.folder))}.json")
        with open(name, "w") as fh:
            json.dump(docs, fh)

    def documents(self):
        out = []
        for p in glob.glob(os.path.join(self.folder, "*.json")):
            out.extend(json.load(open(p)))
        return out


def test_collection_refresh_replaces_documents(spark, odd, scratch):
    t = RetailTables.load(spark, odd)
    snapshot = enrich.customer_snapshot(t.lines, t.shoppers)
    coll = FolderCollection(scratch)
    for _ in range(2):
        documents.refresh_collection(snapshot, coll, batch_size=500)
    docs = coll.documents()
    assert all(set(d) == {"_id", "cod_id_cliente", "nom_nome"} for d in docs)
    assert sorted(((d["cod_id_cliente"], d["nom_nome"]) for d in docs), key=str) == \
        sorted(((r[0], r[1]) for r in snapshot.collect()), key=str)
    assert len(docs) == snapshot.count()
    assert len({d["_id"] for d in docs}) == len(docs)


def _delivered(base, dataset):
    rows = duckdb.sql(f"select archive, member, dataset, body, arrived_at "
                      f"from '{base}/feed_files.parquet'").fetchall()
    out = {}
    conv = {"integer": ref.to_integer, "measure": ref.to_measure, "text": ref.to_text}
    for archive, member, ds, body, arrived in set(rows):
        if ds != dataset:
            continue
        for pos, (names, vals) in enumerate(ref.records(member, body)):
            cells = {}
            for n, v in zip(names, vals):
                cells.setdefault(ref.norm_name(n), v)
            row = tuple(conv[k](cells.get(c)) for c, k in ref.DECLARED[dataset].items())
            if row[0] is None:
                continue
            order = (arrived, archive, member, pos)
            if row[0] not in out or order > out[row[0]][0]:
                out[row[0]] = (order, row)
    return {k: v[1] for k, v in out.items()}


@pytest.mark.parametrize("dataset,table,job", [
    ("clientes", "shoppers", jobs.customer_master_upsert),
    ("produtos", "products", jobs.product_master_upsert),
])
def test_master_upserts(spark, odd, dataset, table, job):
    winners = _delivered(odd, dataset)
    master = duckdb.sql(f"select * from '{odd}/{table}.parquet'").fetchall()
    expected = [r for r in master if r[0] is None or r[0] not in winners] + list(winners.values())
    gap = diff(spark_rows(job(spark, odd)), expected)
    assert not gap, gap


def test_receipt_merge_is_idempotent(spark, odd):
    lines = spark.read.parquet(f"{odd}/receipt_lines.parquet")
    once = upserts.merge_receipts(lines)
    twice = upserts.merge_receipts(lines, once)
    assert not diff(spark_rows(once), spark_rows(twice))


def test_stream_enrichment_equals_batch_after_restart(spark, odd):
    streamed = jobs.stream_enrich_sales(spark, odd)
    assert not diff(spark_rows(streamed), spark_rows(jobs.enrich_sales(spark, odd)))


def test_stream_feed_ingest_once_per_delivery(spark, odd):
    feed = spark.read.parquet(f"{odd}/feed_files.parquet")
    once = feed.dropDuplicates(["archive", "member", "body"])
    expected = feeds.ingest(once, "vendas")
    assert not diff(spark_rows(jobs.stream_feed_ingest(spark, odd)), spark_rows(expected))


@pytest.mark.parametrize("job", [
    jobs.stream_enrich_sales,
    jobs.stream_feed_ingest,
    jobs.stream_store_running_totals,
    jobs.stream_receipts_per_day,
])
def test_streams_read_tables_stored_in_several_files(spark, odd, scratch, job):
    for name in ("receipt_lines", "products", "shoppers", "feed_files"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert not diff(spark_rows(job(spark, scratch)), spark_rows(job(spark, odd)))


def test_nightly_resume_ends_as_a_clean_run(spark, odd, scratch):
    t = RetailTables.load(spark, odd)
    clean = nightly.publish(spark, t.lines, t.products, t.shoppers, f"{scratch}/clean",
                            nightly.NightlyOptions(quarantine=True))
    with pytest.raises(nightly.StopRequested):
        nightly.publish(spark, t.lines, t.products, t.shoppers, f"{scratch}/resumed",
                        nightly.NightlyOptions(quarantine=True, stop_after="colecao_clientes"))
    assert not os.path.exists(f"{scratch}/resumed/vendas_parquet")
    resumed = nightly.publish(spark, t.lines, t.products, t.shoppers, f"{scratch}/resumed",
                            nightly.NightlyOptions(quarantine=True))
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, resumed.collect()))


def test_nightly_stops_before_any_output_on_bad_keys(spark, odd, scratch):
    t = RetailTables.load(spark, odd)
    with pytest.raises(ValueError):
        nightly.publish(spark, t.lines, t.products, t.shoppers, f"{scratch}/strict",
                        nightly.NightlyOptions(quarantine=False))
    assert not os.path.exists(f"{scratch}/strict")


def test_nightly_from_deliveries(spark, small, scratch):
    feed = spark.read.parquet(f"{small}/feed_files.parquet")
    out = {r.saida: r.linhas for r in nightly.run(
        spark, feed, f"{scratch}/n", nightly.NightlyOptions(quarantine=True)).collect()}
    assert out["vendas_enriquecidas"] == out["vendas_parquet"]
    assert out["indicadores_sql/top20_melhor_dia_semana"] <= 20
    staged = spark.read.parquet(f"{scratch}/n/noites/*/vendas_enriquecidas")
    assert staged.where(F.col("cod_id_venda_unico").isNull()).count() == 0


def test_nights_add_up_and_load_each_member_once(spark, scratch):
    """Two nights into one folder; the second repeats the first one's member."""
    header = ";".join(c.upper() for c in SALES_COLUMNS)

    def member(name, day, *rows):
        body = "\n".join([header, *(";".join({"cod_id_loja": "1", "cod_id_venda_unico": f"1|{coupon}",
                                              "num_anomesdia": date}.get(c, "") for c in SALES_COLUMNS)
                                    for date, coupon in rows)])
        return ("vendas.zip", name, "vendas", body, dt.datetime(2024, 3, day))

    schema = "archive string, member string, dataset string, body string, arrived_at timestamp"
    first = [member("a.csv", 1, ("20240115", 1), ("20240220", 2))]
    second = [*first, member("a.csv", 2, ("20240115", 1), ("20240220", 2)), member("b.csv", 2, ("20240221", 3))]
    export = f"{scratch}/out/vendas_parquet"

    class Unreachable:
        def delete_all(self):
            raise ConnectionError("no answer")

    def coupons():
        return sorted(r[0] for r in spark.read.parquet(export).select("cod_id_venda_unico").collect())

    nightly.run(spark, spark.createDataFrame(first, schema), f"{scratch}/out")
    assert coupons() == ["1|1", "1|2"]
    january = sorted(os.listdir(f"{export}/ano=2024/mes=1"))
    with pytest.raises(Exception):  # fails inside a step, after the lines were staged
        nightly.run(spark, spark.createDataFrame(second, schema), f"{scratch}/out",
                    nightly.NightlyOptions(collection_factory=Unreachable))
    for _ in range(2):
        counts = {r.saida: r.linhas for r in nightly.run(
            spark, spark.createDataFrame(second, schema), f"{scratch}/out").collect()}
        assert coupons() == ["1|1", "1|2", "1|3"]
        assert counts["vendas_enriquecidas"] == counts["vendas_parquet"] == 3
    assert sorted(os.listdir(f"{export}/ano=2024/mes=1")) == january


def test_archives_round_trip(spark, small, scratch):
    import zipfile

    from varejo.sources.archives import read_archives

    feed = duckdb.sql(f"select archive, member, dataset, body from '{small}/feed_files.parquet'").fetchall()
    by_archive = {}
    for archive, member, dataset, body in feed:
        by_archive.setdefault(archive, {})[member] = body
    for archive, members in by_archive.items():
        with zipfile.ZipFile(os.path.join(scratch, archive), "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("pasta/", "")
            for member, body in members.items():
                z.writestr(member, body)
    got = {(r.archive, r.member, r.dataset, r.body) for r in read_archives(spark, scratch).collect()}
    assert got == {(a, m, d, b) for a, m, d, b in feed}
    from varejo.sources.archives import read_archive_members

    summary = {r.saida: r.linhas for r in nightly.run_archives(
        spark, scratch, f"{scratch}/noite", nightly.NightlyOptions(quarantine=True)).collect()}
    assert summary["vendas_enriquecidas"] == summary["vendas_parquet"] > 0
    members = read_archive_members(spark, scratch)
    assert members.rdd.getNumPartitions() == len({(a, m) for a, m, _, _ in feed})
    assert {(r.archive, r.member, r.dataset, r.body) for r in members.collect()} == got


def test_customer_master_history(spark, odd):
    rows = duckdb.sql(f"select archive, member, dataset, body, arrived_at "
                      f"from '{odd}/feed_files.parquet'").fetchall()
    versions = {}
    for archive, member, ds, body, arrived in set(rows):
        if ds != "clientes":
            continue
        for pos, (names, vals) in enumerate(ref.records(member, body)):
            cells = {}
            for n, v in zip(names, vals):
                cells.setdefault(ref.norm_name(n), v)
            cid = ref.to_integer(cells.get("COD_ID_CLIENTE"))
            if cid is not None:
                versions.setdefault(cid, []).append((arrived, archive, member, pos))
    got = {}
    for r in jobs.customer_master_history(spark, odd).collect():
        got.setdefault(r.cod_id_cliente, []).append(r)
    assert got.keys() == versions.keys()
    for cid, vs in versions.items():
        vs.sort()
        mine = sorted(got[cid], key=lambda r: r.versao)
        assert [r.versao for r in mine] == list(range(1, len(vs) + 1))
        assert mine[-1].valido_ate is None
        assert all(a.valido_ate == b.valido_de for a, b in zip(mine, mine[1:]))


def test_streams_resume_when_new_files_arrive(spark, odd, scratch):
    """Lines arrive as three files; the streams run, stop, and run again after
    two more files land. The sinks end equal to the batch results."""
    from varejo.streaming import sales_stream

    lines = spark.read.parquet(f"{odd}/receipt_lines.parquet")
    t = RetailTables.load(spark, odd)
    inbox = f"{scratch}/chegadas"
    cuts = ["2023-01-01", "2024-01-01"]
    parts = [lines.where(F.col("arrived_at") < cuts[0]),
             lines.where((F.col("arrived_at") >= cuts[0]) & (F.col("arrived_at") < cuts[1])),
             lines.where(F.col("arrived_at") >= cuts[1])]
    out, cp = f"{scratch}/saida", f"{scratch}/cp"

    def run():
        stream = sales_stream.read_stream(spark, inbox, lines.schema, max_files=1)
        queries = sales_stream.enrich_stream(stream, t.products, t.shoppers, out, cp,
                                             available_now=True)
        queries.append(sales_stream.store_totals_stream(
            sales_stream.read_stream(spark, inbox, lines.schema, max_files=1),
            f"{out}/totais", f"{cp}/totais", available_now=True))
        for q in queries:
            q.awaitTermination()

    parts[0].write.parquet(f"{inbox}/lote=1")
    run()
    parts[1].write.parquet(f"{inbox}/lote=2")
    parts[2].write.parquet(f"{inbox}/lote=3")
    run()
    run()
    got = spark.read.parquet(f"{out}/enriquecidas")
    assert not diff(spark_rows(got), spark_rows(jobs.enrich_sales(spark, odd)))
    totals = sales_stream.store_totals_result(spark, f"{out}/totais")
    assert not diff(spark_rows(totals), spark_rows(sales_stream.store_totals(lines)))


def test_report_csv_dialect_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 'a,"b"', None), (2, " lead", "x\ny")],
                               "id bigint, texto string, outro string")
    path = f"{scratch}/r.csv"
    for _ in range(2):  # a second write replaces the first
        files.write_report_csv(df.orderBy("id"), path)
    back = files.read_report_csv(spark, path, df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, 'a,"b"', None), (2, " lead", "x\ny")]
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{path}/part-*")))
    assert '"a,""b"""' in text


def test_json_collection_writes_explicit_nulls(spark, scratch):
    from varejo.plans import reports

    snap = spark.createDataFrame([(1, None), (None, "x")], "cod_id_cliente bigint, nom_nome string")
    reports.write_customer_collection(snap, f"{scratch}/c")
    docs = [json.loads(line) for p in glob.glob(f"{scratch}/c/part-*") for line in open(p)]
    assert sorted(docs, key=str) == sorted([{"cod_id_cliente": 1, "nom_nome": None},
                                            {"cod_id_cliente": None, "nom_nome": "x"}], key=str)
