"""Customer segments, the demand forecast and receipt anomaly scores checked
against brute force, and laws of the enriched table."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from varejo import jobs
from varejo.operators import enrich, modeling
from varejo.sources.tables import RetailTables
from varejo.testing import diff, spark_rows

LINE_SCHEMA = ("cod_id_loja bigint, num_anomesdia bigint, cod_id_cliente bigint, "
               "des_tipo_cliente string, des_sexo_cliente string, cod_id_venda_unico string, "
               "cod_id_produto bigint, val_valor_sem_desc decimal(18,4), "
               "val_valor_desconto decimal(18,4), val_valor_com_desc decimal(18,4), "
               "val_quantidade_kg decimal(18,4), arrived_at timestamp")


def test_enriched_rows_follow_the_fanout_law(spark, odd):
    t = RetailTables.load(spark, odd)
    weighted = enrich.weighted_lines(t.lines, t.products, t.shoppers)
    enriched = enrich.enrich_sales(t.lines, t.products, t.shoppers)
    total = weighted.agg(F.sum("peso")).first()[0]
    assert enriched.count() == total
    for job, col in ((jobs.best_selling_products, "qtd_vendas"), (jobs.most_active_customers, "qtd_compras")):
        assert job(spark, odd).agg(F.sum(col)).first()[0] == total


def test_repartitioning_changes_no_result(spark, odd):
    t = RetailTables.load(spark, odd)
    shuffled = t.lines.repartition(13, "cod_id_produto")
    for build in (lambda x: enrich.weighted_lines(x, t.products, t.shoppers).groupBy("cod_id_loja")
                  .agg(F.sum("val_valor_com_desc")),
                  lambda x: enrich.unresolved_customers(x, t.shoppers)):
        assert not diff(spark_rows(build(t.lines)), spark_rows(build(shuffled)))


def test_demand_forecast_weighs_the_whole_history(spark, medium):
    lines = duckdb.sql(f"select cod_id_loja, num_anomesdia, cod_id_produto "
                       f"from '{medium}/receipt_lines.parquet'").fetchall()
    products = duckdb.sql(f"select cod_id_produto, min(cod_id_categoria_produto) "
                          f"from '{medium}/products.parquet' group by 1").fetchall()
    category = dict(products)
    dated = []
    for store, day, product in lines:
        if store is None or day is None:
            continue
        try:
            d = dt.datetime.strptime(str(day), "%Y%m%d").date() if 10000101 <= day <= 99991231 else None
        except ValueError:
            d = None
        if d is not None:
            dated.append((store, category.get(product), d))
    latest = duckdb.sql(f"select max(arrived_at)::date from '{medium}/receipt_lines.parquet'").fetchall()[0][0]
    dated = [x for x in dated if x[2] <= latest]
    last = max(d for _, _, d in dated)
    weeks = (last - min(d for _, _, d in dated)).days // 7 + 1
    counts = defaultdict(float)
    for store, cat, d in dated:
        counts[(store, cat, d.isoweekday())] += 0.5 ** ((last - d).days // 7 / 8)
    series = {(s, c) for s, c, _ in counts}
    expected = {}
    for s, c in series:
        for k in range(1, 29):
            day = last + dt.timedelta(days=k)
            expected[(s, c, day)] = (
                counts.get((s, c, day.isoweekday()), 0) / sum(0.5 ** (w / 8) for w in range(weeks)))
    got = {(r.cod_id_loja, r.cod_id_categoria_produto, r.data): r.previsao
           for r in jobs.daily_demand_forecast(spark, medium).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - v) < 1e-9 for k, v in expected.items())


def test_segments_cover_every_customer_once(spark, medium):
    seg = jobs.customer_segments(spark, medium)
    rows = seg.collect()
    rfm = {r.cod_id_cliente: r for r in jobs.customer_rfm(spark, medium).collect()}
    assert {r.cod_id_cliente for r in rows} == set(rfm)
    assert len(rows) == len(rfm)
    assert {r.segmento for r in rows} <= set(range(modeling.SEGMENTS))
    for r in rows:
        ref = rfm[r.cod_id_cliente]
        assert (r.recencia_dias, r.frequencia) == (ref.recencia_dias, ref.frequencia)
        assert abs(r.valor - float(ref.valor or 0)) < 1e-6


def _line(store, day, key, net, gross, disc):
    # Made-up receipt lines for the test.
    return (store, day, 1, None, None, key, 1, Decimal(gross), Decimal(disc), Decimal(net), None,
            dt.datetime(2024, 1, 1))


def test_anomaly_scores_match_brute_force(spark):
    data = [_line(1, 20240101, f"1|{i}", str(10 + i % 3), str(10 + i % 3), "0") for i in range(20)]
    data += [_line(1, 20240101, "1|99", "500", "600", "100"), _line(1, 20240101, "1|99", "5", "5", "0")]
    lines = spark.createDataFrame(data, LINE_SCHEMA)
    got = {r.cupom: r for r in modeling.anomalous_receipts(lines).collect()}

    def median(xs):  # the lower middle value, as the approximate percentile returns it
        xs = sorted(xs)
        return xs[(len(xs) + 1) // 2 - 1]

    receipts = defaultdict(list)
    for row in data:
        receipts[row[5]].append(row)
    feats = {}
    for key, rows in receipts.items():
        net = float(sum(r[9] for r in rows))
        gross = float(sum(r[7] for r in rows))
        disc = float(sum(r[8] for r in rows))
        feats[key] = (math.copysign(math.log1p(abs(net)), net), float(len(rows)), disc / max(abs(gross), 0.01))
    for m in range(3):
        med = median([f[m] for f in feats.values()])
        mad = median([abs(f[m] - med) for f in feats.values()])
        for key, f in feats.items():
            z = abs(f[m] - med) / max(1.4826 * mad, (1, 3, 0.1)[m])
            feats[key] = feats[key] + (z,)
    for key, f in feats.items():
        assert abs(got[key].score - max(f[3:])) <= 1e-6 * max(1.0, max(f[3:]))
    assert got["1|99"].anomalo and not got["1|0"].anomalo


def test_ordinary_discounts_are_no_anomaly(spark):
    data = [_line(1, 20240101, f"1|{i}", "20", "20", "0") for i in range(20)]
    data += [_line(1, 20240101, "1|50", "18", "20", "2"), _line(1, 20240101, "1|51", "2", "20", "18")]
    flagged = modeling.anomalous_receipts(spark.createDataFrame(data, LINE_SCHEMA)).where("anomalo")
    assert [r.cupom for r in flagged.collect()] == ["1|51"]
