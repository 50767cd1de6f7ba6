"""Approximate aggregates within their promised bounds, and the sample."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from varejo import jobs
from varejo.operators import sales


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_counts(spark, folder):
    from conftest import data_dir

    base = data_dir(folder)
    lines = spark.read.parquet(f"{base}/receipt_lines.parquet")
    exact_products = {r[0]: r[1] for r in lines.groupBy("num_anomesdia")
                      .agg(F.count_distinct("cod_id_produto")).collect()}
    exact_receipts = {r[0]: r[1] for r in jobs.receipts_per_day(spark, base).collect()}
    for job, exact in ((jobs.approx_distinct_products_per_day, exact_products),
                       (jobs.approx_receipts_per_day, exact_receipts)):
        got = {r[0]: r[1] for r in job(spark, base).collect()}
        assert got.keys() == exact.keys()
        for day, e in exact.items():
            if e < 100:
                assert got[day] == e
            else:
                assert abs(got[day] - e) <= 0.05 * e


def test_receipt_value_quantiles(spark, medium):
    lines = spark.read.parquet(f"{medium}/receipt_lines.parquet")
    values = {}
    for r in sales.receipt_values(lines).collect():
        values.setdefault(r.cod_id_loja, []).append(float(r.net))
    got = {r.cod_id_loja: r for r in jobs.approx_receipt_value_quantiles(spark, medium).collect()}
    assert got.keys() == values.keys()
    for store, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[store].cupons == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i for i, v in enumerate(vals) if v == got[store][col]]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_heavy_hitters(spark, medium):
    lines = spark.read.parquet(f"{medium}/receipt_lines.parquet")
    total = lines.count()
    counts = {r[0]: r[1] for r in lines.groupBy("cod_id_produto").count().collect() if r[0] is not None}
    got = {r.cod_id_produto: r.linhas for r in jobs.heavy_hitter_products(spark, medium).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(counts[p] >= 0.009 * total for p in got)
    assert all(counts[p] - 0.001 * total <= got[p] <= counts[p] for p in got)


def test_stratified_sample(spark, medium):
    first = jobs.stratified_line_sample(spark, medium)
    again = jobs.stratified_line_sample(spark, medium)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    lines = spark.read.parquet(f"{medium}/receipt_lines.parquet")
    per_store = {r[0]: r[1] for r in lines.groupBy("cod_id_loja").count().collect()}
    kept = {r[0]: r[1] for r in first.groupBy("cod_id_loja").count().collect()}
    for store, n in per_store.items():
        k = kept.get(store, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    assert first.columns == lines.columns


def test_sample_does_not_depend_on_file_splits(spark, medium):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    kept = sorted(map(str, jobs.stratified_line_sample(spark, medium).collect()))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
        assert sorted(map(str, jobs.stratified_line_sample(spark, medium).collect())) == kept
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
