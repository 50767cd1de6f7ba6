"""Plan shape: built-in expressions only, pruned scans, bounded broadcasts,
and the small API helpers."""

from __future__ import annotations

import glob
import re

from pyspark.sql import functions as F

from varejo import jobs
from varejo.functions.dates import sale_date
from varejo.operators import assortment, enrich, indicators
from varejo.plans import reports
from varejo.sinks import files
from varejo.sources import feeds
from varejo.sources.tables import RetailTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _indicator_plans(spark, base):
    t = RetailTables.load(spark, base)
    w = enrich.weighted_lines(t.lines, t.products, t.shoppers)
    return {
        "enrich_sales": enrich.enrich_sales(t.lines, t.products, t.shoppers),
        "best_selling_products": indicators.best_selling_products(w),
        "most_active_customers": indicators.most_active_customers(w),
        "receipts_per_day": indicators.receipts_per_day(t.lines),
        "distinct_products_per_day": indicators.distinct_products_per_day(t.lines),
        "most_discounted_products": indicators.most_discounted_products(w),
        "top_customers_best_weekday": indicators.top_customers_best_weekday(w),
        "monthly_store_revenue": jobs.monthly_store_revenue(spark, base),
        "customer_rfm": jobs.customer_rfm(spark, base),
    }


def test_indicators_and_enrichment_run_without_python(spark, small):
    for name, df in _indicator_plans(spark, small).items():
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_text(_indicator_plans(spark, small)["receipts_per_day"])
    assert "ReadSchema: struct<cod_id_loja:bigint,num_anomesdia:bigint,cod_id_venda_unico:string>" in plan
    assert "PushedFilters: [IsNotNull(cod_id_venda_unico)]" in plan
    dated = plan_text(jobs.late_arrival_report(spark, small))
    assert "GreaterThanOrEqual(num_anomesdia,10000101)" in dated


def test_small_masters_are_broadcast(spark, small):
    plan = plan_text(_indicator_plans(spark, small)["enrich_sales"])
    assert "BroadcastHashJoin" in plan


def test_large_masters_are_not_broadcast(spark, small):
    spark.conf.set("varejo.broadcast.maxBytes", "0")
    try:
        t = RetailTables.load(spark, small)
        plan = plan_text(enrich.enrich_sales(t.lines, t.products, t.shoppers))
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    finally:
        spark.conf.unset("varejo.broadcast.maxBytes")


def test_clean_and_enrich(spark, small):
    t = RetailTables.load(spark, small)
    enriched, lists = enrich.clean_and_enrich(t.lines, t.products, t.shoppers)
    assert enriched.count() == jobs.enrich_sales(spark, small).count()
    assert set(lists) == {"clientes_nao_encontrados", "produtos_nao_encontrados"}
    assert lists["clientes_nao_encontrados"].count() == jobs.unresolved_customers(spark, small).count()


def test_ingest_all(spark, small):
    frames = feeds.ingest_all(spark.read.parquet(f"{small}/feed_files.parquet"))
    assert set(frames) == {"vendas", "clientes", "produtos"}
    assert frames["vendas"].columns[0] == "cod_id_loja"


def test_named_reports_and_query_csv(spark, small, scratch):
    t = RetailTables.load(spark, small)
    t.lines.createOrReplaceTempView("receipt_lines")
    files.export_named_reports({"a": t.products.limit(3)}, f"{scratch}/rel")
    files.query_to_csv(spark, "SELECT count(*) AS n FROM receipt_lines", f"{scratch}/q.csv")
    text = "".join(open(p).read() for p in glob.glob(f"{scratch}/q.csv/part-*"))
    assert text.splitlines() == ["n", str(t.lines.count())]
    assert glob.glob(f"{scratch}/rel_a.csv/part-*")


def test_command_line_lists_every_job():
    from varejo.__main__ import available_jobs

    names = set(available_jobs())
    assert {"enrich_sales", "archive_etl_run", "stream_enrich_sales", "frequent_itemsets"} <= names
    assert len(names) >= 70


def test_cluster_conf_sizes_partitions():
    from varejo.session import cluster_conf

    small = cluster_conf(64)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = cluster_conf(8000, 100 * 2**40)
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert int(cluster_conf(1000, 2**40)["spark.sql.shuffle.partitions"]) == 3000
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 2**20)


def test_command_line_run_writes_output(spark, small, scratch):
    from varejo.__main__ import main

    out = f"{scratch}/cli"
    assert main(["run", "receipt_key_violations", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.receipt_key_violations(spark, small).count()


def test_command_line_publishes_where_asked(spark, small, scratch):
    from varejo.__main__ import main

    try:
        assert main(["run", "receipts_per_day", small, "--publish-to", f"{scratch}/published"]) == 0
    finally:
        spark.conf.unset("varejo.output.dir")
    assert glob.glob(f"{scratch}/published/indicadores_sql-*/vendas_por_dia.csv/part-*")


def test_counts_for_large_masters_shuffle_groups_only(spark, small):
    spark.conf.set("varejo.broadcast.maxBytes", "0")
    try:
        t = RetailTables.load(spark, small)
        plan = plan_text(enrich.weighted_lines(t.lines, t.products, t.shoppers, ["cod_id_cliente"]))
    finally:
        spark.conf.unset("varejo.broadcast.maxBytes")
    assert "ReadSchema: struct<cod_id_cliente:bigint,cod_id_venda_unico:string,cod_id_produto:bigint>" in plan
    lines_scan = plan.index("cod_id_venda_unico:string")
    above = plan[:lines_scan]  # the nearest exchange over the lines already follows a partial sum
    assert above.rindex("partial_sum") > above.rindex("Exchange")


def test_only_lines_with_repeated_hashes_are_compared(spark, odd):
    from varejo.operators import quality

    lines = spark.read.parquet(f"{odd}/receipt_lines.parquet")
    found = quality.duplicate_sale_lines(lines.unionByName(lines.limit(5)))
    assert found.count() >= 1
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_basket_sizes_take_more_tasks_for_more_lines(spark, small, monkeypatch):
    lines = RetailTables.load(spark, small).lines
    monkeypatch.setattr(assortment, "LINES_PER_TASK", lines.count() // 50)
    plan = plan_text(assortment.basket_size_distribution(lines))
    assert len(re.findall(r"hashpartitioning\(cod_id_venda_unico#\d+(?:, parte#\d+)?, 51\)", plan)) == 2


def test_sale_dates_are_read_without_parsing_text(spark):
    days = [None, 0, 9991231, 20240229, 20230229, 20240100, 20240132, 20241301, 20240010, 10000101, 99991231, 2**62]
    found = spark.createDataFrame([(d,) for d in days], "day long").select("day", sale_date(F.col("day")).alias("date"))
    assert "gettimestamp" not in plan_text(found)
    assert {r.day: str(r.date) for r in found.collect() if r.date} == {
        20240229: "2024-02-29", 10000101: "1000-01-01", 99991231: "9999-12-31"}


def test_best_weekdays_add_up_customers_without_sorting_them(spark, small):
    assert "SortAggregate" not in plan_text(_indicator_plans(spark, small)["top_customers_best_weekday"])


def test_the_month_of_a_line_is_worked_out_once(spark, small):
    t = RetailTables.load(spark, small)
    plan = plan_text(reports.in_months_of(enrich.enrich_sales(t.lines, t.products, t.shoppers), t.lines))
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and not any("trunc(" in line for line in joins)
