"""Runnable jobs: each takes a session and the folder holding the tables
(``receipt_lines``, ``shoppers``, ``products``, ``feed_files`` as Parquet) and
returns the job's result as a DataFrame.

Jobs that publish to a sink write under a fresh folder inside the shared working
folder (``spark.checkpoint.dir``) and return what the sink holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.operators import (assortment, baskets, customers, enrich, graph, history, identity, indicators,
                              modeling, quality, recommendations, sales, sketches)
from varejo.plans import deliveries, nightly, publication, reports, running_indicators, series, upserts
from varejo.schema import CUSTOMER, CUSTOMER_NAME, DAY, DISCOUNT, NET, PRODUCT, PRODUCT_NAME
from varejo.session import new_run_dir
from varejo.sinks import files
from varejo.sources import feeds
from varejo.sources.tables import RetailTables, read_feed_files
from varejo.streaming import sales_stream


def _tables(spark: SparkSession, base_dir: str) -> RetailTables:
    return RetailTables.load(spark, base_dir)


def _weighted(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return enrich.weighted_lines(t.lines, t.products, t.shoppers, columns)


# --- cleaning and enrichment -------------------------------------------------

def _kept(spark: SparkSession, lines: DataFrame, enriched: DataFrame, name: str) -> DataFrame:
    """Write the quarantined lines and the enriched ones, and return the latter."""
    out = new_run_dir(spark, name)
    enrich.key_violations(lines).write.parquet(f"{out}/quarentena")
    enriched.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def enrich_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines with repaired keys, product description and customer name. Both the
    enriched lines and those quarantined for their keys are kept as tables."""
    t = _tables(spark, base_dir)
    return _kept(spark, t.lines, enrich.enrich_sales(t.lines, t.products, t.shoppers), "vendas_enriquecidas")


def sales_as_of_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched sales lines with the names in force when each line arrived."""
    t = _tables(spark, base_dir)
    feed = read_feed_files(spark, base_dir)
    products = history.master_history(t.products, feeds.ingest_with_order(feed, "produtos"), PRODUCT, PRODUCT_NAME)
    shoppers = history.master_history(t.shoppers, feeds.ingest_with_order(feed, "clientes"), CUSTOMER, CUSTOMER_NAME)
    return _kept(spark, t.lines, history.enrich_as_of(t.lines, products, shoppers), "vendas_com_nomes_da_epoca")


def receipt_key_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line's original and repaired receipt key, and whether repair changed it."""
    return enrich.key_repair_report(_tables(spark, base_dir).lines)


def receipt_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose receipt key is missing or has no pipe, with the reason."""
    return enrich.key_violations(_tables(spark, base_dir).lines)


def unresolved_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids of enriched lines that have no customer name."""
    t = _tables(spark, base_dir)
    return enrich.unresolved_customers(t.lines, t.shoppers)


def unresolved_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids of enriched lines that have no product description."""
    t = _tables(spark, base_dir)
    return enrich.unresolved_products(t.lines, t.products)


# --- the six indicators and the top customers --------------------------------
# Each indicator job writes its report as an ordered CSV folder with a header,
# named as the published report, and returns the rows read back from it, in
# the report's order.

def _published(spark: SparkSession, report: str, df: DataFrame) -> DataFrame:
    path = f"{new_run_dir(spark, 'indicadores_sql')}/{report}.csv"
    files.write_report_csv(df, path)
    return files.in_written_order(files.read_report_csv(spark, path, df.schema))


def best_selling_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched lines per product, most sold first (published as a CSV report)."""
    return _published(spark, "produtos_mais_vendidos",
                      indicators.best_selling_products(_weighted(spark, base_dir, PRODUCT)))


def most_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched lines per customer, most active first (published as a CSV report)."""
    return _published(spark, "clientes_mais_compraram",
                      indicators.most_active_customers(_weighted(spark, base_dir, CUSTOMER)))


def receipts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct repaired receipts per stored sale date (published as a CSV report)."""
    return _published(spark, "vendas_por_dia",
                      indicators.receipts_per_day(_tables(spark, base_dir).lines))


def distinct_products_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products sold per stored sale date (published as a CSV report)."""
    return _published(spark, "produtos_distintos_por_dia",
                      indicators.distinct_products_per_day(_tables(spark, base_dir).lines))


def most_discounted_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact discount totals per product, all-null totals first (published as a CSV report)."""
    return _published(spark, "produtos_maior_desconto",
                      indicators.most_discounted_products(_weighted(spark, base_dir, PRODUCT, DISCOUNT)))


def top20_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 customer groups with most enriched lines, ranked."""
    return indicators.top_customers(_weighted(spark, base_dir, CUSTOMER))


def top_customer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched lines of the 20 most active customers."""
    t = _tables(spark, base_dir)
    top = indicators.top_customers(_weighted(spark, base_dir, CUSTOMER))
    return indicators.top_customer_lines(enrich.enrich_sales(t.lines, t.products, t.shoppers), top)


def top_customers_best_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best weekday of each of the 20 most active customers (published as a CSV report)."""
    return _published(spark, "top20_melhor_dia_semana",
                      indicators.top_customers_best_weekday(_weighted(spark, base_dir, CUSTOMER, DAY)))


def customer_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched lines per customer and weekday."""
    return indicators.customer_weekday_profile(_weighted(spark, base_dir, CUSTOMER, DAY))


def customer_best_weekday_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best weekday and valid-dated line total of every customer."""
    return indicators.customer_best_weekday_all(_weighted(spark, base_dir, CUSTOMER, DAY))


# --- sales analytics ----------------------------------------------------------

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tables(spark, base_dir).lines


def sales_per_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched lines and net amount per year and month of sale."""
    return sales.sales_per_year_month(_weighted(spark, base_dir, DAY, NET))


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross, discount, net, quantity and lines per sale date."""
    return sales.daily_revenue(_lines(spark, base_dir))


def monthly_store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net amount, lines and receipts per store and month."""
    return sales.monthly_store_revenue(_lines(spark, base_dir))


def receipt_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct products, amounts and quantity per repaired receipt."""
    return sales.receipt_totals(_lines(spark, base_dir))


def average_ticket_by_store_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts and mean receipt value per store and month."""
    return sales.average_ticket_by_store_month(_lines(spark, base_dir))


def category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, net amount and quantity per product category and month."""
    t = _tables(spark, base_dir)
    return sales.category_sales(t.lines, t.products)


def weekday_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts, lines and net amount per store and weekday."""
    return sales.weekday_sales_profile(_lines(spark, base_dir))


def store_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's daily net amount and its change from the previous selling day."""
    return sales.store_day_over_day(_lines(spark, base_dir))


def cumulative_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net amount per store with its running total through the year."""
    return sales.cumulative_monthly_revenue(_lines(spark, base_dir))


def customer_type_sex_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and net amount by customer type and sex as recorded on the sale."""
    return sales.customer_type_sex_mix(_lines(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines arriving more than 48 hours after their sale date, per store and month."""
    return sales.late_arrival_report(_lines(spark, base_dir))


def top_products_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with most lines in each store."""
    return sales.top_products_per_store(_lines(spark, base_dir))


def top_products_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the highest net amount in each month."""
    return sales.top_products_per_month(_lines(spark, base_dir))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts per number of distinct products and of lines, per store and month."""
    return assortment.basket_size_distribution(_lines(spark, base_dir))


def product_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's products classed A, B or C by their part in its net sales."""
    return assortment.product_abc_classes(_lines(spark, base_dir))


# --- customers ------------------------------------------------------------------

def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and value of every customer."""
    return customers.customer_rfm(_lines(spark, base_dir))


def customer_interpurchase_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between consecutive purchase dates of each customer."""
    return customers.customer_interpurchase_gaps(_lines(spark, base_dir))


def new_vs_returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time and returning customers per month."""
    return customers.new_vs_returning_customers(_lines(spark, base_dir))


def customer_churn_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers away for more than three times their median gap between purchases."""
    return customers.customer_churn_flags(_lines(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-purchase month who still buy in each later month."""
    return customers.customer_cohort_retention(_lines(spark, base_dir))


# --- data quality -----------------------------------------------------------------

def invalid_sale_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per stored sale date that is missing or not a real date."""
    return quality.invalid_sale_dates(_lines(spark, base_dir))


def amount_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines breaking the amount rules, per rule, store and date."""
    return quality.amount_consistency_check(_lines(spark, base_dir))


def duplicate_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines delivered more than once with all values equal."""
    return quality.duplicate_sale_lines(_lines(spark, base_dir))


def store_key_repair_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each store's lines per month whose receipt key needed repair."""
    return quality.store_key_repair_rate(_lines(spark, base_dir))


def return_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return lines, their receipts and the amount returned per store and month."""
    return quality.return_lines_report(_lines(spark, base_dir))


def customer_master_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer master rows breaking each quality rule."""
    return quality.customer_master_quality(_tables(spark, base_dir).shoppers)


def product_master_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product master rows breaking each quality rule."""
    return quality.product_master_quality(_tables(spark, base_dir).products)


def dimension_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master ids on more than one row, with their names and sales lines."""
    t = _tables(spark, base_dir)
    return quality.dimension_key_duplicates(t.lines, t.shoppers, t.products)


def enrichment_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extra enriched lines created by each repeated master id."""
    t = _tables(spark, base_dir)
    return quality.enrichment_fanout(t.lines, t.shoppers, t.products)


def sale_master_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose recorded customer type or sex differs from the customer master."""
    t = _tables(spark, base_dir)
    return quality.sale_master_mismatch(t.lines, t.shoppers)


def barcode_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Barcodes carried by more than one product id."""
    return quality.barcode_conflicts(_tables(spark, base_dir).products)


def product_category_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product row and listed category."""
    return quality.product_category_list(_tables(spark, base_dir).products)


# --- delivered feeds ------------------------------------------------------------------

def feed_ingest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sales lines of every delivered sales member."""
    return feeds.ingest(read_feed_files(spark, base_dir), "vendas", fail_on_collision=True)


def feed_ingest_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer rows of every delivered customer member."""
    return feeds.ingest(read_feed_files(spark, base_dir), "clientes")


def feed_ingest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed product rows of every delivered product member (barcodes as text)."""
    return feeds.ingest(read_feed_files(spark, base_dir), "produtos")


def feed_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, extra and colliding column names of every delivered member."""
    return feeds.header_check(read_feed_files(spark, base_dir))


def feed_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells, null cells and cells failing their type per dataset and column."""
    return feeds.value_audit(read_feed_files(spark, base_dir))


def delivery_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals, members and hours from delivery date to arrival per dataset and month."""
    return feeds.delivery_arrival_lag(read_feed_files(spark, base_dir))


def feed_load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded and rejected records of every delivered member, with a reject output."""
    return deliveries.reconcile(read_feed_files(spark, base_dir), new_run_dir(spark, "conferencia_entregas"))


def duplicate_feed_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members delivered more than once with identical content."""
    return feeds.duplicate_deliveries(read_feed_files(spark, base_dir))


# --- published outputs (each run writes under a fresh folder of the shared
# working folder and returns what it wrote) ------------------------------------

RELOAD_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def indicator_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the six indicator CSV reports; returns each report's row count."""
    t = _tables(spark, base_dir)
    return reports.write_indicator_reports(t.lines, lambda columns: _weighted(spark, base_dir, *columns),
                                           new_run_dir(spark, "indicadores_sql"))


def publish_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every output under one folder; returns the manifest with each one's rows."""
    t = _tables(spark, base_dir)
    return publication.publish(t.lines, t.products, t.shoppers, new_run_dir(spark, "publicacao"))


def discrepancy_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the unresolved customer and product id lists as CSV; returns the ids."""
    t = _tables(spark, base_dir)
    return reports.write_discrepancies(t.lines, t.products, t.shoppers,
                                       new_run_dir(spark, "divergencias"))


def monthly_parquet_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write enriched lines as Parquet by year and month; returns what was written."""
    t = _tables(spark, base_dir)
    path = new_run_dir(spark, "vendas_parquet")
    reports.export_months(enrich.enrich_sales(t.lines, t.products, t.shoppers), path)
    return reports.read_months(spark, path)


def month_partition_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export twice by arrival and keep the latest load of each month; returns the result."""
    t = _tables(spark, base_dir)
    path = new_run_dir(spark, "vendas_parquet_recarga")
    enriched = enrich.enrich_sales(t.lines, t.products, t.shoppers, keep_arrival=True)
    reports.reload_months(enriched, path, RELOAD_CUTOFF)
    return reports.read_months(spark, path, with_day=False)


def customer_collection_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the customer document collection (twice); returns the documents."""
    t = _tables(spark, base_dir)
    path = new_run_dir(spark, "colecao_clientes")
    snapshot = enrich.customer_snapshot(t.lines, t.shoppers)
    for _ in range(2):  # a second refresh must leave the same documents
        reports.write_customer_collection(snapshot, path)
    return reports.read_customer_collection(spark, path)


def archive_etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole nightly job from delivered members; returns each output's row count."""
    return nightly.run(spark, read_feed_files(spark, base_dir), new_run_dir(spark, "noturno"),
                       nightly.NightlyOptions(quarantine=True))


def archive_nightly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the deliveries night after night into one export; returns it after the last."""
    t = _tables(spark, base_dir)
    return series.load_series(read_feed_files(spark, base_dir), t.shoppers, t.products, new_run_dir(spark, "serie_noturna"))


#: The loads of ``incremental_indicators`` end where these days begin (UTC); the last one takes the rest.
LOAD_ENDS = [dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
             dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)]


def incremental_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six indicators after the sales lines came in four loads, each of which read only
    its own lines; every row tells the load since which it stands."""
    t = _tables(spark, base_dir)
    out = new_run_dir(spark, "indicadores_incrementais")
    bounds = [None, *LOAD_ENDS, None]
    for number, (start, end) in enumerate(zip(bounds, bounds[1:]), 1):
        lines = t.lines if start is None else t.lines.where(F.col("arrived_at") >= F.lit(start))
        lines = lines if end is None else lines.where(F.col("arrived_at") < F.lit(end))
        found = running_indicators.load(lines, t.products, t.shoppers, number, out)
    return found


def resume_interrupted_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop the nightly job midway, rerun it, and return each output's row count."""
    t = _tables(spark, base_dir)
    out = new_run_dir(spark, "noturno_retomado")
    stop = nightly.NightlyOptions(quarantine=True, stop_after="vendas_parquet")
    try:
        nightly.publish(spark, t.lines, t.products, t.shoppers, out, stop)
    except nightly.StopRequested:
        pass
    return nightly.publish(spark, t.lines, t.products, t.shoppers, out,
                           nightly.NightlyOptions(quarantine=True))


def customer_master_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer master with the newest delivered record of each id applied (twice)."""
    t = _tables(spark, base_dir)
    feed = read_feed_files(spark, base_dir)
    path = new_run_dir(spark, "cadastro_clientes")
    upserts.upsert_customers(t.shoppers, feed).write.parquet(f"{path}/v1")
    # Applying the same deliveries again leaves the master unchanged.
    upserts.upsert_customers(spark.read.parquet(f"{path}/v1"), feed).write.parquet(f"{path}/v2")
    return spark.read.parquet(f"{path}/v2")


def customer_master_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered version of each customer record with its validity interval."""
    return upserts.customer_master_history(read_feed_files(spark, base_dir))


def customer_identity_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One common id for the customer ids of the same person."""
    t = _tables(spark, base_dir)
    return identity.merged_identities(upserts.upsert_customers(t.shoppers, read_feed_files(spark, base_dir)))


def product_master_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product master with the newest delivered record of each id applied."""
    t = _tables(spark, base_dir)
    path = new_run_dir(spark, "cadastro_produtos")
    upserts.upsert_products(t.products, read_feed_files(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def receipt_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt-keyed table where each receipt keeps the lines of its latest arrival."""
    lines = _lines(spark, base_dir)
    path = new_run_dir(spark, "vendas_por_cupom")
    upserts.merge_receipts(lines).write.parquet(f"{path}/v1")
    # Merging the same lines into the merged table changes nothing.
    upserts.merge_receipts(lines, spark.read.parquet(f"{path}/v1")).write.parquet(f"{path}/v2")
    return spark.read.parquet(f"{path}/v2")


# --- streams (each reads the table as a stream until it is exhausted, then is
# started once more from its checkpoint to show a restart adds nothing) --------

def _table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table as a stream, be it stored as one file or as a folder of files."""
    schema = spark.read.parquet(f"{base_dir}/{name}.parquet").schema
    # As a pattern the path may name either; a plain one must name a folder.
    return sales_stream.read_stream(spark, f"{base_dir}/{name}.parque[t]", schema)


def _until_done(start) -> None:
    for _ in range(2):
        queries = start()
        for q in (queries if isinstance(queries, list) else [queries]):
            q.awaitTermination()


def stream_enrich_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich lines as a stream (with a restart); returns the sink's content."""
    t = _tables(spark, base_dir)
    out = new_run_dir(spark, "fluxo_enriquecidas")
    _until_done(lambda: sales_stream.enrich_stream(
        _table_stream(spark, base_dir, "receipt_lines"), t.products, t.shoppers, out,
        f"{out}/_checkpoints", available_now=True))
    return spark.read.parquet(f"{out}/enriquecidas")


def stream_receipts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts per sale day from the line stream, late lines dropped."""
    out = new_run_dir(spark, "fluxo_cupons_dia")
    _until_done(lambda: sales_stream.receipts_per_day_stream(
        _table_stream(spark, base_dir, "receipt_lines"), out, f"{out}/_checkpoint",
        available_now=True))
    return sales_stream.receipts_per_day_result(spark, out)


def stream_store_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-store running totals kept in update mode from the line stream."""
    out = new_run_dir(spark, "fluxo_totais_loja")
    _until_done(lambda: sales_stream.store_totals_stream(
        _table_stream(spark, base_dir, "receipt_lines"), out, f"{out}/_checkpoint",
        available_now=True))
    return sales_stream.store_totals_result(spark, out)


def stream_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse arriving sales members once per distinct delivery; returns the sink."""
    out = new_run_dir(spark, "fluxo_entregas")
    _until_done(lambda: sales_stream.feed_ingest_stream(
        _table_stream(spark, base_dir, "feed_files"), out, f"{out}/_checkpoint",
        available_now=True))
    return spark.read.parquet(f"{out}/vendas")


# --- baskets, graph, sketches and models ------------------------------------------

def frequent_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs on at least 0.05% of receipts, with support and lift."""
    return baskets.frequent_product_pairs(_lines(spark, base_dir))


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product sets of any size on at least 0.2% of receipts."""
    return baskets.frequent_itemsets(_lines(spark, base_dir))


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules from frequent product sets with confidence of at least 0.3, with lift."""
    return baskets.association_rules(_lines(spark, base_dir))


def copurchase_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of products sharing at least five receipts."""
    return graph.copurchase_components(_lines(spark, base_dir))


def product_copurchase_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-walk centrality of products over the co-purchase graph."""
    return graph.product_copurchase_rank(_lines(spark, base_dir))


def approx_distinct_products_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct products per stored sale date (HLL sketch)."""
    return sketches.approx_distinct_products_per_day(_lines(spark, base_dir))


def approx_receipts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct receipts per stored sale date (HLL sketch)."""
    return sketches.approx_receipts_per_day(_lines(spark, base_dir))


def approx_receipt_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts and approximate median and 90th percentile receipt value per store."""
    return sketches.approx_receipt_value_quantiles(_lines(spark, base_dir))


def heavy_hitter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with at least 1% of all lines."""
    return sketches.heavy_hitter_products(_lines(spark, base_dir))


def stratified_line_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of lines, the same rate in every store."""
    return sketches.stratified_line_sample(_lines(spark, base_dir))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means segments of customers from recency, frequency, value and basket mix."""
    t = _tables(spark, base_dir)
    return modeling.customer_segments(t.lines, t.shoppers)


def customer_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products for each customer that they haven't bought yet."""
    return recommendations.recommend(_lines(spark, base_dir))


def daily_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next 28 days of line counts per store and category (weekday means)."""
    t = _tables(spark, base_dir)
    return modeling.daily_demand_forecast(t.lines, t.products)


def anomalous_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust anomaly scores of receipts against their store and day."""
    return modeling.anomalous_receipts(_lines(spark, base_dir))
