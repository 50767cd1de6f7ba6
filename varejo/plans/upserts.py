"""Master upserts and the receipt-keyed merge.

Delivered customer and product records are updates of known ids and new ids.
For each id the newest delivered record wins (latest arrival, then greatest
archive, member and record position); it replaces every master row of that
id, and ids never delivered keep their rows unchanged. The winner is chosen
by one aggregation per id (a max over an ordered struct), which Spark
combines map-side, so no id's records are gathered in one place.

Sales lines merged by receipt: every arrival of a repaired receipt key
replaces the lines held for that key, so the final table holds, per key, the
lines of its latest arrival, exact repeats once. Merging the same input again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.operators.enrich import REPAIRED_LINES_SQL, repaired_lines
from varejo.schema import ARRIVED_AT, CUSTOMER, CUSTOMER_COLUMNS, PRODUCT, PRODUCT_COLUMNS, RECEIPT
from varejo.sources import feeds

ORDER = ["arrived_at", "archive", "member", "rec"]


def newest_per_id(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The newest delivered record of each non-null id."""
    newest = F.max(F.struct(*[F.col(c) for c in ORDER], *[F.col(c).alias(f"v_{c}") for c in columns]))
    return (records.where(F.col(key).isNotNull()).groupBy(key).agg(newest.alias("w"))
            .select(*[F.col(f"w.v_{c}").alias(c) for c in columns]))


def upsert_master(master: DataFrame, delivered: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Master rows of ids never delivered (unchanged, repeats kept) plus the
    newest delivered row of each delivered id."""
    winners = newest_per_id(delivered, key, columns)
    kept = master.join(winners.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(winners)


def upsert_customers(shoppers: DataFrame, feed: DataFrame) -> DataFrame:
    return upsert_master(shoppers, feeds.ingest_with_order(feed, "clientes"), CUSTOMER, CUSTOMER_COLUMNS)


def upsert_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    return upsert_master(products, feeds.ingest_with_order(feed, "produtos"), PRODUCT, PRODUCT_COLUMNS)


def delivered_master(feed: DataFrame, dataset: str) -> DataFrame:
    """A master built from deliveries alone: the newest record of each id."""
    key, columns = ((CUSTOMER, CUSTOMER_COLUMNS) if dataset == "clientes"
                    else (PRODUCT, PRODUCT_COLUMNS))
    return newest_per_id(feeds.ingest_with_order(feed, dataset), key, columns)


def customer_master_history(feed: DataFrame) -> DataFrame:
    """Every delivered version of each customer record (non-null id), in
    delivery order, valid from its arrival until the next version's arrival
    (null for the current version). The window runs over one id's deliveries,
    which are few."""
    versions = feeds.ingest_with_order(feed, "clientes").where(F.col(CUSTOMER).isNotNull())
    order = Window.partitionBy(CUSTOMER).orderBy(*[F.col(c) for c in ORDER])
    return (versions
            .withColumn("versao", F.row_number().over(order).cast("int"))
            .withColumn("valido_ate", F.lead("arrived_at").over(order))
            .select(CUSTOMER, "versao", F.col("arrived_at").alias("valido_de"), "valido_ate",
                    *[c for c in CUSTOMER_COLUMNS if c != CUSTOMER], "archive", "member"))


def merge_receipts(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The receipt-keyed table after merging ``lines`` (in arrival order) into
    ``existing`` (a table of the same shape, already merged, or nothing)."""
    incoming = repaired_lines(lines, keep_arrival=True)
    rows = incoming if existing is None else existing.unionByName(incoming)
    latest = rows.groupBy(RECEIPT).agg(F.max(ARRIVED_AT).alias("__latest"))
    return (rows.join(latest, RECEIPT)
            .where(F.col(ARRIVED_AT) == F.col("__latest"))
            .select(*incoming.columns).distinct())


# Reference SQL (DuckDB over receipt_lines) for the receipt-keyed merge.
RECEIPT_UPSERT_MERGE_SQL = REPAIRED_LINES_SQL + """
SELECT DISTINCT r.* FROM repaired r
JOIN (SELECT cod_id_venda_unico, max(arrived_at) AS latest FROM repaired GROUP BY 1) l
  ON r.cod_id_venda_unico = l.cod_id_venda_unico AND r.arrived_at = l.latest
"""
