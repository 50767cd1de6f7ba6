"""Enrichment with the master records in force at a moment.

Delivered records replace a master's rows from their arrival on. Instead of one master
for each moment there is one history of it: an id's original rows, valid until its first
delivery, and one row with all its deliveries in order. A line therefore meets the rows
of its id once, however often the id was delivered, and picks its version there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.operators.enrich import repaired_lines
from varejo.operators.joins import left_join_null_safe
from varejo.schema import ARRIVED_AT, CUSTOMER, CUSTOMER_NAME, ENRICHED_COLUMNS, PRODUCT, PRODUCT_NAME

#: What decides which of an id's records is the newest.
DELIVERY_ORDER = ["arrived_at", "archive", "member", "rec"]


def master_history(master: DataFrame, delivered: DataFrame, key: str, name: str) -> DataFrame:
    """key, name, since, until and versions: rows of ``master`` with their end, and of each
    delivered id its names in the order of their arrival.

    ``delivered`` holds the records with the columns of ``DELIVERY_ORDER``; those without
    an id are left out. A delivery that repeats the name before it adds no version.
    """
    sent = delivered.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(ARRIVED_AT).alias("since"), F.sort_array(F.collect_list(F.struct(*DELIVERY_ORDER, F.col(name).alias("name")))).alias("all"))
    changes = F.filter("all", lambda v, k: (k == 0) | ~v["name"].eqNullSafe(F.get("all", k - 1)["name"]))
    sent = sent.select(key, "since", F.transform(changes, lambda v: F.struct(v[ARRIVED_AT].alias("since"), v["name"].alias("name")))
                       .alias("versions"))
    before = master.select(key, name).join(sent.select(key, F.col("since").alias("until")), key, "left")
    return before.select(key, name, F.lit(None).cast("timestamp").alias("since"), "until",
                         F.lit(None).cast(sent.schema["versions"].dataType).alias("versions")).unionByName(
        sent.select(key, F.lit(None).cast("string").alias(name), "since", F.lit(None).cast("timestamp").alias("until"), "versions"))


def with_name_at(lines: DataFrame, history: DataFrame, key: str, name: str, moment: Column) -> DataFrame:
    """``lines`` with the ``name`` of their ``key`` at ``moment`` (a column of the lines):
    a row for each master row then in force, or one with a null name."""
    in_force = ((F.col("since").isNull() | (F.col("since") <= moment)) & (F.col("until").isNull() | (moment < F.col("until"))))
    joined = left_join_null_safe(lines, history, key, also=in_force)
    latest = F.try_element_at(F.filter("versions", lambda v: v["since"] <= moment), F.lit(-1))["name"]
    return joined.withColumn(name, F.coalesce(latest, name)).drop("since", "until", "versions")


def enrich_as_of(lines: DataFrame, products: DataFrame, customers: DataFrame, moment: Column | None = None) -> DataFrame:
    """Enriched lines (malformed keys left out, keys repaired) with arrived_at, named as the
    masters were at ``moment``, by default when each line arrived. ``products`` and
    ``customers`` are histories."""
    moment = F.col(ARRIVED_AT) if moment is None else moment
    named = with_name_at(repaired_lines(lines, keep_arrival=True), products, PRODUCT, PRODUCT_NAME, moment)
    return with_name_at(named, customers, CUSTOMER, CUSTOMER_NAME, moment).select(*ENRICHED_COLUMNS, ARRIVED_AT)
