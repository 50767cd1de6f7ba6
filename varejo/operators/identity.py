"""People registered under several customer ids.

Two rows of the customer master mean the same person when name and birth date agree.
Names are compared without case, accents, cedillas and extra white space.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.operators.graph import connected_components
from varejo.schema import BIRTH_DATE, CUSTOMER, CUSTOMER_NAME

#: Accented Latin letters and the letters that remain without their marks.
ACCENTED = [c for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]) if len(unicodedata.normalize("NFD", c)) > 1]
PLAIN = [unicodedata.normalize("NFD", c)[0] for c in ACCENTED]
NO_BIRTH_DATE = "1900-01-01"


def comparable_name(name: Column) -> Column:
    """A name without what may differ between registrations; null if it names nobody."""
    unmarked = F.regexp_replace(F.translate(name, "".join(ACCENTED), "".join(PLAIN)), r"\p{M}+", "")
    spaced = F.trim(F.regexp_replace(unmarked, r"(?U)[\s\u001C-\u001F]+", " "))
    found = F.lower(F.upper(spaced))
    return F.when(~found.isin("", "null"), found)


def birth_date(text: Column) -> Column:
    """The date of yyyy-MM-dd or dd/MM/yyyy; null if missing, impossible or the placeholder."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    date = (F.when(trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(trimmed, "yyyy-MM-dd"))
            .when(trimmed.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(trimmed, "dd/MM/yyyy")))
    return F.when(date != F.lit(NO_BIRTH_DATE).cast("date"), date)


def merged_identities(customers: DataFrame) -> DataFrame:
    """cod_id_cliente, pessoa (the smallest id of the same person) and ids (how many ids that
    person has) of every customer id.

    An id with several rows has several identities and joins the ids that share any of them.
    Every id of an identity is linked with its smallest one only, so a common identity
    needs as many links as it has ids.
    """
    rows = customers.where(F.col(CUSTOMER).isNotNull()).select(
        F.col(CUSTOMER).alias("id"), comparable_name(F.col(CUSTOMER_NAME)).alias("name"), birth_date(F.col(BIRTH_DATE)).alias("born"))
    known = rows.where(F.col("name").isNotNull() & F.col("born").isNotNull()).distinct()
    least = known.groupBy("name", "born").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = known.join(least, ["name", "born"]).where("id != least").select("id", "least").distinct()
    edges = links.select(F.col("id").alias("src"), F.col("least").alias("dst")).unionByName(
        links.select(F.col("least").alias("src"), F.col("id").alias("dst")))
    groups = connected_components(edges.select(F.col("src").alias("id")).distinct(), edges)
    return rows.select("id").distinct().join(groups, "id", "left").select(
        F.col("id").alias(CUSTOMER), F.coalesce("componente", "id").alias("pessoa"), F.coalesce("tamanho", F.lit(1).cast("long")).alias("ids"))
