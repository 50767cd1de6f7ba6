"""Merged identities against plain grouping, and the publication against SQL."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pytest
from conftest import data_dir

from varejo import jobs
from varejo.operators import identity
from varejo.plans import publication
from varejo.testing import diff, duckdb_rows, spark_rows


def plain_identity(name, born):
    letters = unicodedata.normalize("NFD", name or "")
    name = " ".join("".join(c for c in letters if not unicodedata.combining(c)).split()).casefold()
    for pattern, form in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pattern, (born or "").strip()):
            try:
                date = dt.datetime.strptime(born.strip(), form).date()
            except ValueError:
                return None
            return (name, date) if name not in ("", "null") and date != dt.date(1900, 1, 1) else None
    return None


def plain_merge(rows):
    root = {i: i for i, *_ in rows if i is not None}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    first = {}
    for i, name, born in rows:
        who = plain_identity(name, born)
        if i is not None and who:
            a, b = sorted((top(i), top(first.setdefault(who, i))))
            root[b] = a
    tops = {i: top(i) for i in root}
    return sorted((i, t, list(tops.values()).count(t)) for i, t in tops.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identities_match_plain_grouping(spark, folder):
    base = data_dir(folder)
    master = jobs.customer_master_upsert(spark, base).select("cod_id_cliente", "nom_nome", "dat_data_nascimento")
    assert sorted(map(tuple, jobs.customer_identity_merge(spark, base).collect())) == plain_merge([tuple(r) for r in master.collect()])


def test_identity_rules(spark):
    """Made-up registrations: 1 to 4 are one person through an id with two names."""
    rows = [(4, "José  da Conceição", "2001-02-03"), (2, " JOSÉ DA CONCEIÇÃO ", "03/02/2001"), (2, "Zé", "1999-01-01"),
            (3, "ZE ", "1999-01-01 "), (1, "ze", "01/01/1999"), (5, "ze", "1900-01-01"), (6, "ze", "1900-01-01"), (7, "Null", "2001-02-03"),
            (8, "NULL", "2001-02-03"), (9, None, None), (None, "ze", "1999-01-01"), (10, "ana", "2023-02-29"), (11, "ana", "2023-02-29")]
    customers = spark.createDataFrame(rows, "cod_id_cliente long, nom_nome string, dat_data_nascimento string")
    found = {r.cod_id_cliente: (r.pessoa, r.ids) for r in identity.merged_identities(customers).collect()}
    assert found == {i: (1, 4) for i in (1, 2, 3, 4)} | {i: (i, 1) for i in range(5, 12)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_publication_lists_what_was_written(spark, folder, scratch):
    base = data_dir(folder)
    names, expected = duckdb_rows(publication.PUBLISH_OUTPUTS_SQL, base)
    found = jobs.publish_outputs(spark, base)
    assert found.columns == names
    gap = diff(spark_rows(found), expected)
    assert not gap, gap


def test_publishing_again_keeps_absent_months(spark, scratch):
    t = jobs._tables(spark, data_dir("sf0.001"))
    early = publication.publish(t.lines.where("num_anomesdia < 20230101"), t.products, t.shoppers, scratch).collect()
    later = publication.publish(t.lines.where("num_anomesdia >= 20230101"), t.products, t.shoppers, scratch).collect()
    assert {r.ano for r in early if r.saida == "vendas_parquet"} == {2022} and len({r.saida for r in later}) == 9
    held = spark.read.parquet(f"{scratch}/vendas_parquet").count()
    assert held == sum(r.linhas for r in [*early, *later] if r.saida == "vendas_parquet")
