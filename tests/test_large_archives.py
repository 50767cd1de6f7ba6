"""Archive members read as a stream, against the same members read whole."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from varejo.schema import DECLARED, SALES_COLUMNS
from varejo.sources import archives, feeds
from varejo.testing import diff, spark_rows

HEADER = ";".join(c.upper() for c in SALES_COLUMNS)
# Made-up records with quoted line breaks, separators and quotes, null tokens, surplus and missing cells.
ODD = ['1;20240101;5;"PF\r\n;x"; F ;1|1;7;1.5;;1;2', '2;;"";NULL;"say ""hi""";2|é;7;;;;;surplus;"more\n"', "", "3;20240102"]


def pack(path, **members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("folder/", "")
        for name, text in members.items():
            archive.writestr(f"folder/{name.replace('_', '.')}", text)


def test_streamed_members_give_the_same_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "FLUSH_RECORDS", 2)
    pack(tmp_path / "vendas_1.zip", a_csv="\n".join([HEADER, *ODD * 3]), b_csv="﻿" + HEADER, c_csv="",
         d_json='[{"COD_ID_LOJA": 4, "DES_SEXO_CLIENTE": "M"}]')
    pack(tmp_path / "vendas_2.zip", a_csv="\r\n".join([HEADER, *ODD]))
    pack(tmp_path / "produtos_1.zip", a_csv="COD_ID_PRODUTO\n7")
    whole = feeds.ingest(archives.read_archives(spark, str(tmp_path)), "vendas").select(*SALES_COLUMNS)
    found = spark_rows(archives.load_sales(spark, str(tmp_path)))
    assert len(found) == 13
    gap = diff(found, spark_rows(whole))
    assert not gap, gap


def test_many_tasks_read_one_member(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PIECE_CHARACTERS", 1000)
    pack(tmp_path / "vendas.zip", a_csv="\n".join([HEADER, *ODD * 20_000]))
    found = archives.archive_records(spark, str(tmp_path)).where("rec is not null")
    rows = found.groupBy(F.spark_partition_id()).agg(F.count_distinct("rec").alias("n")).collect()
    assert sum(row.n for row in rows) == 60_000
    assert len(rows) > 1
    assert max(row.n for row in rows) < 30_000


@pytest.mark.parametrize("longest", [archives.LONGEST_CELL, 10])
def test_an_open_quote_stops_the_load(spark, tmp_path, monkeypatch, longest):
    monkeypatch.setattr(archives, "LONGEST_CELL", longest)
    pack(tmp_path / "vendas.zip", a_csv=f'{HEADER}\n1;2;3\n1;2;3;"PF;and so on to the end')
    with pytest.raises(Exception, match="unreadable CSV member: vendas.zip/a.csv"):
        archives.load_sales(spark, str(tmp_path)).collect()


def test_memory_does_not_grow_with_the_member(tmp_path):
    line = '1;20240101;5;"' + "long text\n" * 400 + '";F;1|1;7;1;1;1;1\n'
    pack(tmp_path / "vendas.zip", a_csv=HEADER + "\n" + line * 20_000)  # 80 MB
    files = pa.RecordBatch.from_pydict({"path": [f"file:{tmp_path}/vendas.zip"], "modificationTime": [dt.datetime(2024, 1, 1)]})
    tracemalloc.start()
    try:
        n_rows = sum(batch.num_rows for batch in feeds.record_batches(archives._streamed_rows(iter([files]))))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_rows == 20_001
    assert peak < 16_000_000
