"""ZIP deliveries read as a table of members.

Each archive is one task: ``binaryFile`` lists the archives (any Hadoop file
system) and an Arrow-batched helper opens each one and emits one row per
member with its whole text, in the ``feed_files`` shape (archive, member,
dataset, body, arrived_at). A deflated member cannot be split, so parallelism
is the number of archives; land the result as Parquet once and parse from
there. Directory entries are skipped; every data member is kept (members are
never overwritten by one another).

Members too large for a cell, or for the memory of a task, are read by ``archive_records``:
it unpacks them as a stream and cuts them between records, so that many tasks parse a member
and each holds only a small piece of it.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.schema import DECLARED, SALES_COLUMNS
from varejo.sources import feeds
from varejo.sources.members import OPEN_QUOTE, UnreadableMember, csv_pieces, is_json, read_csv, read_json

DATASETS = ("vendas", "clientes", "produtos")

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

_ARROW = pa.schema([("archive", pa.string()), ("member", pa.string()), ("dataset", pa.string()),
                    ("body", pa.string()), ("arrived_at", pa.timestamp("us", tz="UTC"))])


def dataset_of(archive_name: str) -> str | None:
    """The dataset an archive holds, from the start of its file name."""
    lowered = archive_name.lower()
    return next((d for d in DATASETS if lowered.startswith(d)), None)


def _members(batches):
    for batch in batches:
        cols = batch.to_pydict()
        out = {f.name: [] for f in _ARROW}
        for path, content, modified in zip(cols["path"], cols["content"], cols["modificationTime"]):
            name = path.rstrip("/").rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    member = info.filename.rsplit("/", 1)[-1]
                    out["archive"].append(name)
                    out["member"].append(member)
                    out["dataset"].append(dataset_of(name))
                    out["body"].append(archive.read(info).decode("utf-8"))
                    out["arrived_at"].append(modified)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW)


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Members of the ZIP archives under ``path`` as feed_files rows; the
    arrival time is the archive's modification time."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", "content", "modificationTime").mapInArrow(_members, MEMBER_SCHEMA)


#: A CSV cell of more characters is taken for a quote that was left open.
LONGEST_CELL = 64 * 1024 * 1024

#: Members are read in pieces of about so many characters.
PIECE_CHARACTERS = 1 << 18

PIECE_SCHEMA = "archive string, member string, dataset string, arrived_at timestamp, header string, before long, text string"

_PIECE = pa.schema([("archive", pa.string()), ("member", pa.string()), ("dataset", pa.string()),
                    ("arrived_at", pa.timestamp("us", tz="UTC")), ("header", pa.string()), ("before", pa.int64()),
                    ("text", pa.string())])


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if "://" not in path:
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of archives, unpacked as a stream and cut between records."""
    for batch in batches:
        for path, modified in zip(*(batch.column(c).to_pylist() for c in ("path", "modificationTime"))):
            name = path.rsplit("/", 1)[-1]
            files, place = open_filesystem(path)
            with files.open_input_file(place) as packed, zipfile.ZipFile(packed) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    keys = (name, info.filename.rsplit("/", 1)[-1], dataset_of(name), modified)
                    with _longest_cell(), io.TextIOWrapper(archive.open(info), encoding="utf-8", newline="") as lines:
                        for piece in [("", 0, lines.read())] if is_json(info.filename) else csv_pieces(lines, PIECE_CHARACTERS):
                            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*keys, *piece), _PIECE)], schema=_PIECE)


@contextmanager
def _longest_cell() -> Iterator[None]:
    limit = csv.field_size_limit(LONGEST_CELL)
    try:
        yield
    finally:
        csv.field_size_limit(limit)


def _piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of ``feeds.record_batches`` that pieces of members hold."""
    for batch in batches:
        for place in range(batch.num_rows):
            *keys, header, before, text = (column[place].as_py() for column in batch.columns)
            declared = DECLARED.get(keys[2], ())
            try:
                with _longest_cell():
                    lines = chain(io.StringIO(header, newline=""), io.StringIO(text, newline=""))
                    found = read_json(text, declared) if is_json(keys[1]) else read_csv(lines, declared)
                    if not before:
                        yield (*keys, None, None, None, None, found.names, found.problem)
                    for k, record in enumerate(found.records, before):
                        yield (*keys, k, record.cells, record.given, record.surplus or None, None, found.problem)
            except UnreadableMember as problem:
                yield (*keys, None, None, None, None, None, str(problem))
            except csv.Error:
                yield (*keys, None, None, None, None, None, OPEN_QUOTE)


def _streamed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of whole archives, read in one place."""
    return _piece_rows(_pieces(batches))


def archive_records(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """The records of all members of the archives under ``path``, as ``feeds.records_of``
    gives them, whatever the members' size.

    An archive is unpacked by one task, from its file, and cut into pieces that all tasks
    read. Only JSON members are held whole. A quote left open shows at the member's end,
    after its records: load them only where such a member stops the job, as it does by
    default.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    # Up to this number of partitions, Spark shuffles rows without holding them in memory.
    unheld = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = max(1, min(unheld, 4 * spark.sparkContext.defaultParallelism))
    return (files.select("path", "modificationTime").mapInArrow(_pieces, PIECE_SCHEMA)
            .repartition(tasks, "archive", "member", "before")
            .mapInArrow(lambda batches: feeds.record_batches(_piece_rows(batches)), feeds.RECORD_SCHEMA))


def load_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales lines of the archives under ``path``, one for every record."""
    records = archive_records(spark, path).where(F.col("dataset") == "vendas")
    return feeds.typed_records(records, "vendas", fail_on_collision=True, keep=()).select(*SALES_COLUMNS)


class _MemberPartition:
    """One archive member to read (a picklable input partition)."""

    def __init__(self, archive_path: str, member: str, modified: float):
        self.archive_path = archive_path
        self.member = member
        self.modified = modified


def _zip_member_source():
    """The ``zipmembers`` data source class (built on first use, so the module
    imports without the Python data source API)."""
    import datetime as dt
    import glob
    import os

    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class MemberPartition(_MemberPartition, InputPartition):
        def __init__(self, archive_path, member, modified):
            _MemberPartition.__init__(self, archive_path, member, modified)
            InputPartition.__init__(self, (archive_path, member))

    class ZipMemberReader(DataSourceReader):
        def __init__(self, options):
            self.path = options["path"]
            self.pattern = options.get("pathGlobFilter", "*.zip")

        def partitions(self):
            # Lists the central directory of each archive (metadata only); one
            # partition per data member, so members are read in parallel.
            parts = []
            for archive_path in sorted(glob.glob(os.path.join(self.path, "**", self.pattern),
                                                 recursive=True)):
                modified = os.path.getmtime(archive_path)
                with zipfile.ZipFile(archive_path) as archive:
                    for info in archive.infolist():
                        if not info.is_dir():
                            parts.append(MemberPartition(archive_path, info.filename, modified))
            return parts

        def read(self, partition):
            name = os.path.basename(partition.archive_path)
            with zipfile.ZipFile(partition.archive_path) as archive:
                body = archive.read(partition.member).decode("utf-8")
            yield (name, partition.member.rsplit("/", 1)[-1], dataset_of(name), body,
                   dt.datetime.fromtimestamp(partition.modified, tz=dt.timezone.utc))

    class ZipMemberSource(DataSource):
        @classmethod
        def name(cls):
            return "zipmembers"

        def schema(self):
            return MEMBER_SCHEMA

        def reader(self, schema):
            return ZipMemberReader(self.options)

    return ZipMemberSource


def read_archive_members(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Members of the ZIP archives under a folder every executor can open as a
    local path, one input partition per member (``read_archives`` reads any
    Hadoop file system, one task per archive)."""
    spark.dataSource.register(_zip_member_source())
    return spark.read.format("zipmembers").option("path", path).option("pathGlobFilter", glob).load()
