"""Delivered feed members: parse CSV and JSON bodies into typed rows.

A delivery is a ZIP archive whose members are CSV or JSON files. The ``feed_files`` table
holds one row per member (archive, member, dataset, body, arrived_at).

No built-in expression splits quoted CSV that spans lines within one cell, so members are
read on the executors by ``varejo.sources.members``, in Arrow batches; each task handles
whole members. What comes out are the raw cells of the declared columns. Null tokens,
lenient typing, checks and audits are built-in column expressions.

A member that cannot be read, surplus cells and malformed receipt keys never vanish: they
stop the job, or ``load_outcomes`` and ``rejected_records`` account for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.functions.keys import key_is_wellformed
from varejo.functions.text import (is_null_token, is_valid_integer, is_valid_measure, lenient_integer,
                                   lenient_measure, null_if_token)
from varejo.schema import DECLARED, RECEIPT, spark_type
from varejo.sources.members import EQUAL_NAMES, NO_HEADER, UnreadableMember, read_member

MEMBER_KEYS = ["archive", "member", "dataset", "arrived_at"]

# One row for every member (rec is null; names and problem tell what was found) and one
# for every record (its position, cells, a bit for each cell that it has, surplus cells).
RECORD_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("rec", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("given", T.LongType()),
    T.StructField("surplus", T.ArrayType(T.StringType())),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("problem", T.StringType()),
])

ARROW_SCHEMA = pa.schema([
    ("archive", pa.string()), ("member", pa.string()), ("dataset", pa.string()),
    ("arrived_at", pa.timestamp("us", tz="UTC")), ("rec", pa.int64()),
    ("cells", pa.list_(pa.string())), ("given", pa.int64()), ("surplus", pa.list_(pa.string())),
    ("names", pa.list_(pa.string())), ("problem", pa.string()),
])

# An Arrow batch ends with the record that reaches either.
FLUSH_RECORDS = 20_000
FLUSH_CHARACTERS = 4_000_000


def record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size from rows in the order of ``ARROW_SCHEMA``."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), ARROW_SCHEMA)], schema=ARROW_SCHEMA)

    cells = ARROW_SCHEMA.get_field_index("cells")
    held, characters = [], 0
    for row in rows:
        held.append(row)
        characters += sum(map(len, filter(None, row[cells] or ())))
        if len(held) >= FLUSH_RECORDS or characters >= FLUSH_CHARACTERS:
            yield batch()
            held, characters = [], 0
    if held:
        yield batch()


def member_rows(batches: Iterator[pa.RecordBatch], headers_only: bool = False) -> Iterator[tuple]:
    """The rows of delivered members and their records; one body at a time is taken out
    of its batch."""
    for batch in batches:
        columns = [batch.column(c) for c in [*MEMBER_KEYS, "body"]]
        for place in range(batch.num_rows):
            *keys, body = (column[place].as_py() for column in columns)
            try:
                found = read_member(keys[1] or "", body or "", DECLARED.get(keys[2], ()))
            except UnreadableMember as problem:
                yield (*keys, None, None, None, None, None, str(problem))
                continue
            yield (*keys, None, None, None, None, found.names, found.problem)
            if not headers_only:
                for k, record in enumerate(found.records):
                    yield (*keys, k, record.cells, record.given, record.surplus or None, None, found.problem)


def records_of(members: DataFrame, headers_only: bool = False) -> DataFrame:
    """The members' rows and, unless ``headers_only``, those of their records, as
    ``RECORD_SCHEMA`` describes. Works on batch and streaming DataFrames."""
    return members.select(*MEMBER_KEYS, "body").mapInArrow(
        lambda batches: record_batches(member_rows(batches, headers_only)), RECORD_SCHEMA)


def distinct_members(feed: DataFrame, dataset: str | None = None, once: bool = False) -> DataFrame:
    """Each distinct feed row; with ``once``, a member that was delivered again later with
    the same body counts only once, as it first arrived."""
    members = feed if dataset is None else feed.where(F.col("dataset") == dataset)
    if once:
        return members.groupBy("archive", "member", "dataset", "body").agg(F.min("arrived_at").alias("arrived_at"))
    return members.select(*MEMBER_KEYS, "body").distinct()


def member_records(feed: DataFrame, dataset: str | None = None) -> DataFrame:
    """Records of each distinct delivered member (full repeats of a feed row count once)."""
    return records_of(distinct_members(feed, dataset))


def typed_value(raw: Column, kind: str) -> Column:
    if kind == "integer":
        return lenient_integer(raw)
    if kind == "measure":
        return lenient_measure(raw)
    return null_if_token(raw)


def ingest(feed: DataFrame, dataset: str, fail_on_collision: bool = False) -> DataFrame:
    """Typed rows of every record of the dataset's members, with archive and
    member: declared columns only (lower-case names), absent ones null.

    A sales member delivered again later counts once; a master's record counts with
    every delivery. With ``fail_on_collision`` a member whose header has two names
    that normalise alike stops the job.
    """
    return typed_records(records_of(distinct_members(feed, dataset, once=dataset == "vendas")), dataset, fail_on_collision)


def is_record(fail_on_collision: bool = False, stop: bool = True) -> Column:
    """Whether a row of ``records_of`` is a record to load. A member that cannot be read
    stops the job unless ``stop`` is false: leaving it out silently would make totals
    wrong. An empty member has nothing to lose."""
    problem = F.col("problem")
    usable = problem.isNull() | (F.lit(not fail_on_collision) & (problem == EQUAL_NAMES))
    if not stop:
        return F.col("rec").isNotNull() & usable
    kind = F.when(F.lower("member").endswith(".json"), "JSON").otherwise("CSV")
    where = F.concat(F.lit("unreadable "), kind, F.lit(" member: "), "archive", F.lit("/"), "member", F.lit(" ("), "problem", F.lit(")"))
    return F.when(usable | (problem == NO_HEADER), F.col("rec").isNotNull()).otherwise(F.raise_error(where).cast("boolean"))


def typed_records(records: DataFrame, dataset: str, fail_on_collision: bool = False,
                  keep: tuple[str, ...] = ("archive", "member"), stop: bool = True) -> DataFrame:
    """Typed declared columns of parsed records, after the ``keep`` columns
    (archive and member by default)."""
    return records.where(is_record(fail_on_collision, stop)).select(
        *keep, *[typed_value(F.col("cells")[k], kind).cast(spark_type(kind)).alias(name.lower())
                 for k, (name, kind) in enumerate(DECLARED[dataset].items())])


def ingest_all(feed: DataFrame) -> dict[str, DataFrame]:
    """Typed rows of every declared dataset, by dataset name (vendas, clientes,
    produtos), each without the archive and member columns."""
    return {name: ingest(feed, name, fail_on_collision=True).drop("archive", "member")
            for name in DECLARED}


def ingest_with_order(feed: DataFrame, dataset: str) -> DataFrame:
    """Like ``ingest``, keeping arrived_at and the record position for choosing
    the newest delivery of an id."""
    return typed_records(member_records(feed, dataset), dataset,
                         keep=("archive", "member", "dataset", "arrived_at", "rec"))


def _declared_array(dataset: Column) -> Column:
    branches = None
    for name, cols in DECLARED.items():
        arr = F.array(*[F.lit(c) for c in cols])
        branches = F.when(dataset == name, arr) if branches is None else branches.when(dataset == name, arr)
    return branches.otherwise(F.array().cast("array<string>"))


def header_check(feed: DataFrame) -> DataFrame:
    """Per distinct (archive, member): declared names it lacks, undeclared names
    it carries, and whether two raw names normalise alike.

    A member that cannot be read has no names. Of a member delivered with different
    headers the latest counts, and of those that arrived together the one whose names
    come last.
    """
    found = records_of(distinct_members(feed), headers_only=True)
    names = F.coalesce("names", F.array().cast("array<string>"))
    latest = found.groupBy("archive", "member").agg(F.max(F.struct(
        "arrived_at", names.alias("names"), (F.col("problem") == EQUAL_NAMES).alias("clash"), "dataset")).alias("m"))
    declared = _declared_array(F.col("m.dataset"))
    return latest.select(
        "archive", "member", "m.dataset",
        F.array_sort(F.array_except(declared, "m.names")).alias("faltando"),
        F.array_sort(F.array_except("m.names", declared)).alias("extras"),
        F.coalesce("m.clash", F.lit(False)).alias("colisao"))


def value_audit(feed: DataFrame) -> DataFrame:
    """Per dataset and declared column present in some member: cells seen, null
    cells (null tokens or JSON null) and cells that fail the column's type."""
    cells = (member_records(feed).where(is_record())
             .select("dataset", "given", F.posexplode("cells").alias("place", "v"))
             .where(F.expr("given >> place & 1") == 1))
    columns = F.create_map(*[F.lit(x) for ds, cols in DECLARED.items() for k, name in enumerate(cols) for x in (f"{ds} {k}", name)])
    kinds = F.create_map(*[F.lit(x) for cols in DECLARED.values() for item in cols.items() for x in item])
    cells = cells.select("dataset", "v", columns[F.concat("dataset", F.lit(" "), "place")].alias("coluna"))
    null_cell = is_null_token(F.col("v"))
    kind = kinds[F.col("coluna")]
    bad = (F.when(kind == "integer", ~is_valid_integer(F.col("v")))
           .when(kind == "measure", ~is_valid_measure(F.col("v"))).otherwise(F.lit(False)))
    return (cells.groupBy("dataset", "coluna")
            .agg(F.count(F.lit(1)).alias("celulas"),
                 F.count(F.when(null_cell, 1)).alias("nulos"),
                 F.count(F.when(~null_cell & bad, 1)).alias("invalidos")))


SURPLUS = "celulas_a_mais"
BAD_KEY = "chave_invalida"


def load_outcomes(feed: DataFrame) -> DataFrame:
    """What became of every record and every unreadable member: archive, member, dataset,
    rec (null for a member that cannot be read), motivos (why all or part of it was
    rejected; empty if nothing was) and the rejected celulas.

    Sales records with a malformed receipt key are rejected whole. Of records with more
    cells than the header, the surplus is. Members delivered again count once.
    """
    found = records_of(distinct_members(feed, once=True))
    place = list(DECLARED["vendas"]).index(RECEIPT.upper())
    key = null_if_token(F.get("cells", F.lit(place)))
    bad_key = F.when((F.col("dataset") == "vendas") & ~key_is_wellformed(key), F.lit(BAD_KEY))
    reasons = F.when(F.col("rec").isNull(), F.array("problem")).otherwise(
        F.array_compact(F.array(bad_key, F.when(F.col("surplus").isNotNull(), F.lit(SURPLUS)))))
    # Names that clash leave open which cell is meant, so such members give no records.
    return (found.where(F.when(F.col("rec").isNull(), F.col("problem").isNotNull()).otherwise(F.col("problem").isNull()))
            .select("archive", "member", "dataset", "rec", reasons.alias("motivos"),
                    F.when(bad_key.isNotNull(), F.concat("cells", F.coalesce("surplus", F.array().cast("array<string>"))))
                    .otherwise(F.col("surplus")).alias("celulas")))


def rejected_records(outcomes: DataFrame) -> DataFrame:
    """The reject output: a row for every unreadable member and for every reason of a record."""
    return outcomes.select("archive", "member", "dataset", "rec", F.explode("motivos").alias("motivo"), "celulas")


def load_reconciliation(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per member, how its records were loaded or rejected; registros is always the sum of
    chave_invalida and carregados."""
    is_rec = F.col("rec").isNotNull()
    bad_key = F.array_contains("motivos", BAD_KEY)
    counts = outcomes.groupBy("archive", "member", "dataset").agg(
        F.count_if(~is_rec).alias("ilegiveis"), F.count_if(is_rec).alias("registros"),
        F.count_if(F.array_contains("motivos", SURPLUS)).alias("largos"),
        F.count_if(is_rec & bad_key).alias("chave_invalida"), F.count_if(is_rec & ~bad_key).alias("carregados"))
    deliveries = feed.groupBy("archive", "member", "dataset").agg(F.count(F.lit(1)).alias("entregas"))
    return deliveries.join(counts, ["archive", "member", "dataset"], "left").select(
        "archive", "member", "dataset", "entregas",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("ilegiveis", "registros", "largos", "chave_invalida", "carregados")])


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Members delivered more than once with the same archive, member and body."""
    return (feed.groupBy("archive", "member", "body")
            .agg(F.count(F.lit(1)).alias("copias"), F.min("arrived_at").alias("primeira"),
                 F.max("arrived_at").alias("ultima"))
            .where(F.col("copias") > 1)
            .select("archive", "member", "copias", "primeira", "ultima"))


def delivery_arrival_lag(feed: DataFrame) -> DataFrame:
    """Per dataset and month of the delivery date written in the archive name
    (``<dataset>_<yyyyMMdd>_...``): arrivals (feed rows), distinct members, and
    the mean and largest hours from the start of the delivery date (UTC) to
    each arrival. Archives without a readable date form the null month."""
    stamp = F.regexp_extract(F.col("archive"), r"_([0-9]{8})_", 1)
    delivered = F.try_to_date(F.when(stamp != "", stamp), "yyyyMMdd")
    hours = (F.unix_micros(F.col("arrived_at")) -
             F.unix_date(F.col("entrega")).cast("long") * 86_400_000_000) / 3_600_000_000
    return (feed.withColumn("entrega", delivered)
            .withColumn("horas", hours)
            .groupBy("dataset", F.year("entrega").alias("ano"), F.month("entrega").alias("mes"))
            .agg(F.count(F.lit(1)).alias("chegadas"),
                 F.count_distinct("archive", "member").alias("membros"),
                 F.avg("horas").cast("double").alias("atraso_medio_horas"),
                 F.max("horas").cast("double").alias("atraso_max_horas")))


# Reference SQL (DuckDB over feed_files) for the delivery lag report.
DELIVERY_ARRIVAL_LAG_SQL = """
WITH f AS (
  SELECT *, CAST(try_strptime(nullif(regexp_extract(archive, '_([0-9]{8})_', 1), ''), '%Y%m%d') AS DATE)
              AS entrega
  FROM feed_files
), h AS (
  SELECT *, (epoch_us(arrived_at) - CAST(date_diff('day', DATE '1970-01-01', entrega) AS BIGINT)
             * 86400000000) / 3600000000.0 AS horas
  FROM f
)
SELECT dataset, CAST(year(entrega) AS INTEGER) AS ano, CAST(month(entrega) AS INTEGER) AS mes,
       count(*) AS chegadas, count(DISTINCT (archive, member)) AS membros,
       CAST(avg(horas) AS DOUBLE) AS atraso_medio_horas, CAST(max(horas) AS DOUBLE) AS atraso_max_horas
FROM h GROUP BY ALL
"""
