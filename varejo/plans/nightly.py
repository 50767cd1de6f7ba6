"""The nightly job: deliveries in, every published output out.

Steps, in order:

1. Parse the delivered sales, customer and product members; the masters are
   the newest delivered record of each id.
2. Validate receipt keys before anything is written: malformed keys stop the
   job, or go to a quarantine output when quarantine is chosen.
3. Enrich the sales lines and stage the enriched table as Parquet under the
   output folder. Every later sink reads the staged table, so lineage is cut
   once and a lost executor never recomputes the parse and joins.
4. Publish: the relational table (when a JDBC URL is given), the customer
   document collection, the month-partitioned Parquet export, the two
   discrepancy lists and the six indicator reports.

A night is named by the content of its input and stages its work in a folder of its
own, ``noites/<name>``, where each finished step leaves a marker. Repeating a night
skips its finished steps and rewrites the others, so every output ends as after one
clean run; other input is another night. The published outputs cover the lines of all
nights that staged theirs, finished or not: a month that gains lines is rewritten whole
and the others stay as they are. A sales member is loaded by the first night that stages it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from varejo.operators import enrich
from varejo.operators.joins import bounded_broadcast
from varejo.plans import reports, upserts
from varejo.schema import LINE_COLUMNS, SALES_COLUMNS
from varejo.sinks import documents, files, jdbc
from varejo.sources import feeds
from varejo.sources.archives import read_archives

#: The marker of a night whose enriched lines and list of members are written.
STAGED = "vendas_enriquecidas"
EXPORTED = "vendas_parquet"


class StopRequested(RuntimeError):
    """Raised when a run is asked to stop after a step (to exercise resume)."""


@dataclass
class NightlyOptions:
    quarantine: bool = False
    jdbc_url: str | None = None
    jdbc_table: str = "vendas"
    jdbc_properties: dict[str, str] = field(default_factory=dict)
    collection_factory: Callable[[], object] | None = None
    stop_after: str | None = None


MEMBER = ["archive", "member", "digest"]


def content_mark(*inputs: DataFrame) -> str:
    """A short name for the rows of ``inputs``, in whatever order they come."""
    marks = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
             for df in inputs]
    return hashlib.md5(repr([tuple(mark) for mark in marks]).encode()).hexdigest()[:16]


def night_dir(out_dir: str, night: str) -> str:
    return f"{out_dir}/noites/{night}"


def _marker(folder: str, step: str) -> str:
    return f"{folder}/_committed/{step}"


def is_committed(spark: SparkSession, folder: str, step: str) -> bool:
    try:
        return bool(spark.read.schema("etapa string").json(_marker(folder, step)).limit(1).collect())
    except AnalysisException:
        return False


def _commit(spark: SparkSession, folder: str, step: str) -> None:
    (spark.createDataFrame([(step, folder.rsplit("/", 1)[-1])], "etapa string, noite string")
     .withColumn("concluida_em", F.current_timestamp())
     .coalesce(1).write.mode("overwrite").json(_marker(folder, step)))


def staged_nights(spark: SparkSession, out_dir: str, step: str = STAGED) -> list[str]:
    """Names of the nights whose lines are loaded, whether or not all outputs followed, or
    of those that finished another ``step``."""
    try:
        done = spark.read.schema("noite string").json(_marker(night_dir(out_dir, "*"), step))
        return sorted(row.noite for row in done.collect())
    except AnalysisException:
        return []


def new_sales_members(spark: SparkSession, feed: DataFrame, out_dir: str, night: str) -> DataFrame:
    """The sales members that no other night loaded, each as it first arrived."""
    keyed = feed.where(F.col("dataset") == "vendas").withColumn("digest", F.sha2("body", 256))
    first = keyed.groupBy(*MEMBER).agg(F.min("arrived_at").alias("first_arrival"))
    ledgers = [f"{night_dir(out_dir, other)}/membros" for other in staged_nights(spark, out_dir) if other != night]
    if ledgers:
        first = first.join(spark.read.schema(first.select(*MEMBER).schema).parquet(*ledgers), MEMBER, "left_anti")
    return (keyed.join(bounded_broadcast(first), MEMBER)
            .where(F.col("arrived_at").eqNullSafe(F.col("first_arrival"))).drop("first_arrival"))


def delivered_sales(feed: DataFrame) -> DataFrame:
    """Typed sales lines of every delivered sales member, with the member's
    arrival time as the lines' arrival."""
    typed = feeds.typed_records(feeds.member_records(feed, "vendas"), "vendas",
                                fail_on_collision=True, keep=("arrived_at",))
    return typed.select(*SALES_COLUMNS, "arrived_at")


def run(spark: SparkSession, feed: DataFrame, out_dir: str,
        options: NightlyOptions | None = None) -> DataFrame:
    """Run (or resume) the nightly job from delivered members into ``out_dir``;
    returns one row per output with the rows it holds.

    ``feed`` may repeat members loaded before. The masters are built from it, so it
    must hold their deliveries of earlier nights too.
    """
    night = content_mark(feed)
    members = new_sales_members(spark, feed, out_dir, night)
    return publish(spark, delivered_sales(members), upserts.delivered_master(feed, "produtos"),
                   upserts.delivered_master(feed, "clientes"), out_dir, options, night,
                   members.select(*MEMBER).distinct())


def run_archives(spark: SparkSession, archive_dir: str, out_dir: str,
                 options: NightlyOptions | None = None) -> DataFrame:
    """The nightly job straight from a folder of ZIP deliveries: the members
    are landed once as Parquet under ``out_dir`` and parsed from there."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(archive_dir)
    landed = f"{out_dir}/entregas/{content_mark(listing.select('path', 'modificationTime', 'length'))}"
    if not is_committed(spark, landed, "entregas"):
        read_archives(spark, archive_dir).write.mode("overwrite").parquet(f"{landed}/membros")
        _commit(spark, landed, "entregas")
    return run(spark, spark.read.parquet(f"{landed}/membros"), out_dir, options)


def publish(spark: SparkSession, lines: DataFrame, products: DataFrame, customers: DataFrame,
            out_dir: str, options: NightlyOptions | None = None, night: str | None = None,
            members: DataFrame | None = None) -> DataFrame:
    """Steps 2 to 4 for typed sales lines and the two masters (resumable).

    ``night`` names the input (by default its content does) and ``members`` lists
    the delivered members behind ``lines``, which later nights then skip.
    """
    opts = options or NightlyOptions()
    night = night or content_mark(lines, products, customers)
    staging = night_dir(out_dir, night)

    def step(name: str, action: Callable[[], None]) -> None:
        if not is_committed(spark, staging, name):
            action()
            _commit(spark, staging, name)
        if opts.stop_after == name:
            raise StopRequested(f"stopped after {name}")

    def quarantine() -> None:
        bad = enrich.key_violations(lines.select(*LINE_COLUMNS))
        if not opts.quarantine:
            enrich.assert_no_key_violations(lines)
        bad.write.mode("overwrite").parquet(f"{staging}/quarentena")

    step("quarentena", quarantine)
    staged = f"{staging}/vendas_enriquecidas"

    def stage() -> None:
        loaded = members if members is not None else spark.createDataFrame([], "archive string, member string, digest string")
        loaded.write.mode("overwrite").parquet(f"{staging}/membros")
        enrich.enrich_sales(lines, products, customers).write.mode("overwrite").parquet(staged)

    step(STAGED, stage)
    enriched = loaded_lines(spark, out_dir, staged_nights(spark, out_dir))
    one_each = enriched.withColumn(enrich.WEIGHT, F.lit(1).cast("long"))

    if opts.jdbc_url:
        step("tabela_vendas", lambda: jdbc.replace_table(
            enriched, opts.jdbc_url, opts.jdbc_table, opts.jdbc_properties))

    snapshot = enriched.select("cod_id_cliente", "nom_nome").distinct()
    if opts.collection_factory is not None:
        step("colecao_clientes", lambda: documents.refresh_collection(snapshot, opts.collection_factory))
    else:
        step("colecao_clientes", lambda: reports.write_customer_collection(
            snapshot, f"{out_dir}/colecao_clientes"))

    def export() -> None:
        # The months of nights that failed before their export are made up for.
        waiting = set(staged_nights(spark, out_dir)) - set(staged_nights(spark, out_dir, EXPORTED))
        reports.export_months(reports.in_months_of(enriched, loaded_lines(spark, out_dir, sorted({night, *waiting}))),
                              f"{out_dir}/vendas_parquet")

    step(EXPORTED, export)
    step("divergencias", lambda: reports.write_discrepancies(
        enriched, products, customers, f"{out_dir}/divergencias").collect())
    step("indicadores_sql", lambda: reports.write_indicator_reports(
        enriched, lambda columns: one_each, f"{out_dir}/indicadores_sql").collect())
    return summary(spark, out_dir, opts)


def loaded_lines(spark: SparkSession, out_dir: str, nights: list[str]) -> DataFrame:
    """The enriched lines that ``nights`` loaded."""
    return spark.read.parquet(*[f"{night_dir(out_dir, night)}/vendas_enriquecidas" for night in nights])


def summary(spark: SparkSession, out_dir: str, options: NightlyOptions | None = None) -> DataFrame:
    """(saida, linhas) for each output in ``out_dir`` after the nights loaded so far."""
    nights = staged_nights(spark, out_dir)
    parts = [
        ("quarentena", spark.read.parquet(*[f"{night_dir(out_dir, n)}/quarentena" for n in nights])),
        ("vendas_enriquecidas", loaded_lines(spark, out_dir, nights)),
        ("vendas_parquet", reports.read_months(spark, f"{out_dir}/vendas_parquet")),
    ]
    if options is None or options.collection_factory is None:
        parts.append(("colecao_clientes",
                      reports.read_customer_collection(spark, f"{out_dir}/colecao_clientes")))
    for name in reports.DISCREPANCY_LISTS:
        schema = T.StructType([T.StructField(name, T.LongType())])
        parts.append((f"divergencias/{name}",
                      files.read_report_csv(spark, f"{out_dir}/divergencias/{name}.csv", schema)))
    for name in reports.INDICATORS:
        parts.append((f"indicadores_sql/{name}",
                      spark.read.option("header", "true").csv(f"{out_dir}/indicadores_sql/{name}.csv")))
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("saida"), "linhas")
        out = row if out is None else out.unionByName(row)
    return out
