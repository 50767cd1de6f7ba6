"""Streaming jobs: lines and delivered members processed as they arrive.

Every query keeps its progress (and state, where it has any) in a checkpoint
folder, so a stop and restart at any point resumes where it stopped. File
sinks commit each micro-batch exactly once through their metadata log;
``foreachBatch`` sinks write each batch to a folder named by its batch id,
so a replayed batch overwrites itself instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varejo.functions.dates import (MICROS_PER_DAY, SALE_DATE_SQL, micros_after_day_start,
                                    sale_date)
from varejo.operators.enrich import (ENRICH_SALES_SQL, REPAIRED_LINES_SQL, enrich_sales,
                                     key_violations, repaired_lines)
from varejo.schema import ARRIVED_AT, DAY, NET, RECEIPT, STORE
from varejo.sources import feeds

TOO_LATE_DAYS = 7
OUT_OF_ORDER_DAYS = 45


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``file_glob``) read
    as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def enrich_stream(lines: DataFrame, products: DataFrame, shoppers: DataFrame, out_dir: str,
                  checkpoint_dir: str, available_now: bool = False) -> list[StreamingQuery]:
    """Enrich arriving lines against the static masters into
    ``<out_dir>/enriquecidas`` and quarantine malformed keys into
    ``<out_dir>/quarentena``; both append-only Parquet file sinks."""
    good = enrich_sales(lines, products, shoppers)
    bad = key_violations(lines)
    q1 = _run(good.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/enriquecidas")
              .option("path", f"{out_dir}/enriquecidas"), available_now)
    q2 = _run(bad.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/quarentena")
              .option("path", f"{out_dir}/quarentena"), available_now)
    return [q1, q2]


def receipt_day_pairs(lines: DataFrame) -> DataFrame:
    """(sale date, repaired receipt) pairs of kept lines, most repeats removed. A line
    is dropped when its date is missing or impossible, its key malformed, or it
    arrived more than 7 days after the start of its sale date. State ages by arrival
    time, so a mistyped sale date cannot push other lines out; the delay is longer
    than lines arrive out of order."""
    kept = (repaired_lines(lines, keep_arrival=True)
            .withColumn("data", sale_date(F.col(DAY)))
            .where(F.col("data").isNotNull())
            .where(micros_after_day_start(F.col(ARRIVED_AT), F.col("data"))
                   <= TOO_LATE_DAYS * MICROS_PER_DAY))
    return (kept.select("data", F.col(RECEIPT).alias("cupom"), ARRIVED_AT)
            .withWatermark(ARRIVED_AT, f"{OUT_OF_ORDER_DAYS} days")
            .dropDuplicatesWithinWatermark(["data", "cupom"]))


def receipts_per_day_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                            available_now: bool = False) -> StreamingQuery:
    """Keep the distinct (date, receipt) pairs in ``<out_dir>/pares``; the
    per-day counts are ``receipts_per_day_result``."""
    pairs = receipt_day_pairs(lines).select("data", "cupom")
    return _run(pairs.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint_dir)
                .option("path", f"{out_dir}/pares"), available_now)


def receipts_per_day_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Receipts per day; a pair that came again after its state had aged counts once."""
    return (spark.read.parquet(f"{out_dir}/pares").distinct().groupBy("data")
            .agg(F.count(F.lit(1)).alias("qtd_vendas")))


def store_totals(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col(STORE).isNotNull()).groupBy(STORE)
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.sum(NET).cast("decimal(28,4)").alias("liquido"),
                 F.max(ARRIVED_AT).alias("ultima_chegada")))


def store_totals_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = False) -> StreamingQuery:
    """Running totals per store in update mode; each micro-batch's updated
    stores land in ``<out_dir>/atualizacoes/lote=<batch id>``."""
    def write_updates(batch: DataFrame, batch_id: int) -> None:
        # The folder name carries the batch id (read back as column ``lote``).
        batch.write.mode("overwrite").parquet(f"{out_dir}/atualizacoes/lote={batch_id}")

    return _run(store_totals(lines).writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint_dir)
                .foreachBatch(write_updates), available_now)


def store_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest update of each store."""
    updates = spark.read.parquet(f"{out_dir}/atualizacoes")
    latest = F.max(F.struct("lote", "linhas", "liquido", "ultima_chegada"))
    return (updates.groupBy(STORE).agg(latest.alias("u"))
            .select(STORE, "u.linhas", "u.liquido", "u.ultima_chegada"))


def feed_ingest_stream(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = False) -> StreamingQuery:
    """Parse arriving sales members once per distinct (archive, member, body)
    into typed lines in ``<out_dir>/vendas``. The de-duplication state holds
    only the member names and a hash of the body."""
    members = (feed.where(F.col("dataset") == "vendas")
               .withColumn("h", F.sha2(F.col("body"), 256))
               .dropDuplicates(["archive", "member", "h"]))
    typed = feeds.typed_records(feeds.records_of(members), "vendas", fail_on_collision=True)
    return _run(typed.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint_dir)
                .option("path", f"{out_dir}/vendas"), available_now)


# Reference SQL (DuckDB over receipt_lines): what each sink holds once the
# whole table has streamed through.
STREAM_ENRICH_SALES_SQL = ENRICH_SALES_SQL

STREAM_RECEIPTS_PER_DAY_SQL = REPAIRED_LINES_SQL + """
, x AS (SELECT *, """ + SALE_DATE_SQL.format(c="num_anomesdia") + """ AS data FROM repaired)
SELECT data, count(DISTINCT cod_id_venda_unico) AS qtd_vendas FROM x
WHERE data IS NOT NULL AND arrived_at <= CAST(data AS TIMESTAMPTZ) + INTERVAL 7 DAY
GROUP BY data
"""

STREAM_STORE_RUNNING_TOTALS_SQL = """
SELECT cod_id_loja, count(*) AS linhas, CAST(sum(val_valor_com_desc) AS DECIMAL(28,4)) AS liquido,
       max(arrived_at) AS ultima_chegada
FROM receipt_lines WHERE cod_id_loja IS NOT NULL GROUP BY cod_id_loja
"""
