"""Approximate aggregates and sampling.

Distinct counts use HLL sketches (Apache DataSketches, built into Spark),
merged map-side, so each task sends one small sketch per group instead of
every distinct value.
Quantiles use Spark's mergeable quantile summaries (percentile_approx).
Sampling is Bernoulli per line with a fixed seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.operators.enrich import repaired_lines
from varejo.operators.sales import receipt_values
from varejo.schema import DAY, PRODUCT, RECEIPT, STORE
from varejo.session import ensure_checkpoint_dir

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct non-null values of ``col``.

    A DataSketches HLL sketch with 2^lg_k registers: below about 3/4 of 2^lg_k
    distinct values it holds the exact list of value hashes, so small counts
    are exact; above, the relative standard error is about 1.04 / 2^(lg_k/2)
    (0.8% for lg_k = 14). Sketches merge map-side, one per group per task.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_products_per_day(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null products per stored date (every line)."""
    return (lines.groupBy(DAY)
            .agg(approx_distinct(PRODUCT, lg_k).alias("qtd_produtos_distintos")))


def approx_receipts_per_day(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct repaired receipts per stored date."""
    return (repaired_lines(lines).groupBy(DAY)
            .agg(approx_distinct(RECEIPT, lg_k).alias("qtd_vendas")))


def approx_receipt_value_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per store (a receipt's smallest store): receipts, and approximate median
    and 90th percentile of receipt net value."""
    q = F.percentile_approx(F.col("net").cast("double"), [0.5, 0.9], accuracy)
    return (receipt_values(lines).groupBy(STORE)
            .agg(F.count(F.lit(1)).alias("cupons"), q.alias("q"))
            .select(STORE, "cupons", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def heavy_hitter_products(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products with at least ``share`` of all lines, with their line counts.

    One pass over the lines: they are counted per product with map-side
    combining (each task sends at most one partial count per product), the
    per-product counts are written once to the checkpoint folder, and the
    total is their sum, so counts are exact.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    counts = lines.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("linhas")).checkpoint()
    total = counts.agg(F.sum("linhas")).first()[0] or 0
    return (counts.where(F.col(PRODUCT).isNotNull() & (F.col("linhas") >= F.lit(total * share)))
            .select(PRODUCT, "linhas"))


def stratified_line_sample(lines: DataFrame, fraction: float = SAMPLE_FRACTION,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Each line kept with probability ``fraction``, the same in every store.

    The seed, the line's file and its position there decide, so a rerun keeps the
    same lines however Spark splits the files, and equal lines are drawn apart.
    ``lines`` must be read from Parquet.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return lines.where(F.pmod(draw, F.lit(1 << 40)) < int(fraction * (1 << 40)))


# Reference SQL (DuckDB over receipt_lines): the exact heavy hitters.
HEAVY_HITTER_PRODUCTS_SQL = """
WITH c AS (SELECT cod_id_produto, count(*) AS linhas FROM receipt_lines GROUP BY 1)
SELECT cod_id_produto, linhas FROM c
WHERE cod_id_produto IS NOT NULL AND linhas >= 0.01 * (SELECT sum(linhas) FROM c)
"""
