"""Customer segments, demand forecast and receipt anomaly scores.

* Segments: k-means (Spark ML) over standardised recency, frequency, value,
  basket size and discount share of each customer, plus the company flag from
  the customer master.
* Forecast: for each store and product category, the next 28 days after the
  last sale date, each predicted as the mean line count of the same weekday
  over the last eight weeks (days without sales count as zero).
* Anomalies: each receipt's net value, line count and discount share compared
  with the other receipts of its store and day through robust z-scores
  (distance from the median in units of the median absolute deviation).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.functions.dates import weekday_number
from varejo.functions.text import code
from varejo.operators.customers import RFM_REFERENCE_DATE
from varejo.operators.enrich import repaired_lines
from varejo.operators.joins import bounded_broadcast
from varejo.operators.sales import with_sale_date
from varejo.schema import (ARRIVED_AT, CATEGORY, CUSTOMER, CUSTOMER_TYPE, DAY, DISCOUNT, GROSS, NET,
                           PRODUCT, RECEIPT, STORE)

SEGMENTS = 5
SEED = 42
HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 8
ANOMALY_Z = 3.5
MAD_SCALE = 1.4826
#: Each measure's smallest deviation, for days with few receipts or receipts mostly
#: alike: a factor of e in net value, three lines, a discount of 10%.
SMALLEST_DEVIATION = {"log_liquido": 1.0, "linhas": 3.0, "pct_desconto": 0.1}


def customer_features(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    kept = with_sale_date(repaired_lines(lines)).where(F.col(CUSTOMER).isNotNull())
    per_customer = kept.groupBy(CUSTOMER).agg(
        F.datediff(F.lit(RFM_REFERENCE_DATE), F.max("data")).alias("recencia_dias"),
        F.count_distinct(RECEIPT).alias("frequencia"),
        F.coalesce(F.sum(NET), F.lit(0)).cast("double").alias("valor"),
        F.count(F.lit(1)).alias("linhas"),
        F.avg(F.when(F.col(DISCOUNT) > 0, 1.0).otherwise(0.0)).alias("pct_desconto"))
    company = (shoppers.groupBy(CUSTOMER)
               .agg(F.max(F.when(code(F.col(CUSTOMER_TYPE)) == "PJ", 1.0).otherwise(0.0))
                    .alias("empresa")))
    return (per_customer.join(company, CUSTOMER, "left")
            .select(CUSTOMER, "recencia_dias", "frequencia", "valor",
                    (F.col("linhas") / F.col("frequencia")).alias("itens_por_cupom"),
                    "pct_desconto", F.coalesce("empresa", F.lit(0.0)).alias("empresa")))


def customer_segments(lines: DataFrame, shoppers: DataFrame, k: int = SEGMENTS,
                      seed: int = SEED) -> DataFrame:
    """Each customer's segment (0..k-1) and the features it was chosen from."""
    feats = customer_features(lines, shoppers)
    model_input = feats.select(
        "*", F.log1p("frequencia").alias("f_freq"),
        F.log1p(F.greatest(F.col("valor"), F.lit(0.0))).alias("f_valor"),
        F.col("recencia_dias").cast("double").alias("f_rec"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_rec", "f_freq", "f_valor", "itens_por_cupom",
                                   "pct_desconto", "empresa"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segmento"),
    ])
    scored = pipeline.fit(model_input).transform(model_input)
    return scored.select(CUSTOMER, F.col("segmento").cast("int"), "recencia_dias", "frequencia",
                         "valor", "itens_por_cupom", "pct_desconto", "empresa")


def daily_demand_forecast(lines: DataFrame, products: DataFrame, horizon: int = HORIZON_DAYS,
                          half_life: int = HALF_LIFE_WEEKS) -> DataFrame:
    """(store, category, date, previsao) for the ``horizon`` days after the
    last sale date, for every series ever sold.

    The forecast is the mean count of the series' lines on that weekday over the
    whole history, a week ``half_life`` weeks older weighing half as much. Sale
    dates after the latest arrival are typing errors and are left out.
    """
    category = bounded_broadcast(products.groupBy(PRODUCT).agg(F.min(CATEGORY).alias(CATEGORY)))
    dated = with_sale_date(lines).where(F.col(STORE).isNotNull())
    latest = lines.agg(F.to_date(F.max(ARRIVED_AT))).first()[0]
    if latest is not None:
        dated = dated.where(F.col("data") <= F.lit(latest))
    first, last = dated.agg(F.min("data"), F.max("data")).first()
    if last is None:
        return dated.select(STORE, F.lit(None).cast("bigint").alias(CATEGORY),
                            F.col("data"), F.lit(0.0).alias("previsao")).limit(0)
    weeks = (last - first).days // 7 + 1
    total_weight = sum(0.5 ** (week / half_life) for week in range(weeks))
    per_week = (dated.join(category, PRODUCT, "left")
                .groupBy(STORE, CATEGORY, weekday_number(F.col("data")).alias("dow"),
                         F.floor(F.datediff(F.lit(last), "data") / 7).alias("week"))
                .agg(F.count(F.lit(1)).alias("n")))
    recent = (per_week.groupBy(STORE, CATEGORY, "dow")
              .agg((F.sum(F.col("n") * F.pow(F.lit(0.5), F.col("week") / half_life)) / total_weight)
                   .alias("previsao")))
    series = recent.select(STORE, CATEGORY).distinct()
    days = series.select(STORE, CATEGORY, F.explode(F.sequence(
        F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon))).alias("data"))
    # Series keys may be null (lines whose product has no category): match
    # them null-safe.
    return (_join_on_group(days.withColumn("dow", weekday_number(F.col("data"))), recent,
                           [STORE, CATEGORY, "dow"])
            .select(STORE, CATEGORY, "data", F.coalesce("previsao", F.lit(0.0)).alias("previsao")))


def _join_on_group(left: DataFrame, right: DataFrame, group: list[str]) -> DataFrame:
    """Left join on the group columns, a null matching a null."""
    renamed = right.select(*[F.col(c).alias(f"__{c}") for c in group],
                           *[c for c in right.columns if c not in group])
    cond = [left[c].eqNullSafe(renamed[f"__{c}"]) for c in group]
    return left.join(renamed, cond, "left").drop(*[f"__{c}" for c in group])


def anomalous_receipts(lines: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    """Receipts with robust z-scores of net value, lines and discount share
    against their store and day; ``anomalo`` when the largest exceeds the
    threshold."""
    receipts = (repaired_lines(lines).groupBy(RECEIPT)
                .agg(F.min(STORE).alias(STORE), F.min(DAY).alias(DAY),
                     F.coalesce(F.sum(NET), F.lit(0)).cast("double").alias("liquido"),
                     F.count(F.lit(1)).cast("double").alias("linhas"),
                     (F.coalesce(F.sum(DISCOUNT), F.lit(0)) /
                      F.greatest(F.abs(F.sum(GROSS)), F.lit(0.01))).cast("double").alias("pct_desconto")))
    # Net values are spread over orders of magnitude, so their logarithms are compared.
    receipts = receipts.withColumn("log_liquido", F.signum("liquido") * F.log1p(F.abs("liquido")))
    metrics = list(SMALLEST_DEVIATION)
    group = [STORE, DAY]
    medians = receipts.groupBy(*group).agg(
        *[F.percentile_approx(m, 0.5, 1000).alias(f"med_{m}") for m in metrics])
    with_med = _join_on_group(receipts, medians, group)
    mads = with_med.groupBy(*group).agg(
        *[F.percentile_approx(F.abs(F.col(m) - F.col(f"med_{m}")), 0.5, 1000).alias(f"mad_{m}")
          for m in metrics])
    scored = _join_on_group(with_med, mads, group)
    z = [F.abs(F.col(m) - F.col(f"med_{m}")) / F.greatest(F.lit(MAD_SCALE) * F.col(f"mad_{m}"), F.lit(least))
         for m, least in SMALLEST_DEVIATION.items()]
    return (scored.withColumn("score", F.greatest(*z))
            .select(F.col(RECEIPT).alias("cupom"), STORE, DAY, "liquido", "linhas", "pct_desconto",
                    "score", (F.col("score") > threshold).alias("anomalo")))
