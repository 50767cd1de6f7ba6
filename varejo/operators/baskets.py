"""Market-basket analysis over repaired receipts.

A receipt's basket is its set of distinct non-null product ids; the support
of a product set is the number of receipts whose basket holds it, and R is the
number of receipts with a non-empty basket. Support thresholds are exact
integers, ceil(fraction * R), computed in integer arithmetic.

Frequent pairs use Apriori pruning: only products that are themselves
frequent can be in a frequent pair, so baskets are cut down to those products
before a self-join on the receipt counts pairs. The join shuffles by receipt;
AQE splits an oversized receipt across tasks. Itemsets of any size and
association rules come from Spark MLlib's parallel FP-growth.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.operators.enrich import REPAIRED_LINES_SQL, repaired_lines
from varejo.operators.joins import bounded_broadcast
from varejo.schema import PRODUCT, RECEIPT
from varejo.session import ensure_checkpoint_dir

PAIR_SUPPORT = Fraction(5, 10_000)
ITEMSET_SUPPORT = Fraction(2, 1_000)
RULE_CONFIDENCE = 0.3


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (receipt, product) pairs of well-keyed lines with a product."""
    return (repaired_lines(lines).where(F.col(PRODUCT).isNotNull())
            .select(F.col(RECEIPT).alias("cupom"), F.col(PRODUCT).alias("item")).distinct())


def min_count(receipts: int, fraction: Fraction) -> int:
    """ceil(fraction * receipts), exactly."""
    num = fraction.numerator * receipts
    return -(-num // fraction.denominator)


def item_support(items: DataFrame) -> DataFrame:
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("suporte"))


def count_receipts(items: DataFrame) -> int:
    return items.select("cupom").distinct().count()


def pair_support(items: DataFrame, min_support: int) -> DataFrame:
    """(a, b, suporte) for a < b with at least ``min_support`` shared receipts."""
    kept = items
    if min_support > 1:  # every item is on one receipt at least
        frequent = bounded_broadcast(item_support(items).where(F.col("suporte") >= min_support)
                                     .select("item"))
        kept = items.join(frequent, "item", "left_semi")
    left = kept.select("cupom", F.col("item").alias("a"))
    right = kept.select("cupom", F.col("item").alias("b"))
    return (left.join(right, "cupom").where(F.col("a") < F.col("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("suporte"))
            .where(F.col("suporte") >= min_support))


def materialized_items(lines: DataFrame) -> DataFrame:
    """Basket items written once to the shared checkpoint folder, for jobs
    that read them several times."""
    ensure_checkpoint_dir(lines.sparkSession)
    return basket_items(lines).checkpoint()


def frequent_product_pairs(lines: DataFrame, fraction: Fraction = PAIR_SUPPORT) -> DataFrame:
    """Pairs bought together on at least ``fraction`` of receipts, with lift."""
    items = materialized_items(lines)
    receipts = count_receipts(items)
    threshold = min_count(receipts, fraction)
    pairs = pair_support(items, threshold)
    single = bounded_broadcast(item_support(items))
    sa = single.select(F.col("item").alias("a"), F.col("suporte").alias("sa"))
    sb = single.select(F.col("item").alias("b"), F.col("suporte").alias("sb"))
    lift = F.col("suporte").cast("double") * F.lit(float(receipts)) / (F.col("sa") * F.col("sb")).cast("double")
    return (pairs.join(sa, "a").join(sb, "b")
            .select(F.col("a").alias("produto_a"), F.col("b").alias("produto_b"), "suporte",
                    lift.alias("lift")))


def _fp_growth(lines: DataFrame, fraction: Fraction, confidence: float):
    items = basket_items(lines)
    baskets = items.groupBy("cupom").agg(F.collect_set("item").alias("items"))
    receipts = baskets.count()
    threshold = min_count(receipts, fraction)
    # FP-growth keeps itemsets with count >= ceil(minSupport * receipts); this
    # minSupport makes that bound exactly ``threshold``.
    min_support = (threshold - 0.5) / receipts if receipts else 1.0
    model = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=confidence).fit(baskets)
    return model, receipts


def frequent_itemsets(lines: DataFrame, fraction: Fraction = ITEMSET_SUPPORT) -> DataFrame:
    """All product sets on at least ``fraction`` of receipts, any size."""
    model, _ = _fp_growth(lines, fraction, RULE_CONFIDENCE)
    return model.freqItemsets.select(F.array_sort("items").alias("itens"),
                                     F.size("items").cast("int").alias("tamanho"),
                                     F.col("freq").alias("suporte"))


def association_rules(lines: DataFrame, fraction: Fraction = ITEMSET_SUPPORT,
                      confidence: float = RULE_CONFIDENCE) -> DataFrame:
    """Rules X -> y with support(X + y) at least the threshold and confidence
    at least ``confidence``; lift = confidence * R / support(y)."""
    model, _ = _fp_growth(lines, fraction, confidence)
    sets = model.freqItemsets.select(F.array_sort("items").alias("k"), F.col("freq").alias("suporte"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedente"),
        F.col("consequent")[0].alias("consequente"),
        F.col("confidence").cast("double").alias("confianca"),
        F.col("lift").cast("double").alias("lift"))
    whole = F.array_sort(F.concat("antecedente", F.array("consequente")))
    return (rules.join(sets, whole == sets["k"])
            .select("antecedente", "consequente", "suporte", "confianca", "lift"))


# Reference SQL (DuckDB over receipt_lines) for the frequent pairs.
FREQUENT_PRODUCT_PAIRS_SQL = REPAIRED_LINES_SQL + """
, b AS (SELECT DISTINCT cod_id_venda_unico AS c, cod_id_produto AS i FROM repaired
        WHERE cod_id_produto IS NOT NULL),
r AS (SELECT count(DISTINCT c) AS n FROM b),
s AS (SELECT i, count(*) AS s FROM b GROUP BY i),
p AS (SELECT x.i AS a, y.i AS b, count(*) AS sup FROM b x JOIN b y ON x.c = y.c AND x.i < y.i
      GROUP BY 1, 2)
SELECT p.a AS produto_a, p.b AS produto_b, p.sup AS suporte,
       CAST(p.sup AS DOUBLE) * r.n / (sa.s * sb.s) AS lift
FROM p, r, s sa, s sb
WHERE sa.i = p.a AND sb.i = p.b AND p.sup >= ceil(0.0005 * r.n)
"""
