"""Products that a customer hasn't bought yet but customers like them have.

Products get factors from implicit feedback: how often customers bought them. They are
learned by alternating least squares from a bounded draw of customers. Every customer's
own factors then follow from their purchases in closed form, so all customers get
recommendations, and a new one does without learning anew.

Products are kept in groups of alike ones. The limits of a group tell how well any of its
products can score, so only the few groups that can hold one of the best are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.schema import CUSTOMER, PRODUCT
from varejo.session import ensure_checkpoint_dir

#: Customers from whose purchases the products' factors are learned.
LEARN_CUSTOMERS = 1_000_000
RANK = 12
ALPHA = 2.0
REGULARISATION = 0.1
#: How much a customer's taste may add to a product's popularity, the logarithm of its
#: customers. The purchases tell which weight finds most of what was held out.
TASTE_WEIGHTS = (0.0, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
TRIAL_CUSTOMERS = 20_000


def purchases(lines: DataFrame) -> DataFrame:
    """How many lines each customer has of each product; null ids take no part."""
    known = lines.where(F.col(CUSTOMER).isNotNull() & F.col(PRODUCT).isNotNull())
    return known.groupBy(CUSTOMER, PRODUCT).agg(F.count(F.lit(1)).alias("n"))


def product_factors(bought: DataFrame, catalogue: DataFrame, customers: int = LEARN_CUSTOMERS) -> np.ndarray:
    """A row of factors for every ``item`` of the catalogue (zeros where none were learned)."""
    found = bought.select(F.approx_count_distinct(CUSTOMER)).first()[0]
    drawn = bought.where(F.pmod(F.xxhash64(CUSTOMER), F.lit(max(1, -(-found // customers)))) == 0)
    rated = drawn.join(F.broadcast(catalogue), PRODUCT).select(
        F.pmod(F.xxhash64(CUSTOMER), F.lit(2**31 - 1)).cast("int").alias("user"), "item", F.log1p("n").alias("rating"))
    model = ALS(rank=RANK, maxIter=10, regParam=REGULARISATION, implicitPrefs=True, alpha=ALPHA, userCol="user", itemCol="item",
                ratingCol="rating", seed=3).fit(rated)
    learned = model.itemFactors.toArrow()
    factors = np.zeros((catalogue.count(), RANK), np.float32)
    factors[learned["id"].to_numpy()] = learned["features"].combine_chunks().flatten().to_numpy().reshape(-1, RANK)
    return factors


def alike_groups(points: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``points`` in groups of at most ``size``, one group a row, filled up with -1.
    Groups are halved where their points lie farthest apart."""
    halvings = max(0, int(np.ceil(np.log2(len(points) / size))))
    groups = [np.arange(len(points))]
    for _ in range(halvings):
        halves = []
        for group in groups:
            inside, middle = points[group], len(group) // 2
            order = np.argpartition(inside[:, np.argmax(np.ptp(inside, axis=0))], middle)
            halves += [group[order[:middle]], group[order[middle:]]]
        groups = halves
    filled = np.full((len(groups), max(map(len, groups))), -1, np.int32)
    for row, group in zip(filled, groups, strict=True):
        row[:len(group)] = group
    return filled


class Scorer:
    """Finds the products that score best for one customer."""

    GROUP = 256

    def __init__(self, ids: np.ndarray, customers: np.ndarray, factors: np.ndarray):
        self.ids, self.popularity, self.factors = ids, np.log(customers), factors
        wide = factors.astype(np.float64)
        self.gram = wide.T @ wide + REGULARISATION * np.eye(factors.shape[1])
        points = np.column_stack([self.popularity, wide])
        self.groups = alike_groups(points, self.GROUP)
        # A group that isn't full repeats its first product here.
        members = np.where(self.groups < 0, self.groups[:, :1], self.groups)
        self.low, self.high = (np.array([limit(points[m], axis=0) for m in members]) for limit in (np.min, np.max))

    def taste(self, items: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The customer's factors: their product with a product's tell how well it goes
        with what the customer bought."""
        weight, own = ALPHA * np.log1p(counts), self.factors[items].astype(np.float64)
        return np.linalg.solve(self.gram + (own.T * weight) @ own, own.T @ (1 + weight))

    def best(self, taste: np.ndarray, bought: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` best products that aren't among those bought, and their scores."""
        want = np.concatenate([[1.0], taste])
        limits = self.high @ np.maximum(want, 0) + self.low @ np.minimum(want, 0)
        few = min(len(limits), 4 + 2 * (n + len(bought)) // self.GROUP)
        chosen = np.argpartition(-limits, few - 1)[:few]
        items, scores = self.top(chosen, taste, bought, n)
        # Rounding may put a limit slightly below the score of its product.
        least = scores[-1] - 1e-9 * (1 + abs(scores[-1])) if len(items) == n else -np.inf
        able = np.flatnonzero(limits >= least)
        return self.top(able, taste, bought, n) if len(np.setdiff1d(able, chosen, assume_unique=True)) else (items, scores)

    def top(self, groups: np.ndarray, taste: np.ndarray, bought: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        items = self.groups[groups].ravel()
        items = items[items >= 0]
        scores = self.popularity[items] + self.factors[items] @ taste
        most = n + len(bought)
        if most < len(items):
            kept = scores >= np.partition(scores, len(scores) - most)[len(scores) - most]
            items, scores = items[kept], scores[kept]
        new = ~np.isin(items, bought)
        items, scores = items[new], scores[new]
        order = np.lexsort((self.ids[items], -scores))[:n]
        return items[order], scores[order]


def items_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for customer, items in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        yield customer, np.array([i["item"] for i in items]), np.array([i["n"] for i in items])


def best_weight(baskets: DataFrame, shared: Broadcast, n: int) -> float:
    """The weight of taste with which most products held out, one for each customer of a
    bounded draw, are among the ``n`` best."""
    def attempt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, hits = shared.value, np.zeros(len(TASTE_WEIGHTS), np.int64)
        for batch in batches:
            for customer, items, counts in items_of(batch):
                if len(items) > 1:
                    order = np.argsort(items)
                    hidden, *rest = np.roll(order, -(customer % len(items)))
                    taste = scorer.taste(items[rest], counts[rest])
                    hits += [items[hidden] in scorer.best(w * taste, items[rest], n)[0] for w in TASTE_WEIGHTS]
        yield pa.RecordBatch.from_arrays([pa.array(TASTE_WEIGHTS), pa.array(hits)], ["weight", "hits"])

    share = max(1, -(-baskets.count() // TRIAL_CUSTOMERS))
    trial = baskets.where(F.pmod(F.xxhash64(CUSTOMER, F.lit("trial")), F.lit(share)) == 0)
    hits = trial.mapInArrow(attempt, "weight double, hits long").groupBy("weight").agg(F.sum("hits").alias("hits"))
    return hits.orderBy(F.desc("hits"), "weight").first()["weight"]


def recommend(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best products for every customer with a purchase: cod_id_cliente, posicao
    (from 1), cod_id_produto and nota, which orders them.

    Only products in ``lines`` are recommended, and none that the customer has bought, so a
    customer who has bought nearly everything gets fewer. The catalogue must fit a task.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    bought = purchases(lines).checkpoint()
    products = bought.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("customers")).toArrow().sort_by(PRODUCT)
    if not len(products):
        return spark.createDataFrame([], f"{CUSTOMER} long, posicao int, {PRODUCT} long, nota double")
    catalogue = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(products), dtype=np.int32)), PRODUCT: products[PRODUCT]}))
    scorer = Scorer(products[PRODUCT].to_numpy(), products["customers"].to_numpy(), product_factors(bought, catalogue))
    shared = spark.sparkContext.broadcast(scorer)
    baskets = (bought.join(F.broadcast(catalogue), PRODUCT).groupBy(CUSTOMER)
               .agg(F.collect_list(F.struct("item", "n")).alias("items")))
    weight = best_weight(baskets, shared, n)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list, list] = ([], [], [], [])
            for customer, items, counts in items_of(batch):
                best, scores = shared.value.best(weight * shared.value.taste(items, counts), items, n)
                for values, new in zip(out, ([customer] * len(best), range(1, len(best) + 1), shared.value.ids[best].tolist(),
                                             scores.tolist()), strict=True):
                    values.extend(new)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int64()),
                                              pa.array(out[3], pa.float64())], [CUSTOMER, "posicao", PRODUCT, "nota"])

    return baskets.mapInArrow(rank, f"{CUSTOMER} long, posicao int, {PRODUCT} long, nota double")
