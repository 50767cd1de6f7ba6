"""Recommendations: their form, and held-out purchases against the most popular products."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir

from varejo import jobs
from varejo.operators import recommendations


def test_ten_new_products_for_every_customer(spark):
    lines = spark.read.parquet(f"{data_dir('odd')}/receipt_lines.parquet")
    bought = {(r[0], r[1]) for r in lines.select("cod_id_cliente", "cod_id_produto").distinct().collect() if r[0] is not None and r[1] is not None}
    products = len({p for _, p in bought})
    found = jobs.customer_recommendations(spark, data_dir("odd")).collect()
    pairs = {(r.cod_id_cliente, r.cod_id_produto) for r in found}
    assert len(pairs) == len(found) and not pairs & bought
    have = Counter(c for c, _ in bought)
    assert Counter(r.cod_id_cliente for r in found) == {c: min(10, products - n) for c, n in have.items() if n < products}


def test_tastes_are_found(spark):
    """Made-up customers who buy from one of four assortments, each with one purchase held out."""
    pick = random.Random(2)
    rows, held_out = [], {}
    for customer in range(400):
        chosen = pick.sample(range(customer % 4 * 30, customer % 4 * 30 + 30), 12) + pick.choices(range(120, 130), k=3)
        held_out[customer] = chosen[0]
        rows += [(customer, product) for product in set(chosen[1:]) - {chosen[0]}]
    lines = spark.createDataFrame([*rows, (None, 1), (1, None)], "cod_id_cliente long, cod_id_produto long")
    found = recommendations.recommend(lines).collect()
    hits = sum(held_out[r.cod_id_cliente] == r.cod_id_produto for r in found)
    popular = [p for p, _ in Counter(p for _, p in rows).most_common()]
    bought = {c: {p for x, p in rows if x == c} for c in held_out}
    plain = sum(held_out[c] in [p for p in popular if p not in bought[c]][:10] for c in held_out)
    assert hits > 2 * plain and hits > 150


def test_best_products_are_found_without_scoring_all():
    rng = np.random.default_rng(4)
    customers, factors = rng.zipf(1.5, 50_000).clip(max=10_000), rng.gamma(0.3, 0.3, (50_000, recommendations.RANK)).astype(np.float32)
    scorer = recommendations.Scorer(rng.permutation(50_000), customers, factors)
    looked_at, top = [], scorer.top
    scorer.top = lambda groups, *rest: looked_at.append(len(groups)) or top(groups, *rest)
    for taste in (rng.normal(0, 1, (40, recommendations.RANK)) * rng.choice([0, 0.1, 1], (40, 1))):
        bought = rng.choice(50_000, 30, replace=False)
        scores = np.log(customers) + factors @ taste
        scores[bought] = -np.inf
        expected = np.lexsort((scorer.ids, -scores))[:10]
        found, marks = scorer.best(taste, bought, 10)
        assert found.tolist() == expected.tolist() and np.allclose(marks, scores[expected])
    assert sum(looked_at) < 40 * len(scorer.groups) / 4


@pytest.mark.parametrize("rows", [[], [(None, 1)]])
def test_no_purchases(spark, rows):
    assert recommendations.recommend(spark.createDataFrame(rows, "cod_id_cliente long, cod_id_produto long")).collect() == []
