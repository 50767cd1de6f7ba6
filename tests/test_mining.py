"""Basket mining, the co-purchase graph and the sketches against brute force
computed in plain Python from the same baskets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest

from varejo import jobs
from varejo.operators import graph
from varejo.operators.enrich import REPAIRED_LINES_SQL


@pytest.fixture(scope="module")
def baskets(medium):
    sql = REPAIRED_LINES_SQL + """
      SELECT cod_id_venda_unico, list(DISTINCT cod_id_produto) FROM repaired
      WHERE cod_id_produto IS NOT NULL GROUP BY 1"""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW receipt_lines AS SELECT * FROM '{medium}/receipt_lines.parquet'")
    return [frozenset(items) for _, items in con.execute(sql).fetchall()]


def apriori(baskets, min_count):
    counts = Counter(i for b in baskets for i in b)
    level = {frozenset([i]): c for i, c in counts.items() if c >= min_count}
    found = dict(level)
    k = 2
    while level:
        items = sorted({i for s in level for i in s})
        cands = Counter()
        for b in baskets:
            kept = sorted(i for i in b if i in items)
            for combo in combinations(kept, k):
                s = frozenset(combo)
                if all(s - {x} in level for x in s):
                    cands[s] += 1
        level = {s: c for s, c in cands.items() if c >= min_count}
        found.update(level)
        k += 1
    return found


def test_frequent_itemsets(spark, medium, baskets):
    r = len(baskets)
    expected = apriori(baskets, math.ceil(2 * r / 1000))
    got = {frozenset(row.itens): row.suporte for row in jobs.frequent_itemsets(spark, medium).collect()}
    assert got == expected
    assert all(len(s) == row for s, row in [(s, len(s)) for s in got])


def test_association_rules(spark, medium, baskets):
    r = len(baskets)
    sets = apriori(baskets, math.ceil(2 * r / 1000))
    single = Counter(i for b in baskets for i in b)
    expected = {}
    for s, sup in sets.items():
        if len(s) < 2:
            continue
        for y in s:
            x = s - {y}
            conf = sup / sets[x]
            if conf >= 0.3:
                expected[(tuple(sorted(x)), y)] = (sup, conf, conf * r / single[y])
    got = {(tuple(row.antecedente), row.consequente): (row.suporte, row.confianca, row.lift)
           for row in jobs.association_rules(spark, medium).collect()}
    assert got.keys() == expected.keys()
    for k, (sup, conf, lift) in expected.items():
        assert got[k][0] == sup
        assert got[k][1] == pytest.approx(conf, rel=1e-9)
        assert got[k][2] == pytest.approx(lift, rel=1e-9)


def _pair_counts(baskets):
    pairs = Counter()
    for b in baskets:
        for a, c in combinations(sorted(b), 2):
            pairs[(a, c)] += 1
    return pairs


def test_copurchase_components(spark, medium, baskets):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b in baskets:
        for i in b:
            parent.setdefault(i, i)
    for (a, c), n in _pair_counts(baskets).items():
        if n >= 5:
            ra, rc = find(a), find(c)
            if ra != rc:
                parent[max(ra, rc)] = min(ra, rc)
    members = defaultdict(list)
    for i in parent:
        members[find(i)].append(i)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {row.cod_id_produto: (row.componente, row.tamanho)
           for row in jobs.copurchase_components(spark, medium).collect()}
    assert got == expected


def test_copurchase_rank(spark, medium, baskets):
    nodes = sorted({i for b in baskets for i in b})
    index = {v: k for k, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, c), cnt in _pair_counts(baskets).items():
        w[index[a], index[c]] += cnt
        w[index[c], index[a]] += cnt
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.where(out > 0, s / np.where(out > 0, out, 1), 0) @ w
        nxt = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
        if np.abs(nxt - s).sum() < 1e-15:
            s = nxt
            break
        s = nxt
    got = {row.cod_id_produto: row.score for row in jobs.product_copurchase_rank(spark, medium).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in nodes:
        assert got[v] == pytest.approx(s[index[v]], rel=1e-7, abs=1e-12)


def test_frequent_pairs_lift(spark, medium, baskets):
    r = len(baskets)
    single = Counter(i for b in baskets for i in b)
    expected = {p: c for p, c in _pair_counts(baskets).items() if c >= math.ceil(5 * r / 10000)}
    got = {(row.produto_a, row.produto_b): row for row in jobs.frequent_product_pairs(spark, medium).collect()}
    assert {k: v.suporte for k, v in got.items()} == expected
    for (a, c), row in got.items():
        assert row.lift == pytest.approx(row.suporte * r / (single[a] * single[c]), rel=1e-12)


def test_pairs_are_computed_once_for_both_directions(spark):
    pairs = spark.range(1, 4).selectExpr("id AS a", "id + 1 AS b", "id * 10 AS suporte")
    edges = graph.both_directions(pairs)
    assert edges._jdf.queryExecution().executedPlan().toString().count("Range (") == 1
    assert sorted(map(tuple, edges.collect())) == sorted(
        edge for k in (1, 2, 3) for edge in ((k, k + 1, 10 * k), (k + 1, k, 10 * k)))
