"""Vector codes against plain integer arithmetic. All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from varejo.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Ids to (code, error), and the digest of the codebooks, by the definition."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    length = max(map(len, kept.values())) // parts
    cut = {i: [(v + [0] * (parts * length - len(v)))[p * length:(p + 1) * length] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(v[p], e, strict=True)), k) for k, e in enumerate(books[p])) for p in range(parts)]
                for i, v in cut.items()}

    for _ in range(rounds):
        chosen = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [cut[i][p] for i in cut if chosen[i][p][1] == k]
                if mine:
                    books[p][k] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    text = ",".join(str(x) for book in books for e in book for x in e)
    return ({i: ("".join(f"{k:02x}" for _, k in c), sum(d for d, _ in c)) for i, c in assign().items()},
            hashlib.sha256(text.encode()).hexdigest())


def made_up_vectors():
    pick = random.Random(3)
    rows = [(i, [pick.gauss(0, 0.3) for _ in range(12)], pick.choice((0, 1, None))) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1], 1) for i in range(40)]  # copies, so that distances tie
    rows[2] = (2, rows[0][1], 0)
    rows += [(900, None, 1), (901, [0.5] * 11 + [None], 1), (902, [float("nan")] * 12, 0), (903, [float("inf")] * 12, 0),
             (904, [-0.001] * 12, 5), (905, [0.25] * 7, 5), (906, [], 5), (907, [1000.0, -1000.0] * 6, 5)]
    return rows


def test_codes_equal_plain_arithmetic(spark):
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                    "vec_id long, embedding array<double>, label int, code string, error int").repartition(5)
    for parts, entries, rounds in ((4, 16, 2), (3, 7, 1), (12, 256, 0)):
        codes, books = vector_codes.compress(vectors, parts, entries, rounds)
        expected, digest = plain_codes(rows, parts, entries, rounds)
        assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
        assert books.digest() == digest


def test_codes_stand_for_the_vectors(spark):
    rows = made_up_vectors()[:340]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 4, 32)
    values = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v, _ in rows}
    totals = {}
    found = vector_codes.with_label_errors(codes).collect()
    for r in found:
        assert ((books.decode(r.code) - values[r.vec_id]) ** 2).sum() == r.error
        totals[r.label] = totals.get(r.label, 0) + r.error
    assert len(found) == 340 and all(r.label_error == totals[r.label] for r in found)


def test_early_elimination_finds_the_first_nearest_entry():
    pick = np.random.default_rng(4)
    for length in (1, 2, 3, 5, 16):
        rows, entries = pick.integers(-3, 4, (200, length)), pick.integers(-3, 4, (30, length))
        plain = ((rows[:, None] - entries) ** 2).sum(axis=2)
        codes, errors = vector_codes.nearest(rows, entries)
        assert (codes == plain.argmin(axis=1)).all() and (errors == plain.min(axis=1)).all()


def test_sequency_order_counts_sign_changes():
    assert vector_codes.sequency_order(8).tolist() == [0, 4, 6, 2, 3, 7, 5, 1]


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, 3)]):
        codes, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
        assert codes.collect() == [] and books.entries.shape[1] == 0


def test_huge_components_count_as_the_end_of_the_range(spark):
    rows = [(0, [0.0] * 8, 1), (1, [3e38] * 8, 1), (2, [-3e38] * 8, 1)]
    codes, _ = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 2, 1, 0)
    end = vector_codes.largest_component(4)
    assert {r.vec_id: r.error for r in codes.collect()} == {0: 0, 1: 8 * end ** 2, 2: 8 * end ** 2}
