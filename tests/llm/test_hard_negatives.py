"""Hard negatives against a brute-force search, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyledger.llm.hard_negatives import mine_hard_negatives, packed_products

ODD = [(None, [1] * 8, 1), (9001, None, 1), (9002, [1] * 8, None), (9003, [1, None], 1), (9004, [], 1), (9005, [3], 1)]


@pytest.mark.parametrize("size", [3, 200, 10**6, 2**40])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-size, size, (5, 64)), rng.integers(-size, size, (131, 64))
    exact = np.clip(a.astype(object) @ b.T.astype(object), -2**63, 2**63 - 1)
    assert (packed_products(a, b) == exact).all()


def brute_force(weights, labels, anchors):
    found = set()
    for a in anchors:
        scores = weights @ weights[a]
        order = sorted((i for i in range(len(weights)) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(a, p, rank, n, int(scores[p]), int(scores[n])) for rank, n in enumerate(hard[:10], 1)}
    return found


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 4, 900)
    # Few different values, so that many scores tie.
    weights = rng.integers(-3, 4, (900, 8)) + np.eye(8, dtype=int)[labels] * 4
    rows = [(i, w.tolist(), int(n)) for i, (w, n) in enumerate(zip(weights, labels))]
    vectors = spark.createDataFrame(rows + ODD, "vec_id long, weights array<long>, label int").withColumn("goals", F.lit(1))
    got = mine_hard_negatives(vectors, F.col("vec_id") % 30 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(weights, labels, range(0, 900, 30))


def test_few_rows(spark):
    vectors = spark.createDataFrame([(1, [5, 5], 1), (1, [5, 5], 1), (2, [4, 4], 1), (3, [2, 2], 2), (3, [2, 2], 2)] + ODD,
                                    "vec_id long, weights array<long>, label int")
    got = sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") == 1).collect()))
    assert got == [(1, 2, 1, 3, 40, 20), (1, 2, 2, 3, 40, 20)]
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
