"""Hard negatives against a plain search over all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank int, row string"  # two clashing names


def plain(rows, is_anchor):
    def score(a, b):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    good = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    out = []
    for i, label, vector in good:
        if not is_anchor(i):
            continue
        ranked = sorted((-score(vector, v), j, other) for j, other, v in good if j != i)
        for s, p, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            out += [(i, p, k, n, -s, -t) for k, (t, n, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale, shard", [(1.0, 1 << 14), (1.0, 40), (1e5, 1 << 14), (3e6, 1 << 14)])
def test_equals_a_plain_search(spark, monkeypatch, scale, shard):
    monkeypatch.setattr(hard_negatives, "_SHARD_ROWS", shard)
    rng = random.Random(3)
    rows = [(i, rng.randrange(4), [scale * rng.gauss(0.2, 0.4) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, 1, rows[i % 3][2]) for i in range(20)]  # ties
    rows += [(300, None, [1.0]), (310, 1, None), (320, 1, [None, 1.0]), (330, 1, [float("nan")]), (340, 2, [scale]), (350, 3, [])]
    table = spark.createDataFrame([(*r, 1, "x") for r in [*rows, rows[0], rows[10]]], SCHEMA)  # two rows repeated
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 10 == 0)


def test_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_SHARD_ROWS", 40)
    rng = random.Random(4)
    rows = [(i, rng.randrange(4), [rng.gauss(0.2, 0.4) for _ in range(6)]) for i in range(150)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with tables too large for one partition
    try:
        got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 10 == 0)


def test_packed_scores_are_exact():
    rng = np.random.default_rng(1)
    for most in (1, 300, 1 << 20, 1 << 26):
        a, c = (rng.integers(-most, most, (n, 7)).astype(float) for n in (5, 23))
        want = a.astype(np.int64).astype(object) @ c.astype(np.int64).astype(object).T
        assert (hard_negatives.packed_scores(a, c)(slice(None)) == want).all()


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
