"""The prefix-filtered similarity join finds exactly the pairs an all-pairs scan finds."""

import itertools
import random

import pytest
from tidemark.operators.components import connected_components
from tidemark.plans.directory import cross_code_groups_from

WORDS = ["OAK", "OAKS", "HIGH", "HIGHS", "SCHOOL", "SCHOOLS", "LINCOLN", "LINCON", "NORTH", "NORTE",
         "ACADEMY", "ACADEMI", "ST", "MARY", "MARYS", "A", "AND", "M", "WASHINGTON", "WASHINGTEN"]


def random_keys(rng, n):
    keys = set()
    while len(keys) < n:
        keys.add(" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 4))))
    return sorted(keys)


def test_connected_components_on_chains(spark):
    edges = spark.createDataFrame([("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", "z")],
                                  "src string, dst string")
    got = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x"}


@pytest.mark.parametrize("edges_per_task", [40, 1_000_000])
def test_connected_components_of_random_graph(spark, edges_per_task):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    pairs += [(900, 500 + i) for i in range(150)] * 2 + [(1000 + i, 1001 + i) for i in range(60)]
    want = {n: n for p in pairs if p[0] != p[1] for n in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(want.get(a, a), want.get(b, b))
            for n in (a, b):
                if want.get(n, low) != low:
                    want[n], changed = low, True
    rng.shuffle(pairs)
    edges = spark.createDataFrame(pairs, "src long, dst long").repartition(7)
    rows = connected_components(edges, edges_per_task=edges_per_task).collect()
    assert len(rows) == len(want) and dict(map(tuple, rows)) == want


def test_cross_code_groups(spark):
    rows = spark.createDataFrame([
        ("000003", "11111", "US", "Oak High School"),
        ("000001", "11111", "US", "Oak High Schools"),
        ("000002", "11111", "US", "Oak High School"),
        ("000004", "11111", "US", "Pine Ridge Academy"),
        ("000005", "22222", "US", "Oak High School"),    # other ZIP: not linked
        ("000006", "11111", None, "Oak High School"),    # no country: not a node
        ("000007", "11111", "US", "---"),                # empty key: never linked
        ("000004", "33333", "CA", "Maple Hall"),
    ], "hs_ceeb_code string, zip string, country string, best_school_name string")
    got = {r[0]: (r[1], r[2]) for r in cross_code_groups_from(rows).collect()}
    assert got == {"000001": ("000001", 3), "000002": ("000001", 3), "000003": ("000001", 3)}


def test_empty_edge_table(spark):
    edges = spark.createDataFrame([], "src string, dst string")
    assert connected_components(edges).count() == 0
