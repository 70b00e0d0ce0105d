"""The accuracy estimate against a plain pass over codes, and against errors planted in made-up directory records."""

import random

import pytest

from tidemark.plans.source_accuracy import source_accuracy

FIELDS = ["school_name", "address1", "address2", "city", "state", "zip", "country"]


def plain_estimate(claims):
    """Accuracy by source from {code: {source: value}}, code by code."""
    claims = {c: v for c, v in claims.items() if len(v) > 1}
    a = {s: 0.8 for v in claims.values() for s in v}
    while True:
        chances = {s: [] for s in a}
        for by_source in claims.values():
            weight = {}
            for s, value in by_source.items():
                weight[value] = weight.get(value, 1.0) * 10 * a[s] / (1 - a[s])
            for s, value in by_source.items():
                chances[s].append(weight[value] / sum(weight.values()))
        new = {s: (1 + sum(c)) / (2 + len(c)) for s, c in chances.items()}
        if max(abs(new[s] - a[s]) for s in a) <= 1e-6:
            return {s: (len(chances[s]), pytest.approx(new[s], abs=1e-9)) for s in a}
        a = new


def test_estimate_equals_plain_pass_and_finds_planted_errors(spark):
    rng, rows, claims = random.Random(1), [], {}
    for code in range(400):
        for source, errors in (("S", 0.05), ("C", 0.1), ("E", 0.4), ("P", 0.2)):
            if rng.random() < 0.8:
                city = f"Wrong {rng.randrange(10)}" if rng.random() < errors else f"City {code}"
                rows.append((str(code), source, None, None, None, city, None, None, None))
                claims.setdefault(code, {})[source] = city
    # Two values of one source are no claim; a null next to a value is; records without a code don't count.
    rows += [("x", "S", "Oak Sch", None, None, "A", None, None, None), ("x", "S", None, None, None, "B", None, None, None),
             ("x", "C", "OAK SCHOOL", None, None, "A", None, None, None), ("x", "E", "---", None, None, None, None, None, None),
             (None, "S", "Z", None, None, "Z", None, None, None), (None, "C", "Z", None, None, "Z", None, None, None)]
    records = spark.createDataFrame(rows * 2, ", ".join(f"{c} string" for c in ["hs_ceeb_code", "source", *FIELDS]))
    got = {(r.field, r.source): (r.claims, r.accuracy) for r in source_accuracy(records).collect()}
    assert {s: v for (f, s), v in got.items() if f == "city"} == plain_estimate(claims)
    assert {s: v for (f, s), v in got.items() if f == "school_name"} == plain_estimate({1: {"S": "k", "C": "k"}})
    assert {f for f, _ in got} == {"city", "school_name"}
    assert got["city", "S"][1] > got["city", "C"][1] > got["city", "P"][1] > got["city", "E"][1]
    assert got["city", "E"][1] == pytest.approx(0.6, abs=0.08)
    assert source_accuracy(records.limit(0)).count() == 0
