"""Consolidation presets, outer-merge multiplicity and survivorship on built rows."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.plans.directory import PRESETS, Preset, consolidate_sources, merged_from

S_COLS = ["hs_ceeb_code", "school_name", "address1", "address2", "city", "state", "zip_code", "country"]
C_COLS = ["CEEB_CD", "HS_NAME", "ADDRESS_LINE_1", "ADDRESS_LINE_2", "CITY", "STATE", "ZIP5", "COUNTRY"]
E_COLS = ["ceeb_code", "school_name", "addr1", "addr2", "city", "state", "zip_code", "country", "last_verified"]
P_COLS = ["Ceeb", "Name", "Address1", "Address2", "City", "State", "Zip", "Country", "Sheet_Row"]


def frame(spark, cols, rows):
    rows = [tuple(list(r) + [None] * (len(cols) - len(r))) for r in rows]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))


def sources(spark, s=(), e=(), c=(), p=()):
    return {"S": frame(spark, S_COLS, s), "C": frame(spark, C_COLS, c),
            "E": frame(spark, E_COLS, e), "P": frame(spark, P_COLS, p)}


# Decision table: names per source (S, E, C, P) and the expected best name per preset.
CASES = [
    ("100001", (None, None, None, None), (None, None, None, None)),
    ("100002", (None, "Oak Academy", "Pine Institute", None),
     ("Pine Institute", "Oak Academy", "Oak Academy", "Pine Institute")),
    ("100003", ("Central High", "Central High School", "Central High School", None),
     ("Central High School", "Central High", "Central High School", "Central High School")),
    ("100004", ("Lincoln North", "Lincoln Prep", "Lincoln Prep", "Lincoln"),
     ("Lincoln Prep", "Lincoln North", "Lincoln Prep", "Lincoln Prep")),
    ("100005", ("Zenith High", None, "Oak Acad", "Oak Academy"),
     ("Zenith High", "Zenith High", "Zenith High", "Oak Acad")),
    ("100006", ("St. Mary High", None, "St Mary High", None),
     ("St Mary High", "St. Mary High", "St. Mary High", "St. Mary High")),
    ("100007", ("---", "Oak High", "Oak High", None), ("Oak High", "Oak High", "---", "---")),
    ("100008", ("東京", None, None, None), ("東京", None, "東京", "東京")),
]


@pytest.fixture(scope="module")
def case_sources(spark):
    s, e, c, p = [], [], [], []
    for key, (sn, en, cn, pn), _ in CASES:
        if sn is not None:
            s.append((key, sn))
        if en is not None:
            e.append((key, en))
        if cn is not None:
            c.append((key, cn))
        if pn is not None:
            p.append((key, pn, None, None, None, None, None, None, "1"))
        if all(v is None for v in (sn, en, cn, pn)):
            s.append((key, None))
    return sources(spark, s, e, c, p)


@pytest.mark.parametrize("preset_index,preset", list(enumerate(["vote", "greedy", "graph", "graph_expanded"])))
def test_best_name_decision_table(spark, case_sources, preset_index, preset):
    out = consolidate_sources(case_sources, PRESETS[preset]).collect()
    got = {r["hs_ceeb_code"]: r["best_school_name"] for r in out}
    for key, _, expected in CASES:
        assert got[key] == expected[preset_index], (preset, key)


def test_name_by_own_resolver(spark):
    srcs = sources(spark, s=[("000001", "Oak")], c=[("000001", "Oakwood High")], e=[("000002", None)])
    longest = Preset("longest", lambda names: F.array_max(F.transform(
        names, lambda x: F.struct(F.length(x["name"]).alias("n"), x["name"].alias("name"))))["name"])
    got = {r.hs_ceeb_code: r.best_school_name for r in consolidate_sources(srcs, longest).collect()}
    assert got["000001"] == "Oakwood High"


def test_merge_multiplicity_and_null_keys(spark):
    # One key twice in S and three times in C; two null keys in S and three in C.
    srcs = sources(spark, s=[("000001", "A"), ("000001", "B"), (None, "N1"), (None, "N2")],
                   c=[("000001", "X"), ("000001", "Y"), ("000001", "Z"), ("", "M1"), ("nan", "M2"), (" ", "M3")])
    # Bounded groups, then the salted chain with one-row buckets.
    for rows_per_task, group_limit in ((200_000, 4096), (1, 0)):
        m = merged_from(srcs, rows_per_task=rows_per_task, group_limit=group_limit)
        counts = {r[0]: r[1] for r in m.groupBy("hs_ceeb_code").count().collect()}
        assert counts == {"000001": 6, None: 6}
    separate = merged_from(srcs, null_keys="separate").where(F.col("hs_ceeb_code").isNull()).count()
    assert separate == 5


def test_merge_matches_pandas_on_random_keys(spark):
    import random
    rng = random.Random(3)
    data = {lab: [(rng.choice(["1", "2", "3", None]), f"{lab}{i}") for i in range(rng.randint(0, 7))]
            for lab in "SECP"}
    srcs = sources(spark, s=data["S"], e=data["E"], c=data["C"],
                   p=[(k, n, None, None, None, None, None, None, "1") for k, n in data["P"]])
    got_by_mode = []
    for rows_per_task, group_limit in ((200_000, 4096), (2, 3)):
        got_by_mode.append(sorted(tuple(r) for r in merged_from(
            srcs, rows_per_task=rows_per_task, group_limit=group_limit, fields=["school_name"],
            keep=("hs_ceeb_code", "school_name"))
            .select("hs_ceeb_code", "s_school_name", "e_school_name", "c_school_name", "p_school_name")
            .fillna("~").collect()))
    frames = []
    for lab in "SECP":
        frames.append(pd.DataFrame(data[lab], columns=["k", lab], dtype=object))
    m = frames[0]
    for f in frames[1:]:
        m = m.merge(f, on="k", how="outer")
    expected = sorted(tuple("~" if v is None or v != v else v for v in row) for row in m[["k", "S", "E", "C", "P"]]
                      .astype(object).itertuples(index=False))
    for got in got_by_mode:
        assert got == expected


def test_survivorship_mixes_sources(spark):
    srcs = sources(spark, s=[("000010", "Oak", None, None, "dover", None, None, "NA")],
                   e=[("10", "Oak", None, None, "x", None, "11111", "us", "2020")],
                   c=[("000010", "OAK", None, None, "y", None, "22222", "us")])
    ge = consolidate_sources(srcs, PRESETS["graph_expanded"]).where("hs_ceeb_code = '000010'").collect()
    assert [(r["city"], r["zip"], r["country"]) for r in ge] == [("Dover", "22222", "NA")]
    g = consolidate_sources(srcs, PRESETS["graph"]).where("hs_ceeb_code = '000010'").collect()
    assert [(r["city"], r["zip"], r["country"]) for r in g] == [("Dover", "22222", "US")]


def test_source_field_conflicts_lists_disagreements(spark, monkeypatch):
    from tidemark.plans import directory as D
    srcs = sources(spark, s=[("000010", "Oak", "1 Main St", None, "Dover", None, "11111", "US")],
                   e=[("000010", "Oak", "1 Main St", None, "Dover", None, "22222", "us", "2020")],
                   c=[("000010", "OAK", "9 Side Rd", None, "Dover", None, "11111", "NA")])
    monkeypatch.setattr(D, "merged", lambda spark, tables_dir, **kw: D.merged_from(srcs, **kw))
    got = {(r["field"], tuple(r["values"]), tuple(r["sources"]))
           for r in D.source_field_conflicts(spark, "unused").collect()}
    assert got == {("address1", ("1 Main St", "9 Side Rd"), ("S", "E", "C")),
                   ("zip", ("11111", "22222"), ("S", "E", "C"))}
