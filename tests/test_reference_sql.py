"""Spark jobs against their reference SQL, run in DuckDB over the same sf0.01 tables."""

import datetime as dt
import math

import duckdb
import pytest

from tidemark.plans import attribution, reference_sql, reference_sql_names, touch_reports

TABLES = ["person_streams", "streams", "marketing_activity", "person_sub_products", "contact_streams",
          "school_extract_lines", "schools_src_c", "schools_src_e", "schools_src_p"]
JOBS = {name: getattr(mod, name) for mod in (attribution, touch_reports)
        for name in reference_sql_names() if hasattr(mod, name)}


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def test_every_sql_file_has_a_job():
    assert set(reference_sql_names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    df = JOBS[name](spark, sf001)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)
    rel = duck.sql(reference_sql(name))
    cols = rel.columns
    want = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=key)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert got == want
