"""The snapshot comparison against a plain Python pass, and the monthly update over small extracts."""

import random
from collections import defaultdict

import pytest

from tidemark.operators.snapshots import compare_snapshots, key_differences
from tidemark.plans.directory_update import (load_monthly_extract, stored_changes, stored_directory,
                                             update_directory)
from tidemark.streaming.versioned import latest_commit

SCHEMA = "code string, name string, city string"


def plain_differences(old, new):
    """Compare the row sets of every key with Python sets."""
    sides = [defaultdict(set), defaultdict(set)]
    for side, rows in zip(sides, (old, new)):
        for code, *rest in rows:
            side[code].add(tuple(rest))
    out = set()
    for code in sides[0].keys() | sides[1].keys():
        a, b = sides[0].get(code), sides[1].get(code)
        if a is None or b is None:
            out.add((code, "added" if a is None else "removed", None))
        elif a != b:
            columns = [n for i, n in enumerate(("name", "city")) if {r[i] for r in a} != {r[i] for r in b}]
            out.add((code, "changed", tuple(columns)))
    return out


def found(changes):
    return {(c, kind, None if columns is None else tuple(columns)) for c, kind, columns in changes.collect()}


def test_comparison_equals_plain_pass(spark):
    draw = random.Random(5)
    months = [[(draw.choice([None, "", "1", "2", "3", "4", "5", "6", "7"]), draw.choice(["a", "b", None]),
                draw.choice(["x", "y", ""])) for _ in range(14)] for _ in range(12)]
    for old, new in zip(months[::2], months[1::2]):
        a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
        assert found(compare_snapshots(a, b, "code")) == plain_differences(old, new)
        swapped = {"added": "removed", "removed": "added", "changed": "changed"}
        assert (found(compare_snapshots(b, a, "code"))
                == {(c, swapped[kind], columns) for c, kind, columns in found(compare_snapshots(a, b, "code"))})
        assert compare_snapshots(a, a.union(a), "code").isEmpty()


def test_same_values_in_other_combinations_change_no_column(spark):
    old = spark.createDataFrame([("1", "a", "x"), ("1", "b", "y")], SCHEMA)
    new = spark.createDataFrame([("1", "a", "y"), ("1", "b", "x")], SCHEMA)
    assert found(compare_snapshots(old, new, "code")) == {("1", "changed", ())}


def test_rows_that_only_repeat_are_told_apart(spark):
    old = spark.createDataFrame([("1", "a", "x"), ("2", "a", "x")], SCHEMA)
    assert found(key_differences(old, old.union(old.where("code = '1'")), "code")) == {("1", "repeated", None)}


def test_update_stores_each_month_once(spark, out_dir):
    store = f"{out_dir}/store"
    assert stored_directory(spark, store) is None
    first = spark.createDataFrame([("1", "a", "x"), ("2", "b", "y"), ("2", "b", "y")], SCHEMA)
    second = spark.createDataFrame([("2", "b", "z"), ("3", "c", None)], SCHEMA)

    assert found(update_directory(first, store, "code")) == {("1", "added", None), ("2", "added", None)}
    assert update_directory(first.orderBy("name"), store, "code").isEmpty()
    assert latest_commit(spark, store)["version"] == 0

    expected = {("1", "removed", None), ("2", "changed", ("city",)), ("3", "added", None)}
    assert found(update_directory(second, store, "code")) == expected
    assert found(stored_changes(spark, store, 1)) == expected
    assert sorted(stored_directory(spark, store).collect()) == sorted(second.collect())

    assert update_directory(second.union(second), store, "code").isEmpty()
    assert stored_directory(spark, store).count() == 4


def test_a_run_that_stopped_midway_is_repeated(spark, out_dir, monkeypatch):
    store = f"{out_dir}/store"
    first = spark.createDataFrame([("1", "a", "x")], SCHEMA)
    second = spark.createDataFrame([("1", "a", "y")], SCHEMA)
    update_directory(first, store, "code")
    with monkeypatch.context() as broken:
        broken.setattr("tidemark.plans.directory_update.commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_directory(second, store, "code")
    assert stored_directory(spark, store).collect() == first.collect()
    assert found(update_directory(second, store, "code")) == {("1", "changed", ("city",))}
    assert stored_directory(spark, store).collect() == second.collect()


def test_extract_files_update_the_directory(spark, out_dir):
    def line(code, name, city):
        return f"{code:<6}{name:<50}{'1 Main St':<280}{city:<50}NY{'10001':<51}US PUBLIC"

    months = {"may": [line("000001", "North High", "Albany"), line("000002", "South High", "Utica")],
              "june": [line("000001", "North High", "Troy"), "", line("000003", "West High", "Rome")]}
    changes = {}
    for month, lines in months.items():
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(f"{out_dir}/{month}")
        changes[month] = found(load_monthly_extract(spark, f"{out_dir}/{month}", f"{out_dir}/store"))
    assert changes["june"] == {("000001", "changed", ("city",)), ("000002", "removed", None),
                               ("000003", "added", None)}
