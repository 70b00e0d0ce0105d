"""Touches before a touch against a count over all pairs."""

import datetime as dt
import random

import pytest

from tests.test_plans import plan_text
from tidemark.plans.touch_frequency import busy_persons, frequency_response, touches_before

START = dt.datetime(2024, 1, 1)
TOUCHES = ("person_id long, stream_key long, first_marketing_activity_dt timestamp_ntz, "
           "first_engagement_activity_dt timestamp_ntz")


@pytest.mark.parametrize("busy_share", [1, 0.5, 0])  # nobody is busy, person 3, everyone
def test_response_equals_count_over_pairs(spark, busy_share):
    rng = random.Random(3)
    rows = [(1, 5, START, None), (1, 5, START + dt.timedelta(hours=720), None), (1, 6, START + dt.timedelta(hours=1440, microseconds=1), START),
            (1, None, START, START), (1, None, START, None), (None, 5, START, START), (2, 5, None, START)]
    for _ in range(300):  # person 3 has most touches
        at = START + dt.timedelta(hours=rng.randrange(2400))
        rows.append((rng.choice([3, 3, 3, 4, 5]), rng.randrange(3), at, rng.choice([None, at, at - dt.timedelta(1), at + dt.timedelta(1)])))
    touches = {}
    for person, stream, at, reply in rows:
        if person is not None and at is not None:
            key = (person, stream, at)
            touches[key] = touches.get(key, False) or (reply is not None and reply >= at)
    want = {}
    for (person, _, at), engaged in touches.items():
        before = sum(p == person and dt.timedelta(0) < at - t <= dt.timedelta(hours=720) for p, _, t in touches)
        n, persons, replies = want.setdefault(before, [0, set(), 0])
        want[before] = [n + 1, persons | {person}, replies + engaged]
    table = spark.createDataFrame(rows * 2, TOUCHES)
    assert set(busy_persons(table, busy_share)) == {1: set(), 0.5: {3}, 0: {1, 2, 3, 4, 5}}[busy_share]
    got = {r[0]: tuple(r)[1:] for r in frequency_response(table, busy_share=busy_share).collect()}
    assert got == {b: (n, len(p), e, e / n) for b, (n, p, e) in want.items()}


def test_no_touches(spark):
    assert frequency_response(spark.createDataFrame([], TOUCHES)).count() == 0


def test_totals_of_a_person_need_one_shuffle(spark):
    moments = spark.createDataFrame([(1, START, True)], "person_id long, at timestamp_ntz, engaged boolean")
    plan = plan_text(touches_before(moments).groupBy("touches_before", "person_id").count())
    assert plan.count("hashpartitioning(") == 1
