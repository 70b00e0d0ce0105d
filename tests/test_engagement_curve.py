"""The engagement curve against a direct calculation for each day."""

import datetime as dt

import pytest

from tidemark.plans.attribution import MarketingTables
from tidemark.plans.engagement_curve import engagement_curve, observed_persons


def day(n):
    return dt.datetime(2024, 1, 1, 12) + dt.timedelta(n)


@pytest.fixture
def tables(spark):
    # person, campaign (1 email, 2 paper), day of the touch, day of the engagement
    rows = [(1, 1, 0, 40), (1, 1, 0, 35), (1, 1, 5, 31), (2, 1, 0, None), (3, 1, 0, 20), (4, 1, 80, None), (5, 1, 10, 45),
            (5, 2, 40, None), (6, 1, 10, 300), (6, 2, 41, None), (7, 1, 0, 35), (7, 2, -9, None), (None, 1, 0, 50),
            (8, 1, None, 50), (9, 1, 0, 100), (10, 1, 0, -5)]
    touches = [(p, s, 1, None if t is None else day(t), 2024, None if e is None else day(e), day(100)) for p, s, t, e in rows]
    return MarketingTables(
        spark.createDataFrame(touches * 2, "person_id long, stream_key long, first_marketing_activity_key long, "
                              "first_marketing_activity_dt timestamp_ntz, first_marketing_activity_fiscal_year int, "
                              "first_engagement_activity_dt timestamp_ntz, loaded_at timestamp"),
        spark.createDataFrame([(1, "Cultivate", "Inquiry Generation", ["email"]), (2, "Cultivate", "Inquiry Generation", ["paper"])],
                              "stream_key long, product string, sub_product string, channel_list array<string>"),
        spark.createDataFrame([(1, "x")], "marketing_activity_key long, event_name string"), None)


def test_persons_and_their_last_day(tables):
    assert {r.person_id: tuple(r)[1:] for r in observed_persons(tables).collect()} == {
        1: (False, 35, True), 2: (False, 100, False), 5: (True, 35, True), 6: (False, 90, False), 7: (True, 35, True),
        9: (False, 100, True)}


def test_curve_equals_direct_calculation(tables):
    persons = observed_persons(tables)
    people, expected = [tuple(r)[1:] for r in persons.collect()], []
    for group in (False, True):
        share = 1.0
        for d in sorted({last for paper, last, engaged in people if paper == group and engaged}):
            at_risk = sum(paper == group and last >= d for paper, last, _ in people)
            engaged = sum(p == (group, d, True) for p in people)
            share *= 1 - engaged / at_risk
            expected.append((group, d, at_risk, engaged, pytest.approx(share)))
    assert sorted(map(tuple, engagement_curve(persons).collect())) == expected
