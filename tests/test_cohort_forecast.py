"""The forecast of engaged persons on cohorts small enough to work out by hand, and the cohorts themselves."""

import datetime as dt

import pytest

from tidemark.plans.attribution import MarketingTables
from tidemark.plans.cohort_forecast import forecast, monthly_cohorts

JANUARY = 2024 * 12


def test_growth_carries_young_cohorts_on(spark):
    cohorts = spark.createDataFrame([(JANUARY, 50, [10, 20, 30]), (JANUARY + 1, 60, [10, 30, 31]), (JANUARY + 2, 9, [4, 5, 6]),
                                     (JANUARY + 3, 9, [1, 1, 1])], "cohort int, persons long, engaged array<long>")
    rows = {r[0]: tuple(r)[1:] for r in forecast(cohorts, "2024-03", months=2).collect()}
    # From age 0 to 1: (20 + 30) / (10 + 10). From 1 to 2 only January is known: 30 / 20.
    assert rows == {"2024-01": (50, 30, 30.0, 30), "2024-02": (60, 30, pytest.approx(45), 31),
                    "2024-03": (9, 4, pytest.approx(4 * 2.5 * 1.5), 6)}
    assert forecast(cohorts.limit(0), "2024-03", months=2).count() == 0


def test_cohorts_take_the_earliest_reply_of_the_first_touch(spark):
    day = dt.datetime
    rows = [(1, day(2024, 1, 31), None), (1, day(2024, 1, 31), day(2024, 3, 1)), (1, day(2024, 1, 31), day(2024, 5, 1)),
            (1, day(2024, 2, 1), day(2024, 2, 1)), (2, day(2024, 1, 1), day(2023, 5, 1)), (3, day(2023, 12, 1), day(2025, 1, 1)),
            (None, day(2024, 1, 1), None), (4, None, day(2024, 1, 1))]
    tables = MarketingTables(
        spark.createDataFrame([(p, 1, 1, at, 2024, reply) for p, at, reply in rows] * 2,
                              "person_id long, stream_key long, first_marketing_activity_key long, first_marketing_activity_dt "
                              "timestamp_ntz, first_marketing_activity_fiscal_year int, first_engagement_activity_dt timestamp_ntz"),
        spark.createDataFrame([(1, "Cultivate", "Inquiry Generation", ["email"])],
                              "stream_key long, product string, sub_product string, channel_list array<string>"),
        spark.createDataFrame([(1, "x")], "marketing_activity_key long, event_name string"), None)
    got = {r.cohort: (r.persons, r.engaged) for r in monthly_cohorts(tables, months=3).collect()}
    assert got == {JANUARY: (2, [1, 1, 2, 2]), JANUARY - 1: (1, [0, 0, 0, 0])}
