"""Load-gap runs against a day-by-day brute force over hand-built touch rows."""

import datetime as dt

from pyspark.sql import types as T

from tidemark.plans.touch_reports import load_gap_runs

SCHEMA = T.StructType([T.StructField("stream_key", T.LongType()),
                       T.StructField("loaded_at", T.TimestampType())])


def utc(day, hour=12):
    return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def brute_force(rows):
    days = {}
    for key, ts in rows:
        if key is not None and ts is not None:
            days.setdefault(key, set()).add(ts.astimezone(dt.timezone.utc).date())
    runs = []
    for key, seen in days.items():
        day, start = min(seen), None
        while day <= max(seen):
            if day not in seen and start is None:
                start = day
            if day in seen and start is not None:
                runs.append((key, start, day - dt.timedelta(days=1), (day - start).days))
                start = None
            day += dt.timedelta(days=1)
    return sorted(runs)


def test_gap_runs_match_brute_force(spark):
    rows = [
        (1, utc(0)), (1, utc(0)), (1, utc(3)), (1, utc(4)), (1, utc(9, 23)),  # repeats, two gaps
        (1, utc(10, 0)),                                # midnight UTC lands on its own day
        (2, utc(5)),                                    # a single load day has no gap
        (3, utc(0)), (3, utc(1)), (3, utc(2)),          # no gap at all
        (4, utc(0)), (4, utc(400)),                     # one long gap across a leap day
        (None, utc(1)), (1, None), (None, None),        # rows that belong to no campaign day
    ]
    got = [tuple(r) for r in load_gap_runs(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got) == brute_force(rows)
    assert (1, dt.date(2024, 1, 2), dt.date(2024, 1, 3), 2) in got
    assert (4, dt.date(2024, 1, 2), dt.date(2025, 2, 3), 399) in got
