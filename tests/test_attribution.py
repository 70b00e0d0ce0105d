"""Attribution jobs: tie-free copies of the tables against a window-ranking SQL report,
and hand-built edge cases (parent events, orphans, null times, shared touches)."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators.touches import campaigns_with_channel
from tidemark.plans import attribution as A
from tidemark.streaming import attribution as SA


def _fiscal_year(time):
    return time and time.year + (time.month > 6)


def _days(start, end):
    return (end.date() - start.date()).days if start and end else None


def expected_report(tables):
    """The report rows, worked out touch by touch in plain Python."""
    channels, events = {}, {a.marketing_activity_key: a.event_name or "" for a in tables["marketing_activity"]}
    for c in tables["streams"]:
        if (c.product, c.sub_product) == ("Cultivate", "Inquiry Generation"):
            channels[c.stream_key] = set(c.channel_list or ())
    first = {"email": {}, "paper": {}}
    for touch in tables["person_streams"]:
        event = events.get(touch.first_marketing_activity_key)
        for channel in channels.get(touch.stream_key, set()) & first.keys():
            if event is None or channel == "email" and "parent" in event.lower():
                continue
            best = first[channel].get(touch.person_id)
            if best is None or touch.first_marketing_activity_dt < best.first_marketing_activity_dt:
                first[channel][touch.person_id] = touch
    contacts, engaged = Counter(), Counter()
    for person, email in first["email"].items():
        paper = first["paper"].get(person) if person is not None else None
        sent = paper and paper.first_marketing_activity_dt
        reply = email.first_engagement_activity_dt
        # No audience has both the campaign's product and the application product, so it is null.
        group = (email.first_marketing_activity_fiscal_year, paper and paper.first_marketing_activity_fiscal_year,
                 _fiscal_year(reply), None, "Inquiry Generation", "Cultivate",
                 _days(email.first_marketing_activity_dt, sent), _days(sent, reply))
        contacts[group] += person is not None
        engaged[group] += person is not None and reply is not None
    return [(n, engaged[group], *group) for group, n in contacts.items()]


@pytest.fixture(scope="module")
def tie_free_dir(spark, sf001, tmp_path_factory):
    """Copies of the marketing tables in which every touch time is distinct and non-null."""
    out = str(tmp_path_factory.mktemp("tie_free"))
    ps = spark.read.parquet(f"{sf001}/person_streams.parquet")
    base = F.coalesce("first_marketing_activity_dt", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    # Distinct sub-second offsets keep each time on its calendar day.
    offset = F.expr("make_dt_interval(0, 0, 0, CAST((monotonically_increasing_id() % 999983) AS DECIMAL(18,6)) / 1000000)")
    ps.withColumn("first_marketing_activity_dt", base + offset).write.parquet(f"{out}/person_streams.parquet")
    for t in ("streams", "marketing_activity", "person_sub_products"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    return out


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_order)


def test_report_equals_a_pass_over_the_touches(spark, tie_free_dir):
    names = ("person_streams", "streams", "marketing_activity")
    want = expected_report({t: spark.read.parquet(f"{tie_free_dir}/{t}.parquet").collect() for t in names})
    got = rows(A.channel_attribution_report(spark, tie_free_dir))
    assert sorted(got, key=_order) == sorted(want, key=_order)


def test_incremental_refresh_converges_to_batch(spark, tie_free_dir, tmp_path):
    batch = rows(A.channel_attribution_report(spark, tie_free_dir))
    store = str(tmp_path / "store")
    SA.refresh_attribution(spark, tie_free_dir, store, upto="2022-06-01")
    SA.refresh_attribution(spark, tie_free_dir, store, upto="2024-01-01")
    # A run stopped before its commit leaves no trace; the next run covers its rows.
    final = SA.refresh_attribution(spark, tie_free_dir, store)
    assert rows(final) == batch
    again = SA.refresh_attribution(spark, tie_free_dir, store)
    assert rows(again) == batch


def test_touches_wait_for_their_campaign_and_activity(spark, tie_free_dir, tmp_path):
    for name in ("person_streams", "streams", "marketing_activity", "person_sub_products"):
        late = {"streams": "stream_key % 3 = 0", "marketing_activity": "marketing_activity_key % 4 = 0"}.get(name, "false")
        spark.read.parquet(f"{tie_free_dir}/{name}.parquet").where(f"not ({late})").write.parquet(f"{tmp_path}/early/{name}.parquet")
    store = str(tmp_path / "store")
    SA.refresh_attribution(spark, f"{tmp_path}/early", store, upto="2023-01-01")
    early = rows(SA.refresh_attribution(spark, f"{tmp_path}/early", store))
    batch = rows(A.channel_attribution_report(spark, tie_free_dir))
    assert early == rows(A.channel_attribution_report(spark, f"{tmp_path}/early")) != batch
    assert rows(SA.refresh_attribution(spark, tie_free_dir, store)) == batch


def _tables(spark, touches):
    streams = spark.createDataFrame(
        [(1, "Cultivate", "Inquiry Generation", ["email"]), (2, "Cultivate", "Inquiry Generation", ["paper"]),
         (3, "Cultivate", "Inquiry Generation", ["email", "paper"]), (4, "Cultivate", "Inquiry Generation", ["Paper"])],
        "stream_key bigint, product string, sub_product string, channel_list array<string>")
    acts = spark.createDataFrame([(10, "Open House"), (11, "Parent Night"), (12, None), (13, "Transparent Pricing")],
                                 "marketing_activity_key bigint, event_name string")
    aud = spark.createDataFrame([(1, "Freshman", "Apply", "Application Generation")],
                                "person_id bigint, audience string, product string, sub_product string")
    schema = ("person_id bigint, stream_key bigint, first_marketing_activity_key bigint, "
              "first_marketing_activity_dt timestamp_ntz, first_marketing_activity_fiscal_year int, "
              "first_engagement_activity_dt timestamp_ntz")
    return A.MarketingTables(spark.createDataFrame(touches, schema), streams, acts, aud)


def d(y, m, day, h=0):
    return dt.datetime(y, m, day, h)


def test_hand_built_cases(spark):
    touches = [
        # person 1: email only -> counted, paper year and lags null.
        (1, 1, 10, d(2024, 3, 1), 2024, None),
        # person 2: paper only -> not counted.
        (2, 2, 10, d(2024, 3, 1), 2024, None),
        # person 3: earliest email is a parent event, next email chosen; paper before it.
        (3, 1, 11, d(2024, 1, 1), 2024, None),
        (3, 1, 12, d(2024, 2, 1), 2024, d(2024, 8, 1)),
        (3, 2, 10, d(2024, 1, 20), 2024, None),
        # person 4: orphan activity dropped before ranking; 'Paper' campaign is not paper.
        (4, 1, 99, d(2023, 1, 1), 2023, None),
        (4, 1, 13, d(2023, 5, 1), 2023, None),
        (4, 1, 10, d(2023, 6, 1), 2023, None),
        (4, 4, 10, d(2023, 1, 1), 2023, None),
        # person 5: one touch on a campaign carrying both channels -> lag 0.
        (5, 3, 10, d(2025, 7, 1, 9), 2026, d(2025, 7, 3)),
        # person 6: a null time sorts after real times.
        (6, 1, 10, None, None, d(2020, 1, 1)),
        (6, 1, 10, d(2024, 9, 9), 2025, None),
    ]
    t = _tables(spark, touches)
    detail = {r["person_id"]: r for r in A.person_detail_from(A.first_email(t), A.first_paper(t)).collect()}
    assert set(detail) == {1, 3, 4, 5, 6}
    assert detail[1]["first_papersent_dt"] is None and detail[1]["date_diff_marketing_paper"] is None
    assert detail[1]["audience"] is None
    assert detail[3]["first_marketing_activity_dt"] == d(2024, 2, 1)
    assert detail[3]["date_diff_marketing_paper"] == -12
    assert detail[3]["date_diff_paper_engaged"] == 194
    assert detail[3]["engaged_fiscal_year"] == 2025
    assert detail[4]["first_marketing_activity_dt"] == d(2023, 6, 1)
    assert detail[4]["first_papersent_dt"] is None
    assert detail[5]["date_diff_marketing_paper"] == 0 and detail[5]["date_diff_paper_engaged"] == 2
    assert detail[6]["first_marketing_activity_dt"] == d(2024, 9, 9)
    report = A.attribution_report(t).collect()
    assert sum(r["marketing_contacts"] for r in report) == 5
    assert sum(r["engaged_contacts"] for r in report) == 2


def test_first_touch_is_one_row_per_person_with_null_group(spark):
    touches = [(None, 1, 10, d(2024, 1, 1), 2024, None), (None, 1, 10, d(2023, 1, 1), 2023, None),
               (7, 1, 10, d(2024, 1, 1), 2024, None), (7, 1, 10, d(2024, 1, 1), 2024, None)]
    t = _tables(spark, touches)
    got = {r["person_id"]: r["first_marketing_activity_dt"] for r in A.first_email(t).collect()}
    assert got == {None: d(2023, 1, 1), 7: d(2024, 1, 1)}
    report = A.attribution_report(t).collect()
    assert sum(r["marketing_contacts"] for r in report) == 1


def test_person_audience_report_keeps_counts(spark, sf001):
    base = A.channel_attribution_report(spark, sf001).agg(F.sum("marketing_contacts"), F.sum("engaged_contacts"))
    aud = A.attribution_report_person_audience(spark, sf001)
    totals = aud.agg(F.sum("marketing_contacts"), F.sum("engaged_contacts"))
    assert tuple(base.first()) == tuple(totals.first())
    audiences = {r[0] for r in aud.select("audience").distinct().collect()}
    assert audiences - {None} and all(a is None or a == a.strip().lower() for a in audiences)


def test_channel_lists_as_json_or_variant(spark):
    rows = [(1, '["paper", "email"]'), (2, '["Paper"]'), (3, None), (4, '"paper"')]
    text = spark.createDataFrame(rows, "stream_key long, channel_list string").selectExpr(
        "*", "'p' AS product", "'s' AS sub_product")
    for streams in (text, text.withColumn("channel_list", F.parse_json("channel_list"))):
        assert [r.stream_key for r in campaigns_with_channel(streams, "p", "s", "paper").collect()] == [1]
