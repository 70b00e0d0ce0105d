"""Engagement credit against a plain pass over the touches of each person."""

from collections import defaultdict

import pytest

from tidemark.operators import lookup
from tidemark.plans.attribution import MarketingTables
from tidemark.plans.engagement_credit import campaign_engagement_credit, engagement_credit


def expected_credit(tables):
    campaigns = {s.stream_key for s in tables["streams"] if (s.product, s.sub_product) == ("Cultivate", "Inquiry Generation")}
    activities = {a.marketing_activity_key for a in tables["marketing_activity"]}
    touches, engaged = defaultdict(set), {}
    for r in tables["person_streams"]:
        person, time, reply = r.person_id, r.first_marketing_activity_dt, r.first_engagement_activity_dt
        if None in (person, time) or r.stream_key not in campaigns or r.first_marketing_activity_key not in activities:
            continue
        touches[person].add((time, r.stream_key))
        if reply is not None:
            engaged[person] = min(reply, engaged.get(person, reply))
    persons, credit = defaultdict(set), defaultdict(lambda: [0.0, 0.0, 0.0])
    for person, reply in engaged.items():
        earning = [t for t in touches[person] if t[0] <= reply]
        for model, share in enumerate(([t for t in earning if t[0] == min(earning)[0]],
                                       [t for t in earning if t[0] == max(earning)[0]], earning)):
            for _, stream in share:
                credit[stream][model] += 1 / len(share)
        for _, stream in earning:
            persons[stream].add(person)
    return {stream: (len(persons[stream]), *credit[stream]) for stream in persons}


@pytest.mark.parametrize("most_broadcast", [1, 1000])
def test_credit_equals_plain_pass(spark, sf001, monkeypatch, most_broadcast):
    monkeypatch.setattr(lookup, "BROADCAST_KEYS", most_broadcast)
    names = ("person_streams", "streams", "marketing_activity")
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet").collect() for n in names}
    expected, rows = expected_credit(tables), campaign_engagement_credit(spark, sf001).collect()
    assert {r.stream_key for r in rows} == expected.keys() and len(rows) == len(expected)
    stored = {s.stream_key: s.stream_name for s in tables["streams"]}
    for r in rows:
        assert r.stream_name == stored[r.stream_key] and r.persons == expected[r.stream_key][0]
        assert tuple(r)[3:] == pytest.approx(expected[r.stream_key][1:])


def test_no_engagement_gives_no_rows(spark, sf001):
    t = MarketingTables.from_dir(spark, sf001)
    assert engagement_credit(t.with_touches(t.person_streams.where("first_engagement_activity_dt is null"))).isEmpty()


def test_facts_are_found_for_frequent_rare_and_unknown_keys(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_KEYS", 1)
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 9 + [2, 3, None, None])], "k int, i int")
    facts = spark.createDataFrame([(1, 9, "a"), (2, 1, "b")], "k int, n int, fact string")
    found = lookup.with_facts(rows, facts, "k", "n", ["i"]).collect()
    assert sorted((r.i, r.fact) for r in found) == [*((i, "a") for i in range(9)), (9, "b"), (10, None), (11, None), (12, None)]
