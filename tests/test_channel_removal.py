"""Channel removal: steps against a plain pass over the journeys, effects against cases solved by hand."""

from collections import Counter, defaultdict

import pytest

from tidemark.plans.attribution import MarketingTables
from tidemark.plans.channel_removal import channel_removal_effect, count_steps, journey_touches, removal_effects


def expected_steps(tables):
    campaigns = {s.stream_key for s in tables["streams"] if (s.product, s.sub_product) == ("Cultivate", "Inquiry Generation")}
    channels = {a.marketing_activity_key: a.event_channel for a in tables["marketing_activity"]}
    touches, replies = defaultdict(set), defaultdict(list)
    for r in tables["person_streams"]:
        person, time, activity = r.person_id, r.first_marketing_activity_dt, r.first_marketing_activity_key
        if None in (person, time) or r.stream_key not in campaigns or activity not in channels:
            continue
        if r.first_engagement_activity_dt is not None:
            replies[person].append(r.first_engagement_activity_dt)
        if channels[activity] is not None:
            touches[person].add((time, channels[activity]))
    steps = Counter()
    for person, own in touches.items():
        engaged = min(replies[person], default=None)
        journey = [c for time, c in sorted(own) if engaged is None or time <= engaged]
        if journey:
            steps.update((a, b, None) for a, b in zip([None, *journey], journey))
            steps[journey[-1], None, engaged is not None] += 1
    return steps


def test_steps_equal_plain_pass(spark, sf001):
    names = ("person_streams", "streams", "marketing_activity")
    expected = expected_steps({n: spark.read.parquet(f"{sf001}/{n}.parquet").collect() for n in names})
    steps = count_steps(journey_touches(MarketingTables.from_dir(spark, sf001))).collect()
    assert {tuple(s)[:3]: s.n for s in steps} == expected and len(steps) == len(expected)
    effects = {r.event_channel: r for r in channel_removal_effect(spark, sf001).collect()}
    assert sum(r.touches for r in effects.values()) == sum(n for (_, target, _), n in expected.items() if target)
    assert all(0 < r.removal_effect <= 1 for r in effects.values())


def test_effects_of_small_cases():
    # Half of all journeys start with paper and always engage; those by email engage once in four times.
    steps = [(None, "paper", None, 4), (None, "email", None, 4), ("paper", None, True, 4), ("email", None, True, 1),
             ("email", None, False, 3)]
    assert removal_effects(steps) == [("email", 4, pytest.approx(0.2)), ("paper", 4, pytest.approx(0.8))]
    # All journeys go through email, and one in two steps from it leads to email again.
    steps = [(None, "email", None, 2), ("email", "email", None, 2), ("email", None, True, 1), ("email", None, False, 1)]
    assert removal_effects(steps) == [("email", 4, pytest.approx(1))]
    assert removal_effects([(None, "sms", None, 2), ("sms", None, False, 2)]) == [("sms", 2, None)]
    assert removal_effects([]) == []
