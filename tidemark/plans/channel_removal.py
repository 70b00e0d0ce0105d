"""Estimate how much engagement each channel carries, from the order of touches in all journeys.

A journey leads from its start through the channels of a person's touches to an engagement, or is lost. The steps of all
journeys together give the chance of each next step, and so the chance that a journey ends engaged. A channel's effect
is the part of that chance that is lost if every step into the channel leads nowhere.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.attribution import MarketingTables
from tidemark.plans.engagement_credit import campaign_touches


def journey_touches(t: MarketingTables) -> DataFrame:
    """The distinct touches (person, time and channel) up to the first engagement, or all without one."""
    channels = t.marketing_activity.where(F.col("event_channel").isNotNull()).select(
        F.col("marketing_activity_key").alias("first_marketing_activity_key"), "event_channel")
    time = F.col("first_marketing_activity_dt")
    return (campaign_touches(t).where(F.col("engaged_at").isNull() | (time <= F.col("engaged_at")))
            .join(channels, "first_marketing_activity_key")
            .select("person_id", time.alias("time"), "event_channel", F.col("engaged_at").isNotNull().alias("engaged")).distinct())


def count_steps(touches: DataFrame) -> DataFrame:
    """How often each step occurs: ``origin`` (null at the start), ``target`` (null at the end), ``engaged`` and ``n``.

    ``engaged`` tells how the journey ends and is null for steps between channels. The steps within a day are found
    first, then those from one day with touches to the next. So a person with very many touches is split by days.
    """
    day = F.to_date("time").alias("day")
    in_day = F.lead("event_channel").over(Window.partitionBy("person_id", "day").orderBy("time", "event_channel"))
    within = touches.select("*", day).select(F.col("event_channel").alias("origin"), in_day.alias("target")).where("target is not null")

    at = F.struct("time", "event_channel")
    days = touches.groupBy("person_id", day).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.first("engaged").alias("engaged"))
    person = Window.partitionBy("person_id").orderBy("day")
    days = days.select(F.col("first.event_channel").alias("first"), F.col("last.event_channel").alias("last"), "engaged",
                       F.row_number().over(person).alias("i"), F.lead("first.event_channel").over(person).alias("next"))
    start = days.where("i = 1").select(F.lit(None).cast("string").alias("origin"), F.col("first").alias("target"))
    between = days.select(F.col("last").alias("origin"), F.col("next").alias("target"),
                          F.when(F.col("next").isNull(), F.col("engaged")).alias("engaged"))
    steps = within.unionByName(start).withColumn("engaged", F.lit(None).cast("boolean")).unionByName(between)
    return steps.groupBy("origin", "target", "engaged").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(steps: list[tuple[str | None, str | None, bool | None, int]]) -> list[tuple[str, int, float | None]]:
    """(channel, touches, effect) for each channel in the counted steps; the effect is null if no journey ends engaged."""
    channels = sorted({target for _, target, _, _ in steps if target is not None})
    state = {None: 0} | {c: i for i, c in enumerate(channels, 1)}
    between, engaged, leaving = np.zeros((len(state), len(state))), np.zeros(len(state)), np.zeros(len(state))
    for origin, target, ends_engaged, n in steps:
        leaving[state[origin]] += n
        if target is not None:
            between[state[origin], state[target]] += n
        elif ends_engaged:
            engaged[state[origin]] += n

    def chance(without: int | None = None) -> float:
        chances = between / leaving[:, None]
        if without:
            chances[:, without] = 0
        return float(np.linalg.solve(np.eye(len(state)) - chances, engaged / leaving)[0])

    whole = chance() if channels and engaged.any() else 0.0
    return [(c, int(between[:, state[c]].sum()), 1 - chance(state[c]) / whole if whole else None) for c in channels]


def channel_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The touches and the removal effect of each channel. The driver gets one count for each pair of channels."""
    steps = count_steps(journey_touches(MarketingTables.from_dir(spark, tables_dir))).collect()
    return spark.createDataFrame(removal_effects([tuple(s) for s in steps]),
                                 "event_channel string, touches bigint, removal_effect double")
