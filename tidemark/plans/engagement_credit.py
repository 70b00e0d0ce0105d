"""Compare what each campaign earns when engagement is credited to a person's first, last or all touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.lookup import with_facts
from tidemark.plans.attribution import PRODUCT, SUB_PRODUCT, MarketingTables


def campaign_touches(t: MarketingTables) -> DataFrame:
    """The dated touches of known persons in the campaigns, whose activity exists, with ``engaged_at``.

    That is the person's first engagement on these touches, null for a person without one.
    """
    campaigns = t.streams.where((F.col("product") == PRODUCT) & (F.col("sub_product") == SUB_PRODUCT))
    activities = t.marketing_activity.select(F.col("marketing_activity_key").alias("first_marketing_activity_key"))
    touches = (t.person_streams.where(F.col("person_id").isNotNull() & F.col("first_marketing_activity_dt").isNotNull())
               .join(campaigns.select("stream_key"), "stream_key", "left_semi")
               .join(activities, "first_marketing_activity_key", "left_semi"))
    engaged = (touches.groupBy("person_id").agg(F.min("first_engagement_activity_dt").alias("engaged_at"),
                                                F.count(F.lit(1)).alias("touches"))
               .where(F.col("engaged_at").isNotNull()))
    touch = ["person_id", "stream_key", "first_marketing_activity_key", "first_marketing_activity_dt"]
    return with_facts(touches.select(*touch), engaged, "person_id", "touches", touch).drop("touches")


def earning_touches(t: MarketingTables) -> DataFrame:
    """The distinct touches (person, campaign and time) up to the person's first engagement."""
    return (campaign_touches(t).where(F.col("first_marketing_activity_dt") <= F.col("engaged_at"))
            .select("person_id", "stream_key", "first_marketing_activity_dt").distinct())


def engagement_credit(t: MarketingTables) -> DataFrame:
    """One row per campaign with touches that led to an engagement: its persons and its credit by three models.

    Every engaged person with a touch before the engagement gives one credit in each model: to the touches at the
    earliest time, to those at the latest, or to all. Touches that share a credit get equal parts.
    """
    # A person has one row per campaign here, so the windows below stay small whatever the number of touches.
    journeys = (earning_touches(t).groupBy("person_id", "stream_key")
                .agg(F.min("first_marketing_activity_dt").alias("first"), F.max("first_marketing_activity_dt").alias("last"),
                     F.count(F.lit(1)).alias("touches")))
    person = Window.partitionBy("person_id")
    is_first = (F.col("first") == F.min("first").over(person)).cast("int")
    is_last = (F.col("last") == F.max("last").over(person)).cast("int")
    shares = journeys.select("person_id", "stream_key", "touches", is_first.alias("first"), is_last.alias("last"))
    shares = shares.select("stream_key", *[(F.col(c) / F.sum(c).over(person)).alias(c) for c in ("first", "last", "touches")])
    names = t.streams.groupBy("stream_key").agg(F.first("stream_name").alias("stream_name"))
    return (shares.groupBy("stream_key")
            .agg(F.count(F.lit(1)).alias("persons"), F.sum("first").alias("first_touch_credit"),
                 F.sum("last").alias("last_touch_credit"), F.sum("touches").alias("even_credit"))
            .join(names, "stream_key")
            .select("stream_key", "stream_name", "persons", "first_touch_credit", "last_touch_credit", "even_credit"))


def campaign_engagement_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_credit(MarketingTables.from_dir(spark, tables_dir))
