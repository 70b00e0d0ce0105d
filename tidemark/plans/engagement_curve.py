"""Does early paper speed up engagement? The share of emailed persons not yet engaged, day by day.

This is a product-limit estimate: persons count as long as they are observed, so those whose time is not over yet are
used in full. All persons are reduced to counts by group and day first; what runs over the days has a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.attribution import MarketingTables, email_candidates, first_paper

GRACE_DAYS = 30


def observed_persons(t: MarketingTables, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per person with a first email: ``paper``, ``last_day`` and whether the person ``engaged`` on it.

    Day 0 is the date of the first email. ``paper`` tells whether paper came within ``grace_days`` of it or before. To
    compare like with like, persons who engaged or were last observed by then are left out. Observation ends with the
    date (UTC) on which the last touch was loaded.
    """
    end = F.date_from_unix_date(F.expr("cast(max(unix_micros(loaded_at)) div 86400000000 as int)"))
    end = F.lit(t.person_streams.agg(end).first()[0]).cast("date")
    time, reply = F.col("first_marketing_activity_dt"), F.col("first_engagement_activity_dt")
    first = (email_candidates(t).where(F.col("person_id").isNotNull() & time.isNotNull())
             .groupBy("person_id").agg(F.min(F.struct(time.alias("time"), reply.isNull().alias("none"), reply.alias("reply"))).alias("first"))
             .select("person_id", F.to_date("first.time").alias("day_0"), F.to_date("first.reply").alias("reply")))
    paper = first_paper(t).select("person_id", F.to_date("first_papersent_dt").alias("sent"))
    engaged = F.coalesce(F.col("reply") <= end, F.lit(False))
    last_day = F.datediff(F.when(engaged, F.col("reply")).otherwise(end), "day_0")
    return (first.join(paper, "person_id", "left")
            .select("person_id", F.coalesce(F.datediff("sent", "day_0") <= grace_days, F.lit(False)).alias("paper"),
                    last_day.alias("last_day"), engaged.alias("engaged"), F.datediff(end, "day_0").alias("observed"))
            .where((F.col("last_day") > grace_days) & (F.col("observed") > grace_days)).drop("observed"))


def engagement_curve(persons: DataFrame) -> DataFrame:
    """One row per group (``paper``) and day with an engagement: persons at risk, engaged, and the share not engaged."""
    days = (persons.groupBy("paper", F.col("last_day").alias("day"))
            .agg(F.count(F.lit(1)).alias("persons"), F.count_if("engaged").alias("engaged")))
    group = Window.partitionBy("paper").orderBy("day")
    from_here = group.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    to_here = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.select("paper", "day", F.sum("persons").over(from_here).alias("at_risk"), "engaged").where("engaged > 0")
    return at_risk.withColumn("share_not_engaged", F.product(1 - F.col("engaged") / F.col("at_risk")).over(to_here))


def paper_engagement_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_curve(observed_persons(MarketingTables.from_dir(spark, tables_dir)))
