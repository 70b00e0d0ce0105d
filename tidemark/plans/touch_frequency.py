"""Does more contact still help? Engagement by the number of touches a person got in the 30 days before.

Touches are counted as running totals: all before a touch, less all before the start of its 30 days. All touches of a
person go to one task, which then needs no others. Only a person with a large share of all touches is dealt by day:
there, a total is that of the earlier days plus that within the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import epoch_micros
from tidemark.session import stage
from tidemark.sources.tables import read_table

WINDOW_HOURS = 720
_BUSY_SHARE = 0.001  # of all touches; so there are never more than 1,000 busy persons


def busy_persons(touches: DataFrame, share: float = _BUSY_SHARE) -> list[int]:
    """Persons with more than a ``share`` of all touches, too many for one task. The counts are estimates."""
    top, rows = (touches.where(F.col("person_id").isNotNull())
                 .agg(F.expr("approx_top_k(person_id, 1000, 10000)"), F.count(F.lit(1))).first())
    return [person["item"] for person in top or [] if person["count"] > share * rows]


def touch_moments(touches: DataFrame) -> DataFrame:
    """(person_id, at, engaged): the distinct touches, and whether they led to engagement.

    Rows of the same person, campaign and time are one touch; it is engaged if any of them is, at that time or later.
    """
    at = F.col("first_marketing_activity_dt")
    engaged = F.coalesce(F.col("first_engagement_activity_dt") >= at, F.lit(False))
    return (touches.where(F.col("person_id").isNotNull() & at.isNotNull())
            .groupBy("person_id", "stream_key", at.alias("at")).agg(F.max(engaged).alias("engaged")).drop("stream_key"))


def touches_before(moments: DataFrame, hours: int = WINDOW_HOURS, by_day: bool = False) -> DataFrame:
    """``moments`` with ``touches_before``: the person's touches in the ``hours`` before, without those at the same time.

    ``by_day`` deals the touches of a person by day instead of leaving them in one task.
    """
    if not by_day:
        by_time = Window.partitionBy("person_id").orderBy(epoch_micros("at"))
        total, outside = (F.count(F.lit(1)).over(by_time.rangeBetween(Window.unboundedPreceding, -1 - micros))
                          for micros in (0, hours * 3_600_000_000))
        return moments.withColumn("touches_before", total - outside)

    # A touch counts from its time on and no longer once the hours have passed.
    comes = F.struct(F.col("at").alias("time"), F.lit(1).alias("n"))
    goes = F.struct((F.col("at") + F.make_dt_interval(hours=F.lit(hours))).alias("time"), F.lit(-1).alias("n"))
    marks = (moments.select("person_id", "engaged", F.explode(F.array(comes, goes)).alias("mark"))
             .select("person_id", "engaged", "mark.*").withColumn("day", F.to_date("time")))
    earlier = (Window.partitionBy("person_id", "day").orderBy(epoch_micros("time"))
               .rangeBetween(Window.unboundedPreceding, -1))
    days_before = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (marks.groupBy("person_id", "day").agg(F.sum("n").alias("n"))
            .select("person_id", "day", F.coalesce(F.sum("n").over(days_before), F.lit(0)).alias("_days")))
    return (marks.withColumn("_today", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("n > 0")
            .join(days, ["person_id", "day"])
            .select("person_id", F.col("time").alias("at"), "engaged", (F.col("_days") + F.col("_today")).alias("touches_before")))


def _by_touches_before(moments: DataFrame) -> DataFrame:
    """Touches, persons and engaged touches for each number of touches before."""
    return (moments.groupBy("touches_before", "person_id").agg(F.count(F.lit(1)).alias("touches"), F.count_if("engaged").alias("engaged"))
            .groupBy("touches_before").agg(F.sum("touches").alias("touches"), F.count(F.lit(1)).alias("persons"),
                                           F.sum("engaged").alias("engaged_touches")))


def frequency_response(touches: DataFrame, hours: int = WINDOW_HOURS, busy_share: float = _BUSY_SHARE) -> DataFrame:
    """Touches, persons and engaged touches for each number of touches before."""
    busy = F.col("person_id").isin(busy_persons(touches, busy_share))
    few = touches_before(touch_moments(touches.where(~busy)), hours)
    many = touches_before(stage(touch_moments(touches.where(busy)), "touch_frequency"), hours, by_day=True)
    return (_by_touches_before(few).unionByName(_by_touches_before(many)).groupBy("touches_before")
            .agg(*(F.sum(c).alias(c) for c in ("touches", "persons", "engaged_touches")))
            .withColumn("engagement_rate", F.col("engaged_touches") / F.col("touches")))


def touch_frequency_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency_response(read_table(spark, tables_dir, "person_streams"))
