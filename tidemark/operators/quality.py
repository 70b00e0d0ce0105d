"""Touch validation: which rows can be attributed, and why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOUCH_COLUMNS = ["person_id", "stream_key", "first_marketing_activity_key",
                 "first_marketing_activity_dt", "first_marketing_activity_fiscal_year",
                 "first_engagement_activity_dt", "loaded_at"]


def flag_references(touches: DataFrame, streams: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``stream_found`` and ``activity_found`` booleans by left joins to distinct keys.

    The key sets are small dimension tables reduced to distinct values first, so the left
    joins never multiply touch rows.
    """
    sk = streams.select("stream_key").where(F.col("stream_key").isNotNull()).distinct() \
        .withColumn("stream_found", F.lit(True))
    ak = activity.select(F.col("marketing_activity_key").alias("first_marketing_activity_key")) \
        .where(F.col("first_marketing_activity_key").isNotNull()).distinct() \
        .withColumn("activity_found", F.lit(True))
    return (touches.join(sk, "stream_key", "left").join(ak, "first_marketing_activity_key", "left")
            .withColumn("stream_found", F.coalesce("stream_found", F.lit(False)))
            .withColumn("activity_found", F.coalesce("activity_found", F.lit(False))))


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or null for attributable rows."""
    return df.withColumn("reason", F.when(F.col("person_id").isNull(), "person_missing")
                         .when(F.col("first_marketing_activity_dt").isNull(), "time_missing")
                         .when(~F.col("stream_found"), "stream_missing")
                         .when(~F.col("activity_found"), "activity_missing"))
