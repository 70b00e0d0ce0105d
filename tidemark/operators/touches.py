"""Touch-level filters and joins used by the attribution jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARENT_PATTERN = "%parent%"


def with_channel_array(streams: DataFrame) -> DataFrame:
    """Campaigns with ``channel_list`` as an array of text, whether it comes as one, as JSON text or as a variant.

    A value that is no array becomes null.
    """
    kind = streams.schema["channel_list"].dataType
    if isinstance(kind, T.StringType):
        return streams.withColumn("channel_list", F.from_json("channel_list", "array<string>"))
    if isinstance(kind, T.VariantType):
        return streams.withColumn("channel_list", F.try_variant_get("channel_list", "$", "array<string>"))
    return streams


def campaigns_with_channel(streams: DataFrame, product: str, sub_product: str,
                           channel: str) -> DataFrame:
    """Campaign rows of one product and sub-product whose channel list holds ``channel``.

    Matching is exact: case and blanks matter, null elements and null lists never match.
    """
    return with_channel_array(streams).where(
        (F.col("product") == F.lit(product)) & (F.col("sub_product") == F.lit(sub_product))
        & F.coalesce(F.array_contains("channel_list", F.lit(channel)), F.lit(False)))


def non_parent_events(activity: DataFrame) -> DataFrame:
    """Activities whose event name is null or has no 'parent' in any letter case."""
    return activity.where(F.coalesce(~F.col("event_name").ilike(PARENT_PATTERN), F.lit(True)))


def channel_candidates(touches: DataFrame, streams: DataFrame, activity: DataFrame,
                       product: str, sub_product: str, channel: str,
                       exclude_parent_events: bool = False,
                       extra_condition: Column | None = None) -> DataFrame:
    """Touches of campaigns carrying ``channel`` whose activity exists.

    Both lookups are semi-joins, so repeated campaign rows never multiply touches. Both are
    dimension tables; Spark broadcasts them
    when their estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
    back to a shuffle join (with adaptive skew splitting) otherwise.
    """
    stream_keys = (campaigns_with_channel(streams, product, sub_product, channel)
                   .select("stream_key"))
    acts = non_parent_events(activity) if exclude_parent_events else activity
    act_keys = acts.select(F.col("marketing_activity_key").alias("first_marketing_activity_key"))
    t = touches if extra_condition is None else touches.where(extra_condition)
    return (t.join(stream_keys, "stream_key", "left_semi")
             .join(act_keys, "first_marketing_activity_key", "left_semi"))
