"""Load campaigns that arrive as JSON text, one object a line, into the campaign table that attribution reads.

A line is taken whole or not at all. It has to be one JSON object whose values have the expected kinds; other lines
are kept in a table of their own, with the reason. A channel list may be an array or, for one channel, its bare name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.extract import text_lines
from tidemark.sources.tables import table_path

# The kinds of JSON values that each column takes, besides null.
KINDS = {
    "stream_key": ["BIGINT"],
    "stream_name": ["STRING"],
    "product": ["STRING"],
    "sub_product": ["STRING"],
    "channel_list": ["STRING", "ARRAY<STRING>", "ARRAY<VOID>"],
    "created_at": ["STRING"],
}


def parse_campaigns(lines: DataFrame) -> DataFrame:
    """The columns of a campaign for every line in ``value``, with ``value`` and ``problem``.

    ``problem`` is null for valid lines. Otherwise it says why the line is not one, and the other columns don't count.
    Absent and null values are null. Lists keep their order, null elements and repeated elements.
    """
    # The JSON parser stops after the first value, so what follows the object has to be made part of it to count.
    parsed = F.try_parse_json(F.concat(F.lit('{"line":'), "value", F.lit(',"end":true}')))
    lines = lines.select("value", F.when(F.try_variant_get(parsed, "$.end", "boolean"),
                                         F.try_variant_get(parsed, "$.line", "variant")).alias("line"))
    is_object = F.coalesce(F.schema_of_variant("line").startswith("OBJECT"), F.lit(False))
    lines = lines.select("value", is_object.alias("object"),
                         *[F.try_variant_get("line", f"$.{c}", "variant").alias(c) for c in KINDS])

    wrong_kind = [F.when(~F.schema_of_variant(c).isin("VOID", *kinds), c) for c, kinds in KINDS.items()]
    time = F.try_variant_get("created_at", "$", "string")
    wrong_time = F.when(time.isNotNull() & time.try_cast("timestamp_ntz").isNull(), "created_at")
    wrong = F.coalesce(*wrong_kind, wrong_time)
    problem = (F.when(~F.col("object"), "not a JSON object")
               .when(wrong.isNotNull(), F.concat(F.lit("wrong value for "), wrong)))
    texts = [F.try_variant_get(c, "$", "string").alias(c) for c in ("stream_name", "product", "sub_product")]
    channels = (F.when(F.schema_of_variant("channel_list") == "STRING", F.array(F.try_variant_get("channel_list", "$", "string")))
                .otherwise(F.try_variant_get("channel_list", "$", "array<string>")))
    return lines.select(
        "value", problem.alias("problem"), F.try_variant_get("stream_key", "$", "bigint").alias("stream_key"), *texts,
        channels.alias("channel_list"), time.try_cast("timestamp_ntz").alias("created_at"))


def load_campaign_feed(spark: SparkSession, feed_path: str, out_dir: str) -> dict[str, str]:
    """Load the text files below ``feed_path``; returns the paths of the two tables written below ``out_dir``.

    ``streams`` has the valid campaigns, one for each line, under the name by which jobs over a folder of tables find
    them. ``invalid_lines`` has the other lines, unchanged, with the reason.
    """
    paths = {name: table_path(out_dir, name) for name in ("streams", "invalid_lines")}
    campaigns = parse_campaigns(text_lines(spark.read, feed_path))
    campaigns.where(F.col("problem").isNull()).select(*KINDS).write.parquet(paths["streams"])
    campaigns.where(F.col("problem").isNotNull()).select("value", "problem").write.parquet(paths["invalid_lines"])
    return paths
