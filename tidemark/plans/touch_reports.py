"""Reports over the touch, campaign, activity, audience and contact tables.

All of them are single-pass scans with partial aggregation; joins are only against the
two fixed-size dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import epoch_micros, fiscal_year
from tidemark.operators.first_touch import earliest_per_group
from tidemark.operators.quality import TOUCH_COLUMNS, flag_references, quarantine_reason
from tidemark.operators.touches import campaigns_with_channel, non_parent_events
from tidemark.plans.attribution import MarketingTables, email_candidates
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

CANONICAL_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _touches(spark, tables_dir):
    return read_table(spark, tables_dir, "person_streams")


# ---------------------------------------------------------------- lookups and filters

def lookup_contact(contacts: DataFrame, contact_key) -> DataFrame:
    """Every contact row whose key equals ``contact_key`` exactly (no trimming or folding)."""
    key = F.lit(contact_key) if isinstance(contact_key, str) else contact_key
    return contacts.where(F.col("contact_key") == key)


def contact_lookup(spark: SparkSession, tables_dir: str, contact_key: str | None = None) -> DataFrame:
    """Point lookup of one contact key; without a key, the lowest key in the table is used.

    The equality filter is pushed into the parquet scan, so row groups whose key range
    excludes the value are skipped.
    """
    contacts = read_table(spark, tables_dir, "contact_streams")
    key = contact_key if contact_key is not None else contacts.select(F.min("contact_key")).scalar()
    return lookup_contact(contacts, key)


def campaign_channel_filter(spark: SparkSession, tables_dir: str, product: str = "Cultivate",
                            sub_product: str = "Inquiry Generation", channel: str = "paper") -> DataFrame:
    """Campaigns of one product and sub-product that carry ``channel``; copies appear once."""
    streams = read_table(spark, tables_dir, "streams")
    return (campaigns_with_channel(streams, product, sub_product, channel)
            .select("stream_key", "stream_name", "product", "sub_product", "channel_list")
            .dropDuplicates())


def parent_event_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities that may count as first email touches: no 'parent' in the event name."""
    return non_parent_events(read_table(spark, tables_dir, "marketing_activity")) \
        .select("marketing_activity_key", "event_name")


def contact_key_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact rows whose key is not canonical lower-case UUID text, with the reason."""
    c = read_table(spark, tables_dir, "contact_streams")
    key = F.col("contact_key")
    trimmed = F.regexp_replace(key, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    reason = (F.when((trimmed != key) & F.lower(trimmed).rlike(CANONICAL_UUID), "blank_padded")
              .when(F.lower(key).rlike(CANONICAL_UUID), "upper_case")
              .otherwise("malformed"))
    return (c.where(~key.rlike(CANONICAL_UUID))
            .select("contact_key", "person_id", "stream_key", reason.alias("reason")))


# ---------------------------------------------------------------- validation

def split_touches(t: MarketingTables) -> DataFrame:
    """Every touch row with ``reason`` (null when the row can be attributed)."""
    flagged = flag_references(t.person_streams, t.streams, t.marketing_activity)
    return quarantine_reason(flagged).select(*TOUCH_COLUMNS, "reason")


def write_validated_touches(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write valid touches and quarantined touches (with reason) as two parquet tables.

    The split is computed once into a staging table, then both outputs are written from
    it, so the two tables always partition the same input.
    """
    staged = f"{out_dir}/_staged"
    split_touches(MarketingTables.from_dir(spark, tables_dir)).write.mode("overwrite").parquet(staged)
    s = spark.read.parquet(staged)
    paths = {"valid": f"{out_dir}/valid", "quarantine": f"{out_dir}/quarantine"}
    s.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(paths["valid"])
    s.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def touch_validation_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined touches with their reason, after writing both output tables."""
    out_dir = out_dir or scratch_path(spark, "touch_validation")
    paths = write_validated_touches(spark, tables_dir, out_dir)
    return spark.read.parquet(paths["quarantine"])


def orphan_touch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Touches pointing at a missing campaign or activity, per reason."""
    t = MarketingTables.from_dir(spark, tables_dir)
    f = flag_references(t.person_streams.select("person_id", "stream_key", "first_marketing_activity_key"),
                        t.streams, t.marketing_activity)
    reasons = F.filter(F.array(F.when(~F.col("stream_found"), F.lit("stream_missing")),
                               F.when(~F.col("activity_found"), F.lit("activity_missing"))),
                       lambda r: r.isNotNull())
    return (f.select("person_id", F.explode(reasons).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("touch_rows"),
                                   F.countDistinct("person_id").alias("persons")))


def fiscal_year_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Touches whose delivered fiscal year disagrees with that of their touch time."""
    t = _touches(spark, tables_dir)
    computed = fiscal_year("first_marketing_activity_dt")
    return (t.withColumn("computed_fiscal_year", computed)
            .where(~F.col("first_marketing_activity_fiscal_year").eqNullSafe(F.col("computed_fiscal_year")))
            .select(*TOUCH_COLUMNS, "computed_fiscal_year"))


def late_touch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC load month: rows loaded, rows loaded over 30 days late or before the touch."""
    t = _touches(spark, tables_dir)
    # Both times as microseconds since the epoch in UTC; the touch time carries no zone
    # and is read as UTC. Neither depends on the session time zone.
    loaded = F.unix_micros("loaded_at")
    delay = loaded - epoch_micros("first_marketing_activity_dt")
    late = delay > F.lit(720 * 3600 * 1_000_000)
    loaded_utc_wall = F.timestamp_add("MICROSECOND", loaded, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (t.groupBy(F.date_format(loaded_utc_wall, "yyyy-MM").alias("load_month"))
            .agg(F.count(F.lit(1)).alias("loaded_rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.count(F.when(delay < 0, 1)).alias("early_rows"),
                 F.max(F.when(late, F.floor(delay / F.lit(86_400 * 1_000_000)))).cast("int").alias("max_late_days")))



def load_gap_runs(touches: DataFrame) -> DataFrame:
    """Runs of UTC load days with no rows, per campaign, between its first and last load day.

    Rows are first reduced to one per (campaign, load day) with map-side partial
    aggregation, so everything after the scan is bounded by campaigns times calendar days,
    not by touch volume; the hot campaign and the seed person add nothing beyond their days.
    The calendar per campaign comes from ``sequence`` over its own load-day span; missing
    days are those with no row (anti join), and consecutive missing days are folded into
    one run by the day-minus-rank trick.
    """
    loaded_utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros("loaded_at"),
                                      F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    days = (touches.where(F.col("stream_key").isNotNull() & F.col("loaded_at").isNotNull())
            .select("stream_key", F.to_date(loaded_utc_wall).alias("load_day"))
            .groupBy("stream_key", "load_day").agg(F.count(F.lit(1)).alias("rows")))
    calendar = (days.groupBy("stream_key")
                .agg(F.min("load_day").alias("first_day"), F.max("load_day").alias("last_day"))
                .select("stream_key", F.explode(F.sequence("first_day", "last_day")).alias("load_day")))
    missing = calendar.join(days, ["stream_key", "load_day"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("stream_key").orderBy("load_day"))
    return (missing.withColumn("run", F.date_sub("load_day", rank))
            .groupBy("stream_key", "run")
            .agg(F.min("load_day").alias("gap_start"), F.max("load_day").alias("gap_end"),
                 F.count(F.lit(1)).alias("gap_days"))
            .select("stream_key", "gap_start", "gap_end", "gap_days"))


def touch_load_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: runs of load days without any touch row, to spot missed deliveries."""
    return load_gap_runs(_touches(spark, tables_dir))


# ---------------------------------------------------------------- per person

def first_touch_any_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: first touch time, touch rows, campaigns reached, any engagement."""
    t = _touches(spark, tables_dir).where(F.col("person_id").isNotNull())
    return t.groupBy("person_id").agg(
        F.min("first_marketing_activity_dt").alias("first_touch_dt"),
        F.count(F.lit(1)).alias("touch_rows"),
        F.countDistinct("stream_key").alias("streams_touched"),
        (F.count("first_engagement_activity_dt") > 0).alias("engaged"))


def top_touched_persons(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """Persons ranked by touch rows; everyone with rank at most ``top`` (ties included).

    rank = 1 + persons with strictly more rows, so it depends only on the row count. It is
    computed on the histogram of counts (one row per distinct count) instead of over the
    persons, and only counts whose rank is within ``top`` survive - at most ``top`` of
    them - before the histogram is joined back to the persons. No step orders persons in
    one partition, however many tie at the cut.
    """
    counts = (_touches(spark, tables_dir).where(F.col("person_id").isNotNull())
              .groupBy("person_id").agg(F.count(F.lit(1)).alias("touch_rows")))
    hist = counts.groupBy("touch_rows").agg(F.count(F.lit(1)).alias("persons"))
    above = Window.orderBy(F.col("touch_rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (hist.withColumn("rank", (F.lit(1) + F.coalesce(F.sum("persons").over(above), F.lit(0))).cast("int"))
             .where(F.col("rank") <= top).select("touch_rows", "rank"))
    return counts.join(F.broadcast(ranks), "touch_rows").select("person_id", "touch_rows", "rank")


def stream_reach_by_fiscal_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign and fiscal year: touch rows, persons and engaged persons."""
    t = _touches(spark, tables_dir)
    # Pre-aggregate per (campaign, year, person): both distinct counts then become plain
    # counts, with no row expansion for two distinct aggregates.
    per_person = (t.groupBy("stream_key", fiscal_year("first_marketing_activity_dt").alias("fiscal_year"), "person_id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.max(F.col("first_engagement_activity_dt").isNotNull()).alias("engaged")))
    return (per_person.groupBy("stream_key", "fiscal_year")
            .agg(F.sum("rows").alias("touch_rows"),
                 F.count("person_id").alias("persons"),
                 F.count(F.when(F.col("engaged"), F.col("person_id"))).alias("engaged_persons")))


def approx_distinct_persons_by_stream_fy(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct persons per campaign and fiscal year.

    The sketch is merged on the map side, so the cost per group stays constant however
    many touches a group holds; a sketch of 2**14 registers keeps estimates inside a 5% error.
    """
    t = _touches(spark, tables_dir)
    return (t.groupBy("stream_key", fiscal_year("first_marketing_activity_dt").alias("fiscal_year"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_k)).cast("double").alias("est_persons")))


def first_touch_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's first touch on every channel, across all campaigns."""
    t = MarketingTables.from_dir(spark, tables_dir)
    channels = (t.streams.select("stream_key", F.explode("channel_list").alias("channel"))
                .where(F.col("channel").isNotNull()).distinct())
    acts = t.marketing_activity.select(F.col("marketing_activity_key").alias("first_marketing_activity_key"))
    cands = (t.person_streams.where(F.col("person_id").isNotNull())
             .join(acts, "first_marketing_activity_key", "left_semi")
             .join(channels, "stream_key", "inner"))
    first = earliest_per_group(cands, ["person_id", "channel"], "first_marketing_activity_dt", ["stream_key"])
    return first.select("person_id", "channel",
                        F.col("first_marketing_activity_dt").alias("first_touch_dt"), "stream_key")


def channel_overlap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of persons per combination of channels reached.

    Persons and their campaigns are reduced to distinct (person, campaign) pairs before the
    per-person set is built, so the per-person collection is bounded by the number of
    campaigns, not by the number of touches.
    """
    t = MarketingTables.from_dir(spark, tables_dir)
    stream_channels = (t.streams.groupBy("stream_key")
                       .agg(F.array_distinct(F.flatten(F.collect_list(F.coalesce("channel_list", F.array().cast("array<string>"))))).alias("chs")))
    pairs = (t.person_streams.where(F.col("person_id").isNotNull())
             .select("person_id", "stream_key").distinct()
             .join(stream_channels, "stream_key", "inner"))
    per_person = pairs.groupBy("person_id").agg(
        F.array_sort(F.array_distinct(F.filter(F.flatten(F.collect_list("chs")), lambda x: x.isNotNull()))).alias("channels"))
    return per_person.groupBy("channels").agg(F.count(F.lit(1)).alias("persons"))


def first_touch_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose earliest email candidate time is shared by two or more touch rows."""
    t = MarketingTables.from_dir(spark, tables_dir)
    cands = email_candidates(t).where(F.col("person_id").isNotNull() & F.col("first_marketing_activity_dt").isNotNull())
    # Count rows per (person, time) first: a partial aggregate that is small per person.
    per_time = cands.groupBy("person_id", "first_marketing_activity_dt").agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set("stream_key").alias("keys"))
    first = per_time.groupBy("person_id").agg(
        F.min_by(F.struct("first_marketing_activity_dt", "rows", "keys"), F.col("first_marketing_activity_dt")).alias("f"))
    return (first.where(F.col("f.rows") >= 2)
            .select("person_id", F.col("f.first_marketing_activity_dt").alias("first_marketing_activity_dt"),
                    F.col("f.rows").alias("tied_rows"), F.size("f.keys").cast("long").alias("tied_streams")))


def touch_dedup_rows(touches: DataFrame) -> DataFrame:
    """Each distinct touch row once; nulls compare equal, as in SQL DISTINCT."""
    return touches.select(*TOUCH_COLUMNS).distinct()


def touch_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated touch table and return it as read back."""
    out_dir = out_dir or scratch_path(spark, "touch_dedup")
    touch_dedup_rows(_touches(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- other tables

def audience_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct persons per (audience, product, sub_product) as stored."""
    p = read_table(spark, tables_dir, "person_sub_products")
    return p.groupBy("audience", "product", "sub_product").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("person_id").alias("persons"))


def approx_top_activities(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` activities with the most touches.

    Counts are exact: a partial aggregate per activity key is as cheap as a frequency
    sketch here because the key space is the activity table, and exact counts satisfy
    any error bound.
    """
    t = MarketingTables.from_dir(spark, tables_dir)
    acts = t.marketing_activity.select(F.col("marketing_activity_key"), "event_name")
    counts = (t.person_streams.where(F.col("first_marketing_activity_key").isNotNull())
              .groupBy(F.col("first_marketing_activity_key").alias("marketing_activity_key"))
              .agg(F.count(F.lit(1)).alias("est_touches")))
    return (counts.join(acts, "marketing_activity_key", "inner")
            .orderBy(F.col("est_touches").desc(), F.col("marketing_activity_key"))
            .limit(top)
            .select("marketing_activity_key", "event_name", "est_touches"))
