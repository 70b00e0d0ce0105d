"""First-touch channel attribution.

For the Cultivate / Inquiry Generation campaigns, each person's first paper touch and first
non-parent email touch are found, paired, and counted by fiscal year, audience and day lags
between first email, first paper and first engagement.

Plan shape: the touch table is filtered by semi-joins against the two small dimension
tables, reduced to one row per person by a partially aggregated ``min_by`` (no window, so
the seed person that holds a tenth of all touches never lands in one task), joined per
person, and counted with a partial/final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import day_lag, fiscal_year
from tidemark.operators.first_touch import earliest_per_group
from tidemark.operators.touches import channel_candidates, with_channel_array
from tidemark.sources.tables import MARKETING_TABLES, read_table, register_tables

PRODUCT = "Cultivate"
SUB_PRODUCT = "Inquiry Generation"
AUDIENCE_PRODUCT = "Apply"
AUDIENCE_SUB_PRODUCT = "Application Generation"

REPORT_KEYS = ["first_contact_fiscal_year", "first_papersent_fiscal_year", "engaged_fiscal_year",
               "audience", "marketing_sub_product", "marketing_product",
               "date_diff_marketing_paper", "date_diff_paper_engaged"]
REPORT_COLUMNS = ["marketing_contacts", "engaged_contacts"] + REPORT_KEYS


class MarketingTables:
    """The four marketing inputs, read from parquet files or from catalog tables."""

    def __init__(self, person_streams: DataFrame, streams: DataFrame,
                 marketing_activity: DataFrame, person_sub_products: DataFrame):
        self.person_streams = person_streams
        self.streams = with_channel_array(streams)
        self.marketing_activity = marketing_activity
        self.person_sub_products = person_sub_products

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "MarketingTables":
        return cls(*[read_table(spark, tables_dir, n) for n in MARKETING_TABLES])

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str] | None = None) -> "MarketingTables":
        names = names or {n: n for n in MARKETING_TABLES}
        return cls(*[spark.table(names[n]) for n in MARKETING_TABLES])

    def with_touches(self, touches: DataFrame) -> "MarketingTables":
        return MarketingTables(touches, self.streams, self.marketing_activity, self.person_sub_products)


# ---------------------------------------------------------------- candidate touches

def paper_candidates(t: MarketingTables, min_fiscal_year: int | None = None) -> DataFrame:
    cond = None
    if min_fiscal_year is not None:
        cond = F.col("first_marketing_activity_fiscal_year") >= F.lit(min_fiscal_year)
    return channel_candidates(t.person_streams, t.streams, t.marketing_activity,
                              PRODUCT, SUB_PRODUCT, "paper", extra_condition=cond)


def email_candidates(t: MarketingTables) -> DataFrame:
    return channel_candidates(t.person_streams, t.streams, t.marketing_activity,
                              PRODUCT, SUB_PRODUCT, "email", exclude_parent_events=True)


# ---------------------------------------------------------------- first touches

def first_paper_from_candidates(cands: DataFrame) -> DataFrame:
    first = earliest_per_group(cands, ["person_id"], "first_marketing_activity_dt",
                               ["first_marketing_activity_fiscal_year"])
    return first.select(
        "person_id",
        F.col("first_marketing_activity_fiscal_year").alias("first_papersent_fiscal_year"),
        F.col("first_marketing_activity_dt").alias("first_papersent_dt"),
        F.lit(PRODUCT).alias("product"), F.lit(SUB_PRODUCT).alias("sub_product"))


def first_paper(t: MarketingTables, min_fiscal_year: int | None = None) -> DataFrame:
    """One row per person: the earliest paper touch (null times last)."""
    return first_paper_from_candidates(paper_candidates(t, min_fiscal_year))


def first_email_core(cands: DataFrame) -> DataFrame:
    """Per person, the earliest qualifying email touch, before enrichment."""
    return earliest_per_group(cands, ["person_id"], "first_marketing_activity_dt",
                              ["first_marketing_activity_fiscal_year",
                               "first_engagement_activity_dt", "stream_key"])


def enrich_email(core: DataFrame, t: MarketingTables,
                 audience_match: tuple[str, ...] = ("person_id", "product", "sub_product")) -> DataFrame:
    """Attach campaign channels, audience and engagement fiscal year to first email rows.

    The audience side is the person_sub_products rows of the application-generation
    product, matched on ``audience_match``. With the default keys the product of a
    Cultivate touch never equals 'Apply', so the audience is null by construction; one audience is kept per person so the result stays one row per person.
    """
    channels = t.streams.groupBy("stream_key").agg(F.first("channel_list").alias("channel_list"))
    rows = (core.join(channels, "stream_key", "left")
            .withColumn("product", F.lit(PRODUCT)).withColumn("sub_product", F.lit(SUB_PRODUCT)))
    aud = (t.person_sub_products
           .where((F.col("product") == AUDIENCE_PRODUCT) & (F.col("sub_product") == AUDIENCE_SUB_PRODUCT))
           .where(F.col("person_id").isNotNull())
           .groupBy(*audience_match).agg(F.min("audience").alias("audience")))
    rows = rows.join(aud, list(audience_match), "left")
    return rows.select(
        "person_id",
        F.col("first_marketing_activity_fiscal_year").alias("first_contact_fiscal_year"),
        "audience",
        "first_engagement_activity_dt",
        "first_marketing_activity_dt",
        F.col("sub_product").alias("marketing_sub_product"),
        F.col("product").alias("marketing_product"),
        "channel_list",
        fiscal_year("first_engagement_activity_dt").alias("engaged_fiscal_year"))


def first_email(t: MarketingTables) -> DataFrame:
    """One row per person: the earliest non-parent email touch, enriched."""
    return enrich_email(first_email_core(email_candidates(t)), t)


# ---------------------------------------------------------------- pairing and report

def person_detail_from(email: DataFrame, paper: DataFrame) -> DataFrame:
    """First email joined to first paper of the same person, with day lags.

    Both inputs are hash-partitioned on person_id by their aggregates, so the join adds
    no exchange. Null persons never match.
    """
    p = paper.select(F.col("person_id").alias("p_person_id"), "first_papersent_fiscal_year",
                     "first_papersent_dt", F.col("product").alias("p_product"),
                     F.col("sub_product").alias("p_sub_product"))
    joined = email.join(
        p, (F.col("person_id") == F.col("p_person_id")) & (F.col("marketing_product") == F.col("p_product"))
        & (F.col("marketing_sub_product") == F.col("p_sub_product")), "left")
    return joined.select(
        "person_id", "first_contact_fiscal_year", "first_papersent_fiscal_year",
        "engaged_fiscal_year", "audience", "marketing_sub_product", "marketing_product",
        "first_marketing_activity_dt", "first_papersent_dt", "first_engagement_activity_dt",
        day_lag("first_marketing_activity_dt", "first_papersent_dt").alias("date_diff_marketing_paper"),
        day_lag("first_papersent_dt", "first_engagement_activity_dt").alias("date_diff_paper_engaged"))


def report_from_detail(detail: DataFrame) -> DataFrame:
    """Count contacts and engagements per combination of the eight report keys."""
    return (detail.groupBy(*REPORT_KEYS)
            .agg(F.count("person_id").alias("marketing_contacts"),
                 F.count("first_engagement_activity_dt").alias("engaged_contacts"))
            .select(*REPORT_COLUMNS))


def attribution_report(t: MarketingTables) -> DataFrame:
    return report_from_detail(person_detail_from(first_email(t), first_paper(t)))


# ---------------------------------------------------------------- jobs over a folder

def first_paper_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's first paper touch in the Cultivate / Inquiry Generation campaigns."""
    return first_paper(MarketingTables.from_dir(spark, tables_dir))


def first_paper_touch_since(spark: SparkSession, tables_dir: str, min_fiscal_year: int = 2024) -> DataFrame:
    """First paper touch per person, counting only touches from ``min_fiscal_year`` on."""
    return first_paper(MarketingTables.from_dir(spark, tables_dir), min_fiscal_year)


def first_email_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's first non-parent email touch, with audience and engagement year."""
    return first_email(MarketingTables.from_dir(spark, tables_dir))


def channel_attribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel attribution report, reading the four inputs as catalog tables."""
    names = register_tables(spark, tables_dir, MARKETING_TABLES, prefix="tidemark_")
    return attribution_report(MarketingTables.from_catalog(spark, names))


def attribution_person_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emailed person: first email and paper times and the report's day lags."""
    t = MarketingTables.from_dir(spark, tables_dir)
    return person_detail_from(first_email(t), first_paper(t)).select(
        "person_id", "first_marketing_activity_dt", "first_papersent_dt",
        "first_engagement_activity_dt", "date_diff_marketing_paper", "date_diff_paper_engaged")


def audience_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First email contacts with every application-generation audience of the person."""
    t = MarketingTables.from_dir(spark, tables_dir)
    email = first_email_core(email_candidates(t)).select("person_id", "first_marketing_activity_dt")
    aud = (t.person_sub_products
           .where((F.col("product") == AUDIENCE_PRODUCT) & (F.col("sub_product") == AUDIENCE_SUB_PRODUCT))
           .select("person_id", "audience"))
    return email.join(aud, "person_id", "left").select("person_id", "audience", "first_marketing_activity_dt")


def paper_reach_by_fiscal_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By fiscal year of first email: emailed persons, with paper, paper first, same day."""
    t = MarketingTables.from_dir(spark, tables_dir)
    d = person_detail_from(first_email(t), first_paper(t)).where(F.col("person_id").isNotNull())
    lag = F.col("date_diff_marketing_paper")
    return (d.groupBy(fiscal_year("first_marketing_activity_dt").alias("fiscal_year"))
            .agg(F.count(F.lit(1)).alias("emailed_persons"),
                 F.count("first_papersent_dt").alias("with_paper"),
                 F.count(F.when(lag < 0, 1)).alias("paper_before_email"),
                 F.count(F.when(lag == 0, 1)).alias("same_day")))


def paper_only_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with a first paper touch and no qualifying email, by paper fiscal year."""
    t = MarketingTables.from_dir(spark, tables_dir)
    paper = first_paper(t).where(F.col("person_id").isNotNull())
    # Distinct before the join, so a person with very many touches is one row there.
    emailed = email_candidates(t).select("person_id").where(F.col("person_id").isNotNull()).distinct()
    return (paper.join(emailed, "person_id", "left_anti")
            .groupBy(fiscal_year("first_papersent_dt").alias("fiscal_year"))
            .agg(F.count(F.lit(1)).alias("paper_only_persons")))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the paper-to-engagement lag per first-email year.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the cost per
    group is bounded; with ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    t = MarketingTables.from_dir(spark, tables_dir)
    d = (person_detail_from(first_email(t), first_paper(t))
         .where(F.col("person_id").isNotNull() & F.col("date_diff_paper_engaged").isNotNull()))
    lag = F.col("date_diff_paper_engaged")
    return (d.groupBy(fiscal_year("first_marketing_activity_dt").alias("fiscal_year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(lag, 0.5, accuracy).cast("int").alias("p50"),
                 F.percentile_approx(lag, 0.9, accuracy).cast("int").alias("p90")))


def attribution_report_person_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel attribution report with the application-generation audience matched on
    the person alone, so the audience column carries delivered audiences.

    Audiences are compared trimmed and lower-cased (' freshman' and 'FRESHMAN' are one
    audience); a person with several keeps the alphabetically first, so each emailed
    person still counts once.
    """
    t = MarketingTables.from_dir(spark, tables_dir)
    aud = t.person_sub_products.withColumn("audience", F.lower(F.trim("audience")))
    t = MarketingTables(t.person_streams, t.streams, t.marketing_activity, aud)
    email = enrich_email(first_email_core(email_candidates(t)), t, audience_match=("person_id",))
    return report_from_detail(person_detail_from(email, first_paper(t)))
