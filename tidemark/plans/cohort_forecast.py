"""How many persons first emailed in a month will engage within a year? Recent months have had less time to show it.

Older cohorts tell by how much the engaged persons grow from one month of age to the next. A younger cohort's count so far
is carried on with that growth (the chain-ladder method). Persons are reduced to one row a month before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.attribution import MarketingTables, email_candidates
from tidemark.session import stage

MONTHS = 12
LAST_MONTH = "2025-06"


def _month(time: Column) -> Column:
    """Months since year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def monthly_cohorts(t: MarketingTables, months: int = MONTHS) -> DataFrame:
    """(cohort, persons, engaged): persons by month of first email; ``engaged[k]`` of them had engaged at age k months."""
    time, reply = F.col("first_marketing_activity_dt"), F.col("first_engagement_activity_dt")
    first = F.min(F.struct(time.alias("time"), reply.isNull().alias("none"), reply.alias("reply")))
    age = F.greatest(_month(F.col("first.reply")) - F.col("cohort"), F.lit(0))
    return (email_candidates(t).where(F.col("person_id").isNotNull() & time.isNotNull())
            .groupBy("person_id").agg(first.alias("first")).withColumn("cohort", _month(F.col("first.time")))
            .select("cohort", F.when(F.col("first.reply").isNotNull(), age).alias("age")).groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("persons"), F.array(*[F.count_if(F.col("age") <= k) for k in range(months + 1)]).alias("engaged")))


def forecast(cohorts: DataFrame, last_month: str = LAST_MONTH, months: int = MONTHS) -> DataFrame:
    """The expected number of engaged persons of each cohort at age ``months``, from what was known in ``last_month``."""
    last = int(last_month[:4]) * 12 + int(last_month[5:]) - 1
    cohorts = cohorts.where(F.col("cohort") <= last)
    known = F.least(last - F.col("cohort"), F.lit(months))
    sums = cohorts.agg(*[F.sum(F.when(known >= k, F.col("engaged")[j])).alias(f"{k}_{j}")
                         for k in range(1, months + 1) for j in (k - 1, k)]).first()
    growth = {k: sums[f"{k}_{k}"] / sums[f"{k}_{k - 1}"] if sums[f"{k}_{k - 1}"] else 1.0 for k in range(1, months + 1)}
    expected = F.col("engaged")[known].cast("double")
    for k, g in growth.items():
        expected *= F.when(known < k, F.lit(g)).otherwise(1.0)
    month = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return cohorts.select(month.alias("cohort_month"), "persons", F.col("engaged")[known].alias("engaged_so_far"),
                          expected.alias("expected_engaged"), F.col("engaged")[months].alias("actual_engaged"))


def engagement_cohort_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast(stage(monthly_cohorts(MarketingTables.from_dir(spark, tables_dir)), "cohort_forecast"))
