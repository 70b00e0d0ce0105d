"""Engagement propensity: the chance that an emailed person engages within a year.

Population: persons with a first qualifying email touch (as in the attribution report).
Features describe the person's touch history up to and including that first email only,
so nothing after the moment of scoring leaks in:

* touches and distinct campaigns before the first email, and days since the first touch;
* whether a paper touch came before (or on) the first email day;
* calendar month and fiscal year of the first email;
* audience of the person (first delivered value, trimmed and lower-cased), one-hot.

Label: any touch row of the person records an engagement between the first email and
365 days after it. Persons whose year is not yet over (first email less than 365 days
before the latest touch time in the data) are scored but not trained on.

The model is a logistic regression from Spark ML, trained on a hash split of persons so
the held-out fifth gives an honest AUC. Everything runs as DataFrame joins and
aggregates; the fit is distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import fiscal_year
from tidemark.operators.first_touch import earliest_per_group
from tidemark.operators.lookup import with_facts
from tidemark.plans.attribution import MarketingTables, email_candidates, paper_candidates
from tidemark.session import stage

HORIZON_DAYS = 365
NUMERIC = ["prior_touches", "prior_streams", "tenure_days", "paper_first", "email_month", "email_fy"]


def propensity_features(t: MarketingTables) -> DataFrame:
    """One row per emailed person: features at the first email, label and whether it is known."""
    first = (earliest_per_group(email_candidates(t).where(F.col("person_id").isNotNull()),
                                ["person_id"], "first_marketing_activity_dt", [])
             .where(F.col("first_marketing_activity_dt").isNotNull())
             .select("person_id", F.col("first_marketing_activity_dt").alias("email_dt")))
    touches = t.person_streams.where(F.col("person_id").isNotNull()).select(
        "person_id", "stream_key", "first_marketing_activity_dt", "first_engagement_activity_dt")
    horizon = F.col("email_dt") + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    times = touches.groupBy("person_id").agg(F.count(F.lit(1)).alias("times"))
    hist = with_facts(touches, first.join(times, "person_id"), "person_id", "times",
                      ["stream_key", "first_marketing_activity_dt"]).where("email_dt is not null")
    prior = F.col("first_marketing_activity_dt") <= F.col("email_dt")
    engaged = ((F.col("first_engagement_activity_dt") >= F.col("email_dt"))
               & (F.col("first_engagement_activity_dt") <= horizon))
    per_person = hist.groupBy("person_id", "email_dt").agg(
        F.count(F.when(prior, 1)).alias("prior_touches"),
        F.countDistinct(F.when(prior, F.col("stream_key"))).alias("prior_streams"),
        F.min("first_marketing_activity_dt").alias("first_any_dt"),
        F.coalesce(F.max(engaged.cast("int")), F.lit(0)).alias("label"))
    paper = (paper_candidates(t).where(F.col("person_id").isNotNull())
             .groupBy("person_id").agg(F.min("first_marketing_activity_dt").alias("paper_dt")))
    audience = (t.person_sub_products.where(F.col("person_id").isNotNull())
                .groupBy("person_id").agg(F.min(F.lower(F.trim("audience"))).alias("audience")))
    latest = t.person_streams.agg(F.max("first_marketing_activity_dt").alias("latest_dt"))
    rows = (per_person.join(paper, "person_id", "left").join(audience, "person_id", "left")
            .crossJoin(F.broadcast(latest)))
    return rows.select(
        "person_id", "email_dt",
        F.col("prior_touches").cast("double").alias("prior_touches"),
        F.col("prior_streams").cast("double").alias("prior_streams"),
        F.greatest(F.datediff(F.to_date("email_dt"), F.to_date("first_any_dt")), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce((F.to_date("paper_dt") <= F.to_date("email_dt")).cast("double"), F.lit(0.0)).alias("paper_first"),
        F.month("email_dt").cast("double").alias("email_month"),
        fiscal_year("email_dt").cast("double").alias("email_fy"),
        F.coalesce("audience", F.lit("unknown")).alias("audience"),
        F.col("label").cast("double").alias("label"),
        (F.col("email_dt") + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS") <= F.col("latest_dt")).alias("label_known"),
        (F.pmod(F.xxhash64("person_id"), F.lit(5)) == 0).alias("held_out"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="audience", outputCol="audience_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["audience_ix"], outputCols=["audience_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + ["audience_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=True),
    ])


def engagement_propensity_scores(features: DataFrame) -> tuple[DataFrame, float]:
    """Fit on known labels outside the held-out fifth; return scores and held-out AUC."""
    known = features.where(F.col("label_known"))
    model = _pipeline().fit(known.where(~F.col("held_out")))
    scored = model.transform(features).withColumn("propensity", vector_to_array("probability")[1])
    test = scored.where(F.col("label_known") & F.col("held_out"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
    out = scored.select("person_id", F.col("email_dt").alias("first_email_dt"), "propensity",
                        F.when(F.col("label_known"), F.col("label").cast("int")).alias("engaged_within_year"),
                        "held_out")
    return out, auc


def engagement_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emailed person: propensity to engage within a year of the first email."""
    features = stage(propensity_features(MarketingTables.from_dir(spark, tables_dir)), "propensity_features")
    scores, _ = engagement_propensity_scores(features)
    return scores
