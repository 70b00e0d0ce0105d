"""Who should get the next paper mailing? Emailed persons without paper, by how much paper would raise their chance to engage.

Two models learn the chance to engage within a year of the first email from what was known at that email: one from
persons who got paper by ``GRACE_DAYS`` after it, one from persons who did not. Persons who engaged by then are in
neither, since paper could no longer change that. A person's uplift is the difference between the two chances.
It is an effect of paper as far as those facts explain who got paper; only a random mailing can prove it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.attribution import MarketingTables, first_paper
from tidemark.plans.engagement_curve import observed_persons
from tidemark.plans.propensity import HORIZON_DAYS, propensity_features
from tidemark.session import stage

KNOWN = ["prior_touches", "prior_streams", "tenure_days", "email_month", "email_fy"]


@dataclass
class UpliftModel:
    """The chance to engage with and without paper; None where no person shows it."""

    features: PipelineModel | None
    with_paper: LogisticRegressionModel | None
    without_paper: LogisticRegressionModel | None

    def score(self, persons: DataFrame) -> DataFrame:
        """(person_id, chance_with_paper, chance_without_paper, uplift); unknown chances are null."""
        rows = self.features.transform(persons) if self.features else persons
        for name, model in (("chance_with_paper", self.with_paper), ("chance_without_paper", self.without_paper)):
            if model is None:
                rows = rows.withColumn(name, F.lit(None).cast("double"))
            else:
                rows = model.transform(rows).withColumn(name, vector_to_array("probability")[1]).drop(
                    "probability", "rawPrediction", "prediction")
        return rows.select("person_id", "chance_with_paper", "chance_without_paper",
                           (F.col("chance_with_paper") - F.col("chance_without_paper")).alias("uplift"))


def fit_uplift(persons: DataFrame) -> UpliftModel:
    """Learn from persons with the columns of ``KNOWN``, ``audience``, ``paper`` and ``engaged`` (0.0 or 1.0).

    Persons with a null in ``paper`` or ``engaged`` are not learnt from.
    """
    persons = persons.where("paper is not null and engaged is not null")
    groups = {r.paper for r in persons.select("paper").distinct().collect()}
    if not groups:
        return UpliftModel(None, None, None)
    features = Pipeline(stages=[
        StringIndexer(inputCol="audience", outputCol="audience_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["audience_ix"], outputCols=["audience_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*KNOWN, "audience_vec"], outputCol="features")]).fit(persons)
    ready = features.transform(persons)
    model = LogisticRegression(labelCol="engaged", maxIter=50, regParam=0.001)
    with_paper, without = (model.fit(ready.where(F.col("paper") == p)) if p in groups else None for p in (True, False))
    return UpliftModel(features, with_paper, without)


def uplift_persons(t: MarketingTables) -> DataFrame:
    """Every emailed person: what was known at the first email, ``paper``, ``engaged``, and ``mailed`` if paper ever came."""
    within = F.col("engaged") & (F.col("last_day") <= HORIZON_DAYS)
    outcome = observed_persons(t).select(
        "person_id", "paper", F.when(within | (F.col("last_day") >= HORIZON_DAYS), within.cast("double")).alias("engaged"))
    mailed = first_paper(t).select("person_id", F.lit(True).alias("mailed"))
    return (propensity_features(t).select("person_id", *KNOWN, "audience")
            .join(outcome, "person_id", "left").join(mailed, "person_id", "left")
            .withColumn("mailed", F.coalesce("mailed", F.lit(False))))


def paper_mailing_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emailed persons without paper, those who gain most from a mailing first."""
    persons = stage(uplift_persons(MarketingTables.from_dir(spark, tables_dir)), "mailing_uplift")
    return fit_uplift(persons).score(persons.where("not mailed")).orderBy(F.desc_nulls_last("uplift"), "person_id")
