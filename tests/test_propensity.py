"""The propensity model learns a planted signal and reports an honest held-out AUC."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.plans.attribution import MarketingTables
from tidemark.plans.propensity import engagement_propensity_scores, propensity_features


def test_learns_paper_first_signal(spark):
    rng = random.Random(5)
    streams = spark.createDataFrame(
        [(1, "Cultivate", "Inquiry Generation", ["email"]), (2, "Cultivate", "Inquiry Generation", ["paper"])],
        "stream_key bigint, product string, sub_product string, channel_list array<string>")
    acts = spark.createDataFrame([(10, "Open House")], "marketing_activity_key bigint, event_name string")
    aud = spark.createDataFrame([], "person_id bigint, audience string, product string, sub_product string")
    touches = []
    base = dt.datetime(2022, 1, 1)
    for p in range(1, 1201):
        email = base + dt.timedelta(days=rng.randint(0, 400))
        paper_first = p % 2 == 0
        if paper_first:
            touches.append((p, 2, 10, email - dt.timedelta(days=5), 2022, None))
        # Persons reached by paper first engage far more often (invented signal).
        engaged = rng.random() < (0.8 if paper_first else 0.15)
        touches.append((p, 1, 10, email, 2022, email + dt.timedelta(days=30) if engaged else None))
    touches.append((0, 1, 10, base + dt.timedelta(days=900), 2024, None))
    schema = ("person_id bigint, stream_key bigint, first_marketing_activity_key bigint, "
              "first_marketing_activity_dt timestamp_ntz, first_marketing_activity_fiscal_year int, "
              "first_engagement_activity_dt timestamp_ntz")
    t = MarketingTables(spark.createDataFrame(touches, schema), streams, acts, aud)
    features = propensity_features(t).cache()
    assert features.where(~F.col("label_known")).count() == 1
    scores, auc = engagement_propensity_scores(features)
    assert auc > 0.75
    bounds = scores.agg(F.min("propensity"), F.max("propensity")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
