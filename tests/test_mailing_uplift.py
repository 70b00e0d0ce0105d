"""The uplift model finds a planted effect of paper on persons it has not seen."""

import random

from pyspark.sql import functions as F

from tidemark.plans.attribution import MarketingTables
from tidemark.plans.mailing_uplift import fit_uplift, paper_mailing_uplift, uplift_persons

SCHEMA = ("person_id long, prior_touches double, prior_streams double, tenure_days double, email_month double, "
          "email_fy double, audience string, paper boolean, engaged double")


def persons(seed, count):
    """Made up: paper adds 0.4 to the chance of seniors, who also get it more often, and nothing to that of juniors."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        senior = rng.random() < 0.5
        paper = rng.random() < (0.6 if senior else 0.3)
        chance = 0.2 + 0.3 * (not senior) + 0.4 * (senior and paper)
        rows.append((i, rng.random() * 5, 1.0, rng.random() * 90, float(rng.randint(1, 12)), 2024.0,
                     "senior" if senior else "junior", paper, float(rng.random() < chance)))
    return rows


def test_planted_effect_on_unseen_persons(spark):
    model = fit_uplift(spark.createDataFrame(persons(1, 6000), SCHEMA))
    unseen = spark.createDataFrame(persons(2, 500) + [(900, 1.0, 1.0, 1.0, 1.0, 2024.0, "new", None, None)], SCHEMA)
    mean = {r[0]: r[1] for r in model.score(unseen).join(unseen, "person_id").groupBy("audience").agg(F.avg("uplift")).collect()}
    assert abs(mean["senior"] - 0.4) < 0.08 and abs(mean["junior"]) < 0.08 and mean["new"] is not None


def test_without_treated_persons_the_uplift_is_unknown(spark):
    rows = spark.createDataFrame(persons(3, 50), SCHEMA).where("not paper")
    got = fit_uplift(rows).score(rows).agg(F.count("uplift"), F.count("chance_without_paper"), F.count("*")).first()
    assert got[0] == 0 and got[1] == got[2] == rows.count()
    assert fit_uplift(rows.where("false")).score(rows).where("uplift is not null").count() == 0


def test_all_persons_without_paper_are_ranked(spark, sf001):
    ranked = [tuple(r) for r in paper_mailing_uplift(spark, sf001).select("uplift", "person_id").collect()]
    expected = uplift_persons(MarketingTables.from_dir(spark, sf001)).where("not mailed").select("person_id").distinct()
    assert len(ranked) == expected.count() > 0
    assert ranked == sorted(ranked, key=lambda r: (-r[0], r[1]))
