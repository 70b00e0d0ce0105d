"""How often is each directory source right? Estimated from where the sources agree, without known true values.

A value is likelier to be right the more accurate the sources that claim it, and a source is more accurate the likelier its
values are; both are brought into line by repetition. Only who agrees with whom matters, not the values. So Spark reduces
all codes to counts of such patterns, of which four sources have at most 52, and the repetition runs on those.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.operators.harmonize import ADDRESS_FIELDS, KEY
from tidemark.plans.directory import harmonize_sources_null_tokens
from tidemark.plans.master_list import padded_code
from tidemark.session import stage

FIRST_GUESS = 0.8
WRONG_VALUES = 10    # how many wrong values a source could claim as easily
TOLERANCE = 1e-6


def agreement_patterns(records: DataFrame, fields: list[str]) -> DataFrame:
    """(field, pattern, codes): for how many codes the sources agree in the same way.

    A source claims a value if all its records of a code that have one have the same. ``pattern`` lists the claiming
    sources in order, each with the first source that claims the same value. Codes with a single claim don't count.
    """
    claim = F.array(*[F.struct(F.lit(f).alias("field"), F.when(F.min(f) == F.max(f), F.min(f)).alias("value")) for f in fields])
    claims = (records.where(F.col(KEY).isNotNull()).groupBy(KEY, "source").agg(claim.alias("claims"))
              .select(KEY, "source", F.inline("claims")).where("value is not null")
              .groupBy(KEY, "field").agg(F.sort_array(F.collect_list(F.struct("source", "value"))).alias("claims")))
    pattern = F.transform("claims", lambda c: F.struct(
        c["source"].alias("source"), F.filter("claims", lambda d: d["value"] == c["value"])[0]["source"].alias("like")))
    return claims.where(F.size("claims") > 1).groupBy("field", pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("codes"))


def estimate_accuracy(patterns: list[tuple[list[tuple[str, str]], int]]) -> dict[str, tuple[int, float]]:
    """Claims and accuracy of each source, from the patterns of one field and how many codes show each."""
    claims: dict[str, int] = {}
    for pattern, codes in patterns:
        for source, _ in pattern:
            claims[source] = claims.get(source, 0) + codes
    accuracy, moved = dict.fromkeys(claims, FIRST_GUESS), 1.0
    while moved > TOLERANCE:
        right = dict.fromkeys(claims, 0.0)
        for pattern, codes in patterns:
            weight = {value: prod(WRONG_VALUES * accuracy[s] / (1 - accuracy[s]) for s, v in pattern if v == value)
                      for _, value in pattern}
            for source, value in pattern:
                right[source] += codes * weight[value] / sum(weight.values())
        new = {s: (1 + right[s]) / (2 + n) for s, n in claims.items()}
        moved = max(abs(new[s] - accuracy[s]) for s in claims)
        accuracy = new
    return {s: (claims[s], accuracy[s]) for s in claims}


def source_accuracy(records: DataFrame) -> DataFrame:
    """One row per field and source: its claims, and the estimated share of them that is right. Repeated records change nothing."""
    name = F.nullif(text.expanded_key("school_name"), F.lit(""))
    fields = ["school_name", *ADDRESS_FIELDS]
    by_field: dict[str, list] = {}
    records = stage(records.select(KEY, "source", *fields).withColumn("school_name", name), "source_accuracy")
    for r in agreement_patterns(records, fields).orderBy("field", "pattern").collect():
        by_field.setdefault(r.field, []).append(([tuple(p) for p in r.pattern], r.codes))
    rows = [(f, s, *found) for f, patterns in by_field.items() for s, found in sorted(estimate_accuracy(patterns).items())]
    return records.sparkSession.createDataFrame(rows, "field string, source string, claims long, accuracy double")


def source_accuracy_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = harmonize_sources_null_tokens(spark, tables_dir)
    return source_accuracy(records.withColumn(KEY, padded_code(F.col(KEY))))
