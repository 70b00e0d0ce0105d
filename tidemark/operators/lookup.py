"""Look up facts about the key of each row, where a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS = 1000


def with_facts(rows: DataFrame, facts: DataFrame, key: str, times: str, spread: list[str]) -> DataFrame:
    """Add the columns of ``facts``, which has one row per key, to ``rows``. They are null for unknown and null keys.

    ``times`` is the column of ``facts`` with the number of rows of the key. The facts on the most frequent keys are
    broadcast. They are at most ``BROADCAST_KEYS``, and no other key can have more than a thousandth of the rows, so
    none makes a large task in the join that looks up the others. There, rows that already have their facts, and those
    without a key, are dealt by their values in ``spread``.
    """
    found = F.struct(*[c for c in facts.columns if c != key])
    frequent = facts.orderBy(F.desc(times), key).limit(BROADCAST_KEYS).select(key, found.alias("_frequent"))
    others = facts.select(key, found.alias("_other"), F.lit(0).alias("_place"))
    by_key = F.col("_frequent").isNull() & F.col(key).isNotNull()
    place = F.when(by_key, 0).otherwise(1 + F.pmod(F.hash(*spread), F.lit(1 << 20)))
    return (rows.join(F.broadcast(frequent), key, "left").withColumn("_place", place)
            .join(others, [key, "_place"], "left").withColumn("_found", F.coalesce("_frequent", "_other"))
            .select(*rows.columns, "_found.*"))
