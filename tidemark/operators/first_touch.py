"""Earliest row per group, computed as a skew-proof aggregate.

A window ``row_number() OVER (PARTITION BY person ORDER BY dt)`` sends every row of a
person to one task, and one seed person can hold a tenth of all touches. Here the same
choice is an aggregate of ``min_by`` columns that share one ordering key: Spark merges
partial results on the map side, so a hot group ships one row per map task. All ``min_by``
calls with the same ordering pick the same row, so the kept columns stay consistent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import epoch_micros

# Larger than any epoch microsecond value of a real timestamp: sorts null times last.
_NULL_TIME_RANK = 2**63 - 1


def time_rank(ts: Column | str) -> Column:
    """Sortable long for a zone-free timestamp, nulls after every real time."""
    return F.coalesce(epoch_micros(ts), F.lit(_NULL_TIME_RANK))


def earliest_per_group(df: DataFrame, group_cols: Sequence[str], time_col: str,
                       keep: Sequence[str], tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """One row per group: the values of ``keep`` from a row with the earliest ``time_col``.

    Null times sort last; among equal times any row may win unless ``tie_breakers``
    (longs or ints, ascending) settle it. ``time_col`` is returned as well.
    """
    rank = time_rank(time_col)
    if tie_breakers:
        # Fold extra ascending keys into one struct only when asked; structs disable the
        # fixed-width hash aggregate, so the default path keeps a single long.
        rank = F.struct(rank.alias("t"), *[c.alias(f"k{i}") for i, c in enumerate(tie_breakers)])
    ranked = df.withColumn("__rank", rank)
    cols = [time_col] + [c for c in keep if c != time_col and c not in group_cols]
    return ranked.groupBy(*group_cols).agg(
        *[F.min_by(F.col(c), F.col("__rank")).alias(c) for c in cols])
