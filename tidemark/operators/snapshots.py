"""Compare two snapshots of a table by key, whatever the order of their rows.

A key may have several rows, and the same row may occur several times. Two snapshots agree on a key if they hold the
same set of rows for it. Rows are first reduced to the distinct ones, with a mark for the snapshots that hold them,
and only then by key. So a key with a large share of all rows is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED, REPEATED = "added", "removed", "changed", "repeated"
_OLD, _NEW = 1, 2
_BOTH = _OLD | _NEW


def key_differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Every key whose rows differ between the snapshots: ``key``, ``change`` and ``changed_columns``.

    ``change`` is ``added`` (only ``new`` has the key), ``removed`` (only ``old`` has it), ``changed`` (both have it,
    with different sets of rows) or ``repeated`` (the same set of rows, but some occur more or less often).
    ``changed_columns`` names, for a changed key, the other columns whose sets of values differ, in the order of the
    table. It can be empty: the same values may stand in other combinations. For the other kinds it is null.

    Null is a key and a value like any other. Both snapshots need the columns of ``new``; values are compared as they
    are, and within ``changed_columns`` as text.
    """
    others = [c for c in new.columns if c != key]
    sides = [df.select(F.col(key), *others, F.lit(n_old).alias("_old"), F.lit(n_new).alias("_new"))
             for df, n_old, n_new in ((old, 1, 0), (new, 0, 1))]
    # All uses of the rows need both counts, so Spark computes and shuffles them once.
    rows = (sides[0].unionByName(sides[1]).groupBy(key, *others)
            .agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
            .select(key, *others, (F.col("_old") != F.col("_new")).alias("_repeats"),
                    F.when(F.col("_old") == 0, _NEW).when(F.col("_new") == 0, _OLD).otherwise(_BOTH).alias("_in")))

    in_any, in_each = F.bit_or("_in"), F.bit_and("_in")
    kind = (F.when(in_any == _NEW, ADDED).when(in_any == _OLD, REMOVED).when(in_each != _BOTH, CHANGED)
            .when(F.max("_repeats"), REPEATED))
    keys = rows.groupBy(key).agg(kind.alias("change")).where(F.col("change").isNotNull())

    changed = keys.where(F.col("change") == CHANGED).select(F.col(key).alias("_key"))
    values = F.posexplode(F.array(*[F.col(c).cast("string") for c in others])).alias("_column", "_value")
    differs = F.when(F.bit_or("_in") != _BOTH, F.col("_column"))
    columns = (rows.join(changed, F.col(key).eqNullSafe(F.col("_key"))).select("_key", "_in", values)
               .groupBy("_key", "_column", "_value").agg(differs.alias("_differs"))
               .groupBy("_key").agg(F.array_sort(F.collect_set("_differs")).alias("_differs")))
    names = F.transform("_differs", lambda i: F.get(F.array(*map(F.lit, others)), i))
    return (keys.join(columns, F.col(key).eqNullSafe(F.col("_key")), "left")
            .select(key, "change", names.alias("changed_columns")))


def compare_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The keys that were added, removed or changed, as in :func:`key_differences`; repeated rows don't matter."""
    return key_differences(old, new, key).where(F.col("change") != REPEATED)
