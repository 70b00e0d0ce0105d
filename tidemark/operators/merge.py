"""Full outer merge of several sources on one key, with per-key multiplicity kept.

For each key value the merge yields one row per combination of one row from each source
holding it (a source without the key contributes nulls), exactly like chained full outer
joins in which null keys can optionally match each other.

Scale design. Chained full outer joins put every row of a key into one task, and a full
outer join cannot use adaptive skew splitting. Here the per-key row counts of every
source are computed first (a partial aggregate). Keys whose input and merged rows stay
under a fixed bound (almost all of them) are expanded inside their group after one
shuffle. Hot keys take a chain of joins in which each step is split by what the counts say:

* keys held only by the left side, or only by the right side, pass through without any
  join (they are most keys);
* keys held by both are joined on (key, salt): the left rows of a key are spread over
  ``ceil(left_rows / rows_per_task)`` salt buckets by a hash of a stable row id and the
  right rows are copied to each bucket, so every pair is produced exactly once and a hot
  key is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 200_000
# Keys whose input rows and merged rows both stay within this bound are expanded inside one
# group (a bounded collection); larger keys take the salted join chain.
GROUP_LIMIT = 4096


def _key_parts(key: Column, null_keys: str, label: str, uid: Column) -> tuple[Column, Column]:
    is_null = key.isNull()
    if null_keys == "match":
        value = F.coalesce(key, F.lit(""))
    elif null_keys == "separate":
        # Each null-key row becomes a key of its own, so it never meets another row.
        value = F.when(is_null, F.concat(F.lit(f"{label}#"), uid.cast("string"))).otherwise(key)
    else:
        raise ValueError("null_keys must be 'match' or 'separate'")
    return is_null, value


def keyed_rows(sources: Sequence[tuple[str, DataFrame]], key: str, fields: Sequence[str],
               null_keys: str = "match", row_id: str | None = None) -> DataFrame:
    """All source rows with their key parts, a row id and every source's count for the key.

    Columns: ``__src`` (source position), ``__kn``/``__kv`` (null flag and key text),
    ``__uid``, ``__p`` (struct of ``fields``) and ``__n0`` .. ``__n{k-1}``. The counts come
    from one partially aggregated pass, so a hot key costs one row per map task there.
    ``row_id`` names a stored per-row id; without one an id is generated, which is stable
    on task retry only when each input is a narrow transformation of a file scan.
    """
    n = len(sources)
    tagged = None
    for i, (lab, df) in enumerate(sources):
        uid = F.xxhash64(F.lit(i), F.col(row_id) if row_id else F.monotonically_increasing_id())
        d = df.select(F.lit(i).alias("__src"), F.col(key).alias("__key"), uid.alias("__uid"),
                      F.struct(*[F.col(f) for f in fields]).alias("__p"))
        kn, kv = _key_parts(F.col("__key"), null_keys, lab, F.col("__uid"))
        d = d.select("__src", kn.alias("__kn"), kv.alias("__kv"), "__uid", "__p")
        tagged = d if tagged is None else tagged.unionByName(d)
    counts = tagged.groupBy("__kn", "__kv").agg(
        *[F.count(F.when(F.col("__src") == i, 1)).alias(f"__n{i}") for i in range(n)])
    return tagged.join(counts, ["__kn", "__kv"], "inner")


def _product_rows(keyed: DataFrame, n: int, ptype) -> DataFrame:
    """Merged rows of bounded keys: one shuffle, then the per-key product of source lists."""
    lists = keyed.groupBy("__kn", "__kv").agg(
        *[F.collect_list(F.when(F.col("__src") == i, F.col("__p"))).alias(f"__l{i}") for i in range(n)])
    padded = [F.when(F.size(f"__l{i}") == 0, F.array(F.lit(None).cast(ptype))).otherwise(F.col(f"__l{i}"))
              for i in range(n)]

    def nest(i, chosen):
        if i == n - 1:
            return F.transform(padded[i], lambda x: F.struct(*chosen, x.alias(f"__p{i}")))
        return F.flatten(F.transform(padded[i], lambda x: nest(i + 1, chosen + [x.alias(f"__p{i}")])))

    return lists.select("__kn", "__kv", F.explode(nest(0, [])).alias("__r")).select("__kn", "__kv", "__r.*")


def expand_merge(keyed: DataFrame, labels: Sequence[str], key: str, fields: Sequence[str],
                 rows_per_task: int = ROWS_PER_TASK, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Produce the merged rows from :func:`keyed_rows` output (ideally staged first).

    Keys with at most ``group_limit`` input rows and merged rows are expanded per group in
    one shuffle. Keys above it (hot keys) go through the salted join chain; the chain is
    only planned when the input holds such a key, which is checked with one cheap query.
    """
    n = len(labels)
    ptype = keyed.schema["__p"].dataType
    merged_per_key = F.lit(1).cast("long")
    total_per_key = F.lit(0).cast("long")
    for i in range(n):
        merged_per_key = merged_per_key * F.greatest(F.col(f"__n{i}"), F.lit(1))
        total_per_key = total_per_key + F.col(f"__n{i}")
    hot = (merged_per_key > group_limit) | (total_per_key > group_limit)
    out = _product_rows(keyed.where(~hot), n, ptype)
    if keyed.where(hot).limit(1).count() > 0:
        out = out.unionByName(_salted_chain(keyed.where(hot), n, ptype, rows_per_task))
    key_col = F.when(~F.col("__kn"), F.col("__kv")).alias(key)
    flat = [F.col(f"__p{i}.{f}").alias(f"{labels[i].lower()}_{f}") for i in range(n) for f in fields]
    return out.select(key_col, *flat)


def _salted_chain(keyed: DataFrame, n: int, ptype, rows_per_task: int) -> DataFrame:
    """Merged rows of hot keys as a chain of salted joins (see the module notes)."""
    count_cols = [f"__n{i}" for i in range(n)]
    payload = [f"__p{i}" for i in range(n)]

    def present(cols):
        return F.greatest(*[F.col(c) > 0 for c in cols]) if len(cols) > 1 else (F.col(cols[0]) > 0)

    def product(cols):
        out = F.lit(1).cast("long")
        for c in cols:
            out = out * F.greatest(F.col(c), F.lit(1))
        return out

    def side(i):
        return keyed.where(F.col("__src") == i).select("__kn", "__kv", "__uid", *count_cols,
                                                       F.col("__p").alias(payload[i]))

    left = side(0)
    for i in range(1, n):
        right = side(i)
        before = count_cols[:i]
        l_has, r_has = present(before), F.col(count_cols[i]) > 0
        salts = F.when(l_has & r_has,
                       F.greatest(F.lit(1), F.ceil(product(before) / F.lit(rows_per_task)))).otherwise(1)
        l_both = left.where(r_has).withColumn("__salt", F.pmod(F.col("__uid"), salts.cast("long")))
        r_both = (right.where(l_has)
                  .withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), salts.cast("long") - 1)))
                  .select("__kn", "__kv", "__salt", F.col("__uid").alias("__ruid"), payload[i]))
        matched = (l_both.join(r_both, ["__kn", "__kv", "__salt"], "inner")
                   .withColumn("__uid", F.xxhash64("__uid", "__ruid")))
        l_only = left.where(~r_has).withColumn(payload[i], F.lit(None).cast(ptype))
        r_only = right.where(~l_has)
        for j in range(i):
            r_only = r_only.withColumn(payload[j], F.lit(None).cast(ptype))
        cols = ["__kn", "__kv", "__uid", *count_cols, *payload[: i + 1]]
        left = matched.select(*cols).unionByName(l_only.select(*cols)).unionByName(r_only.select(*cols))
    return left.select("__kn", "__kv", *payload)


def outer_merge(sources: Sequence[tuple[str, DataFrame]], key: str, fields: Sequence[str],
                null_keys: str = "match", rows_per_task: int = ROWS_PER_TASK,
                row_id: str | None = None, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Merge ``sources`` (label, DataFrame) in order on ``key``, lazily.

    Returns ``key`` then, per source, its ``fields`` prefixed with the lower-case label and
    an underscore. For large inputs, stage :func:`keyed_rows` and call
    :func:`expand_merge` on the staged table instead, which keeps the plan small.
    """
    keyed = keyed_rows(sources, key, fields, null_keys, row_id)
    return expand_merge(keyed, [lab for lab, _ in sources], key, fields, rows_per_task, group_limit)


def key_multiplicity(sources: Sequence[tuple[str, DataFrame]], key: str) -> DataFrame:
    """Rows per key value (null included as one value) for each source, and merged rows."""
    union = None
    for lab, df in sources:
        part = df.select(F.col(key).alias(key), F.lit(lab).alias("__src"))
        union = part if union is None else union.unionByName(part)
    counts = union.groupBy(key).agg(
        *[F.count(F.when(F.col("__src") == lab, 1)).alias(f"{lab.lower()}_rows") for lab, _ in sources])
    merged = F.lit(1).cast("long")
    for lab, _ in sources:
        merged = merged * F.greatest(F.col(f"{lab.lower()}_rows"), F.lit(1))
    return counts.withColumn("merged_rows", merged)
