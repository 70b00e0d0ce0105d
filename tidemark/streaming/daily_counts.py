"""Touches and distinct persons per campaign and touch date, kept current from a stream.

State: one row per (touch_date, stream_key, person_id) with its row count. Each
micro-batch is pre-aggregated to that grain and added to the previous state. Because the
state keeps persons per group, late rows update old dates exactly.

State and counts are split into buckets by a hash of the touch date. A date never spans
buckets, so the counts of a bucket depend on that bucket's state alone: a batch reads,
merges and rewrites only the buckets of the dates it holds (usually a few recent days),
and the commit record maps every bucket to the version holding its current data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stage
from tidemark.streaming.versioned import commit, latest_commit

# Fixed by a store's first commit. A batch rewrites the buckets of its dates, so more
# buckets means less rewritten per batch; size one bucket of state to a comfortable write.
BUCKETS = 64

COUNT_COLUMNS = ["touch_date", "stream_key", "touch_rows", "persons"]


def touch_grain(touches: DataFrame) -> DataFrame:
    return (touches.where(F.col("first_marketing_activity_dt").isNotNull())
            .groupBy(F.to_date("first_marketing_activity_dt").alias("touch_date"), "stream_key", "person_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def merge_counts(state: DataFrame | None, grain: DataFrame) -> DataFrame:
    rows = grain if state is None else state.unionByName(grain)
    return rows.groupBy("touch_date", "stream_key", "person_id").agg(F.sum("rows").alias("rows"))


def counts_from_state(state: DataFrame) -> DataFrame:
    return (state.groupBy("touch_date", "stream_key")
            .agg(F.sum("rows").cast("long").alias("touch_rows"), F.count("person_id").alias("persons")))


def date_bucket(buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col("touch_date")), F.lit(buckets)).cast("int")


def _paths(store: str, kind: str, manifest: dict[int, int], only=None) -> list[str]:
    return [f"{store}/{kind}_v={v:012d}/bucket={b}" for b, v in sorted(manifest.items())
            if only is None or b in only]


def _write(df: DataFrame, store: str, kind: str, version: int, buckets: int) -> None:
    # No repartition by bucket: every task writes its rows of each bucket, so the write
    # keeps the parallelism of the merge instead of one task per bucket.
    df.withColumn("bucket", date_bucket(buckets)).write.mode("overwrite").partitionBy("bucket").parquet(
        f"{store}/{kind}_v={version:012d}")


def apply_batch(spark: SparkSession, store: str, version: int, touches: DataFrame) -> None:
    """Add ``touches`` to the state committed before ``version`` and commit ``version``.

    Writing the same version again (a replayed micro-batch) overwrites its outputs, so a
    replay never double counts.
    """
    prev = latest_commit(spark, store, before=version) or {}
    buckets = int(prev.get("bucket_count", BUCKETS))
    manifest = {int(b): int(v) for b, v in (prev.get("buckets") or {}).items()}
    grain = stage(touch_grain(touches).withColumn("b", date_bucket(buckets)), "daily_counts_batch",
                  f"{store}/_batch_v={version:012d}")
    touched = {r[0] for r in grain.select("b").distinct().collect()}
    if touched:
        old_paths = _paths(store, "state", manifest, touched)
        old = spark.read.parquet(*old_paths).drop("bucket") if old_paths else None
        _write(merge_counts(old, grain.drop("b")), store, "state", version, buckets)
        state = spark.read.parquet(f"{store}/state_v={version:012d}").drop("bucket")
        _write(counts_from_state(state), store, "counts", version, buckets)
        manifest.update({b: version for b in touched})
    commit(spark, store, version, {"batch_id": version, "bucket_count": buckets,
                                   "buckets": {str(b): v for b, v in manifest.items()}})


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """Counts of the last committed version: the union of the current count buckets."""
    last = latest_commit(spark, store)
    if last is None:
        raise ValueError(f"no committed counts under {store}")
    paths = _paths(store, "counts", {int(b): int(v) for b, v in (last.get("buckets") or {}).items()})
    if not paths:
        return spark.createDataFrame([], "touch_date date, stream_key bigint, touch_rows bigint, persons bigint")
    return spark.read.parquet(*paths).select(*COUNT_COLUMNS)


def start_daily_counts_stream(touch_stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    spark = touch_stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, store, batch_id, batch)

    return (touch_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
