"""Incremental channel attribution: a per-person first-touch state that absorbs new touches.

State: one row per (channel, person_id) holding the earliest qualifying touch seen so far,
split into buckets by a hash of the person; a batch rewrites only the buckets it touches.
Merging new touches is ``earliest_per_group`` over state plus new candidates, which is
idempotent and independent of arrival order, so touches that arrive months late, touches
loaded before their touch time and reloaded repeats all end in the same state as a batch
run over the whole table. Partial reports are recomputed for the touched buckets only, and
the report is their sum.

A touch may arrive before its campaign or activity does. Such touches wait in a table of the store and are tried
again once campaigns or activities have been added.

Two entry points share this core:

* :func:`refresh_attribution` - a batch job run repeatedly; each run reads the touches
  loaded since the previous run's ``loaded_at`` mark.
* :func:`start_attribution_stream` - Structured Streaming over arriving touch files, one
  state version per micro-batch through ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.first_touch import earliest_per_group
from tidemark.plans.attribution import (REPORT_KEYS, MarketingTables, email_candidates, enrich_email,
                                        first_paper_from_candidates, paper_candidates, person_detail_from)
from tidemark.session import stage
from tidemark.streaming.versioned import commit, latest_commit

STATE_COLUMNS = ["channel", "person_id", "first_marketing_activity_dt", "first_marketing_activity_fiscal_year",
                 "first_engagement_activity_dt", "stream_key"]


def touch_candidates(t: MarketingTables, channels=("email", "paper")) -> DataFrame:
    """Qualifying touches of the given channels, tagged with ``channel``."""
    parts = []
    if "email" in channels:
        parts.append(email_candidates(t).withColumn("channel", F.lit("email")))
    if "paper" in channels:
        parts.append(paper_candidates(t).withColumn("channel", F.lit("paper")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*STATE_COLUMNS)


TOUCH_COLUMNS = [*STATE_COLUMNS[1:], "first_marketing_activity_key"]
_MOST_WAITING_PARTS = 50


def waiting_touches(touches: DataFrame, t: MarketingTables) -> DataFrame:
    """Touches whose campaign or activity is in neither table yet."""
    campaigns = t.streams.select("stream_key").distinct().withColumn("_campaign", F.lit(True))
    activities = (t.marketing_activity.select(F.col("marketing_activity_key").alias("first_marketing_activity_key"))
                  .distinct().withColumn("_activity", F.lit(True)))
    return (touches.where(F.col("stream_key").isNotNull() & F.col("first_marketing_activity_key").isNotNull())
            .join(campaigns, "stream_key", "left").join(activities, "first_marketing_activity_key", "left")
            .where(F.col("_campaign").isNull() | F.col("_activity").isNull()).select(*TOUCH_COLUMNS))


def known_keys(t: MarketingTables) -> list[int]:
    """Numbers that change when campaigns or activities are added."""
    return [n for keys, key in ((t.streams, "stream_key"), (t.marketing_activity, "marketing_activity_key"))
            for n in keys.agg(F.count(key), F.bit_xor(F.xxhash64(key))).first()]


def merge_state(state: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Earliest touch per (channel, person) over the old state and new candidates."""
    rows = candidates.select(*STATE_COLUMNS)
    if state is not None:
        rows = state.select(*STATE_COLUMNS).unionByName(rows)
    return earliest_per_group(rows, ["channel", "person_id"], "first_marketing_activity_dt",
                              ["first_marketing_activity_fiscal_year", "first_engagement_activity_dt",
                               "stream_key"]).select(*STATE_COLUMNS)


def paper_rows(state: DataFrame) -> DataFrame:
    """The state's paper rows in the shape of the first-paper-touch table."""
    return first_paper_from_candidates(state.where(F.col("channel") == "paper"))


# State and partial reports are split into buckets by a hash of the person, so a batch
# rewrites only the buckets holding persons it touched. Email and paper rows of a person
# share a bucket, and persons never span buckets, so the report is the sum of per-bucket
# partial reports. The bucket count is fixed by a store's first commit; size it so one
# bucket of state is a comfortable task (state rows / buckets in the millions at most).
BUCKETS = 16


def person_bucket(col: str = "person_id", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _manifest(commit: dict | None, kind: str = "state") -> dict[int, int]:
    return {int(b): int(v) for b, v in ((commit or {}).get(f"{kind}_buckets") or {}).items()}


def _bucket_paths(store: str, kind: str, manifest: dict[int, int], only=None) -> list[str]:
    return [f"{store}/{kind}_v={v:012d}/bucket={b}" for b, v in sorted(manifest.items())
            if only is None or b in only]


def _write_buckets(df: DataFrame, store: str, kind: str, version: int) -> None:
    # No repartition by bucket: each task writes its rows of every bucket, so the write
    # keeps the parallelism of the merge rather than one task per bucket.
    (df.withColumn("bucket", F.col("b"))
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/{kind}_v={version:012d}"))


def partial_reports(state: DataFrame, t: MarketingTables, buckets: int = BUCKETS) -> DataFrame:
    """Report counts per bucket of persons (``b`` plus the report columns)."""
    email = enrich_email(state.where(F.col("channel") == "email").drop("channel", "b"), t)
    detail = person_detail_from(email, paper_rows(state.drop("b"))).withColumn("b", person_bucket(buckets=buckets))
    return (detail.groupBy("b", *REPORT_KEYS)
            .agg(F.count("person_id").alias("marketing_contacts"),
                 F.count("first_engagement_activity_dt").alias("engaged_contacts")))


def apply_touches(spark: SparkSession, store: str, version: int, touches: DataFrame, t: MarketingTables,
                  info: dict, with_report: bool = True, channels=("email", "paper")) -> dict:
    """Merge ``touches`` into the state committed before ``version`` and commit ``version``.

    Only the buckets holding persons of the new candidates are read, merged and rewritten;
    the commit record maps every bucket to the version holding its current data. Writing
    the same version again (after a stop) overwrites its outputs, so a replay never double
    counts.
    """
    prev = latest_commit(spark, store, before=version)
    buckets = int((prev or {}).get("bucket_count", BUCKETS))
    manifest, reports = _manifest(prev, "state"), _manifest(prev, "report")
    touches, waiting, known = touches.select(*TOUCH_COLUMNS), list((prev or {}).get("waiting", [])), known_keys(t)
    if waiting and (known != prev["known"] or len(waiting) >= _MOST_WAITING_PARTS):
        earlier = spark.read.parquet(*[f"{store}/waiting_v={v:012d}" for v in waiting])
        touches, waiting = touches.unionByName(earlier.select(*TOUCH_COLUMNS)), []
    waiting_touches(touches, t).write.mode("overwrite").parquet(f"{store}/waiting_v={version:012d}")
    waiting.append(version)
    cands = touch_candidates(t.with_touches(touches), channels).withColumn("b", person_bucket(buckets=buckets))
    cands = stage(cands, "touch_candidates", f"{store}/_candidates_v={version:012d}")
    touched = {r[0] for r in cands.select("b").distinct().collect()}
    if touched:
        old_paths = _bucket_paths(store, "state", manifest, touched)
        old = spark.read.parquet(*old_paths).select(*STATE_COLUMNS) if old_paths else None
        merged = merge_state(old, cands.select(*STATE_COLUMNS)).withColumn("b", person_bucket(buckets=buckets))
        _write_buckets(merged, store, "state", version)
        manifest.update({b: version for b in touched})
        if with_report:
            state = spark.read.parquet(f"{store}/state_v={version:012d}").drop("bucket")
            _write_buckets(partial_reports(state, t, buckets), store, "report", version)
            # Buckets holding only paper persons have no report rows (and never had any:
            # email persons stay in the state once seen).
            written = spark.read.parquet(f"{store}/report_v={version:012d}").select("bucket").distinct()
            reports.update({r[0]: version for r in written.collect()})
    commit(spark, store, version, {**info, "bucket_count": buckets, "waiting": waiting, "known": known,
                                   "state_buckets": {str(b): v for b, v in manifest.items()},
                                   "report_buckets": {str(b): v for b, v in reports.items()}})
    return info


def refresh_attribution(spark: SparkSession, tables_dir: str, store: str, upto=None) -> DataFrame:
    """One incremental run: touches loaded at or after the last mark (and before ``upto``).

    ``upto`` (a timestamp text, read in the session time zone) limits the run, for
    catching up in steps.

    Returns the stored report of this run. Re-reading the boundary instant is harmless,
    because merging a touch twice changes nothing.
    """
    t = MarketingTables.from_dir(spark, tables_dir)
    last = latest_commit(spark, store)
    touches = t.person_streams
    loaded = F.unix_micros("loaded_at")
    if last is not None and last.get("mark") is not None:
        touches = touches.where(loaded >= F.lit(int(last["mark"])))
    if upto is not None:
        touches = touches.where(F.col("loaded_at") < F.lit(upto).cast("timestamp"))
    # The mark is the largest load time processed, in microseconds since the epoch (UTC).
    mark = touches.agg(F.max(loaded)).first()[0]
    version = (last["version"] + 1) if last is not None else 0
    info = {"mark": mark if mark is not None else (last or {}).get("mark")}
    apply_touches(spark, store, version, touches, t, info)
    return current_report(spark, store)


def current_report(spark: SparkSession, store: str) -> DataFrame:
    """The report of the last committed version: the sum of the partial reports."""
    last = latest_commit(spark, store)
    if last is None:
        raise ValueError(f"no committed report under {store}")
    paths = _bucket_paths(store, "report", _manifest(last, "report"))
    if not paths:
        return spark.createDataFrame([], "b int, marketing_contacts bigint, engaged_contacts bigint").select(
            F.lit(0).cast("long").alias("marketing_contacts"), F.lit(0).cast("long").alias("engaged_contacts"),
            *[F.lit(None).alias(k) for k in REPORT_KEYS]).limit(0)
    parts = spark.read.parquet(*paths)
    return (parts.groupBy(*REPORT_KEYS)
            .agg(F.sum("marketing_contacts").cast("long").alias("marketing_contacts"),
                 F.sum("engaged_contacts").cast("long").alias("engaged_contacts"))
            .select("marketing_contacts", "engaged_contacts", *REPORT_KEYS))


def current_state(spark: SparkSession, store: str) -> DataFrame:
    """The per-person state of the last committed version."""
    paths = _bucket_paths(store, "state", _manifest(latest_commit(spark, store), "state"))
    if not paths:
        raise ValueError(f"no committed state under {store}")
    return spark.read.parquet(*paths).select(*STATE_COLUMNS)


def start_attribution_stream(touch_stream: DataFrame, t: MarketingTables, store: str, checkpoint: str,
                             with_report: bool = True, channels=("email", "paper"), trigger: dict | None = None):
    """Keep the state (and report) current from a stream of touch rows.

    Each micro-batch becomes one committed version numbered by its batch id. Structured
    Streaming replays an unfinished batch with the same id after a restart, and
    :func:`apply_touches` overwrites that version, so no row is lost or counted twice.
    Returns the started ``StreamingQuery``.
    """
    spark = touch_stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Each query over a batch would read its files again, with all columns.
        touches = batch.select(*TOUCH_COLUMNS).persist()
        try:
            apply_touches(spark, store, batch_id, touches, t, {"batch_id": batch_id},
                          with_report=with_report, channels=channels)
        finally:
            touches.unpersist()

    writer = touch_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def incremental_attribution_refresh(spark: SparkSession, tables_dir: str, store: str | None = None,
                                    cutoffs: tuple = ()) -> DataFrame:
    """Run the refresh once per cutoff (load times, ascending) and once more to catch up.

    With a new store the first run takes every touch loaded before the first cutoff; each
    later run continues from the previous mark. Returns the last committed report.
    """
    from tidemark.session import scratch_path
    store = store or scratch_path(spark, "attribution_refresh")
    for upto in cutoffs:
        refresh_attribution(spark, tables_dir, store, upto=upto)
    return refresh_attribution(spark, tables_dir, store)
