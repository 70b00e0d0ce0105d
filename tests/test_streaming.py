"""Streaming and incremental jobs on built files: exactly-once across restarts."""

import datetime as dt
import os
import shutil


from tidemark.plans.extract import split_address_table
from tidemark.streaming import daily_counts as DC
from tidemark.streaming import extract_ingest as XI

SCHEMA = ("person_id bigint, stream_key bigint, first_marketing_activity_key bigint, "
          "first_marketing_activity_dt timestamp_ntz, first_marketing_activity_fiscal_year int, "
          "first_engagement_activity_dt timestamp_ntz, loaded_at timestamp")


def write_touch_file(spark, rows, folder, name):
    tmp = f"{folder}_staging/{name}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(tmp, f), os.path.join(folder, f"{name}.parquet"))


def test_daily_counts_exactly_once_across_restarts(spark, out_dir):
    d = dt.datetime
    watch, store, ckpt = f"{out_dir}/in", f"{out_dir}/store", f"{out_dir}/ckpt"
    first = [(1, 5, 1, d(2024, 1, 1, 8), 2024, None, d(2024, 1, 2)),
             (2, 5, 1, d(2024, 1, 1, 9), 2024, None, d(2024, 1, 2)),
             (None, 5, 1, d(2024, 1, 1, 9), 2024, None, d(2024, 1, 2))]
    late = [(1, 5, 1, d(2024, 1, 1, 10), 2024, None, d(2025, 1, 1)),   # a year late, same day
            (3, None, 1, d(2023, 12, 31), 2024, None, d(2023, 12, 1)),  # loaded before its time
            (4, 6, 1, None, None, None, d(2024, 1, 5))]                 # no time: left out
    write_touch_file(spark, first, watch, "a")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(watch)
    DC.start_daily_counts_stream(stream, store, ckpt).awaitTermination()
    write_touch_file(spark, late, watch, "b")
    write_touch_file(spark, first[:1], watch, "c")                       # a reload of one row
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(watch)
    DC.start_daily_counts_stream(stream, store, ckpt).awaitTermination()
    # A third start with nothing new changes nothing.
    DC.start_daily_counts_stream(stream, store, ckpt).awaitTermination()
    got = {(r[0], r[1]): (r[2], r[3]) for r in DC.current_counts(spark, store).collect()}
    assert got == {(dt.date(2024, 1, 1), 5): (5, 2), (dt.date(2023, 12, 31), None): (1, 1)}


def test_daily_counts_batch_rewrites_only_its_date_buckets(spark, out_dir):
    from tidemark.streaming.versioned import latest_commit
    d = dt.datetime
    store = f"{out_dir}/store"
    days = [(i, 5, 1, d(2024, 1, 1 + i), 2024, None, d(2024, 2, 1)) for i in range(20)]
    DC.apply_batch(spark, store, 0, spark.createDataFrame(days, SCHEMA))
    before = latest_commit(spark, store)["buckets"]
    late = [(99, 5, 1, d(2024, 1, 3, 12), 2024, None, d(2024, 3, 1))]
    DC.apply_batch(spark, store, 1, spark.createDataFrame(late, SCHEMA))
    after = latest_commit(spark, store)["buckets"]
    changed = {b for b, v in after.items() if v == 1}
    assert len(changed) == 1 and set(after) == set(before)
    got = {r[0]: (r[2], r[3]) for r in DC.current_counts(spark, store).collect()}
    assert len(got) == 20 and got[dt.date(2024, 1, 3)] == (2, 2) and got[dt.date(2024, 1, 4)] == (1, 1)


def test_extract_ingest_each_file_once(spark, out_dir):
    watch, target, ckpt = f"{out_dir}/in", f"{out_dir}/target", f"{out_dir}/ckpt"
    os.makedirs(watch)
    line = "001843" + "Oak High".ljust(50)
    with open(f"{watch}/.f1.tmp", "w", encoding="utf-8") as fh:
        fh.write("﻿" + line + "\r\n   \n" + "88\n")
    os.replace(f"{watch}/.f1.tmp", f"{watch}/f1.txt")
    XI.start_extract_ingest(spark, watch, target, ckpt).awaitTermination()
    with open(f"{watch}/.f2.tmp", "w", encoding="utf-8") as fh:
        fh.write("000077" + "Pine Hall")
    os.replace(f"{watch}/.f2.tmp", f"{watch}/f2.txt")
    XI.start_extract_ingest(spark, watch, target, ckpt).awaitTermination()
    XI.start_extract_ingest(spark, watch, target, ckpt).awaitTermination()
    got = sorted((r["file_name"], r["line_no"], r["hs_ceeb_code"], r["school_name"])
                 for r in XI.read_target(spark, target).collect())
    assert got == [("f1.txt", 1, "001843", "Oak High"), ("f1.txt", 3, "000088", ""),
                   ("f2.txt", 1, "000077", "Pine Hall")]
    lines = spark.createDataFrame([("﻿" + line + "\r",)], "value string")
    assert split_address_table(lines).select("school_name").first()[0] == "Oak High"


def test_late_touch_rewrites_only_its_bucket(spark, out_dir):
    from tidemark.plans.attribution import MarketingTables, attribution_report
    from tidemark.streaming import attribution as SA
    from tidemark.streaming.versioned import latest_commit
    d = dt.datetime
    streams = spark.createDataFrame([(1, "Cultivate", "Inquiry Generation", ["email"])],
                                    "stream_key bigint, product string, sub_product string, channel_list array<string>")
    acts = spark.createDataFrame([(10, "Open House")], "marketing_activity_key bigint, event_name string")
    aud = spark.createDataFrame([], "person_id bigint, audience string, product string, sub_product string")
    first = [(p, 1, 10, d(2024, 3, 1), 2024, None, d(2024, 3, 2)) for p in range(1, 41)]
    t = MarketingTables(spark.createDataFrame(first, SCHEMA).drop("loaded_at"), streams, acts, aud)
    store = f"{out_dir}/store"
    SA.apply_touches(spark, store, 0, spark.createDataFrame(first, SCHEMA), t, {})
    # Person 7's earlier touch arrives months late and moves it to fiscal year 2023.
    late = [(7, 1, 10, d(2023, 5, 1), 2023, None, d(2024, 9, 1))]
    SA.apply_touches(spark, store, 1, spark.createDataFrame(late, SCHEMA), t, {})
    commit = latest_commit(spark, store)
    updated = [b for b, v in commit["state_buckets"].items() if v == 1]
    assert len(updated) == 1 and len(commit["state_buckets"]) > 1
    got = {(r["first_contact_fiscal_year"], r["marketing_contacts"]) for r in SA.current_report(spark, store).collect()}
    assert got == {(2024, 39), (2023, 1)}
    whole = MarketingTables(spark.createDataFrame(first + late, SCHEMA), streams, acts, aud)
    want = {(r["first_contact_fiscal_year"], r["marketing_contacts"]) for r in attribution_report(whole).collect()}
    assert got == want


def test_attribution_stream_reads_each_touch_once(spark, out_dir):
    from tidemark.plans.attribution import MarketingTables
    from tidemark.streaming import attribution as SA
    d = dt.datetime
    streams = spark.createDataFrame([(1, "Cultivate", "Inquiry Generation", ["email", "paper"])],
                                    "stream_key bigint, product string, sub_product string, channel_list array<string>")
    acts = spark.createDataFrame([(10, "Open House")], "marketing_activity_key bigint, event_name string")
    aud = spark.createDataFrame([], "person_id bigint, audience string, product string, sub_product string")
    touch = (1, 1, 10, d(2024, 3, 1), 2024, None, d(2024, 3, 2))
    nobody, no_campaign, new_campaign = (None, *touch[1:]), (2, None, *touch[2:]), (2, 9, *touch[2:])
    write_touch_file(spark, [touch, touch, nobody, no_campaign, new_campaign], f"{out_dir}/in", "a")
    write_touch_file(spark, [touch, (3, *touch[1:])], f"{out_dir}/in", "b")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{out_dir}/in")
              .mapInArrow(counted, SCHEMA))
    t = MarketingTables(spark.createDataFrame([], SCHEMA), streams, acts, aud)
    store = f"{out_dir}/store"
    SA.start_attribution_stream(stream, t, store, f"{out_dir}/ckpt").awaitTermination()
    assert read.value == 7
    assert sum(r["marketing_contacts"] for r in SA.current_report(spark, store).collect()) == 2
    assert {r["person_id"] for r in SA.current_state(spark, store).collect()} == {None, 1, 3}
