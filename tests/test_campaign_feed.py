"""Campaign lines as JSON text: values unchanged, invalid lines set aside whole."""

import datetime as dt
import json

from tidemark.operators.touches import campaigns_with_channel
from tidemark.plans.campaign_feed import KINDS, load_campaign_feed

TIME = "2024-02-29T23:59:59.000001"
VALID = [
    (1, " Größe 名\n \r", "Cultivate", "Inquiry Generation", ["email", None, "email"], TIME),
    (2, "", "Cultivate", "Inquiry Generation", "paper", TIME),
    (3, None, None, None, None, None),
    (4, "x", "Cultivate", "Inquiry Generation", [], TIME),
    (5, "x", "Cultivate", "Inquiry Generation", [None], TIME),
    (6, "x", "Cultivate", "Inquiry Generation", '["email"]', TIME),
]


def line(values):
    return json.dumps(dict(zip(KINDS, values, strict=True)), ensure_ascii=False)


GOOD = line(VALID[1])
INVALID = {
    GOOD[:-1]: "not a JSON object",
    GOOD + " x": "not a JSON object",
    GOOD + "}": "not a JSON object",
    GOOD + GOOD: "not a JSON object",
    "": "not a JSON object",
    "null": "not a JSON object",
    "[1]": "not a JSON object",
    line((1, "x", "x", "x", ["a", 1], TIME)): "wrong value for channel_list",
    line((1.5, "x", "x", "x", [], TIME)): "wrong value for stream_key",
    line((1, 7, "x", "x", [], TIME)): "wrong value for stream_name",
    line((1, "x", "x", "x", [], "yesterday")): "wrong value for created_at",
}


def test_feed_loads_whole_lines_only(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join([*map(line, VALID), *INVALID]) + "\n", "utf-8", newline="")
    paths = load_campaign_feed(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    streams = spark.read.parquet(paths["streams"])
    expected = [(*v[:4], [v[4]] if isinstance(v[4], str) else v[4], v[5] and dt.datetime.fromisoformat(v[5])) for v in VALID]
    assert sorted(map(tuple, streams.collect())) == expected
    assert dict(map(tuple, spark.read.parquet(paths["invalid_lines"]).collect())) == INVALID

    with_paper = campaigns_with_channel(streams, "Cultivate", "Inquiry Generation", "paper")
    assert [r.stream_key for r in with_paper.collect()] == [2]
