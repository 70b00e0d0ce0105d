"""Plan shape: no shuffle in ingestion, no Python in attribution, first touch without a window."""

import io
from contextlib import redirect_stdout

from tidemark.plans import attribution, extract


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ingestion_is_one_narrow_stage(spark, sf001):
    plan = plan_text(extract.split_address_table(extract.extract_lines(spark, sf001)))
    assert "Exchange" not in plan and "Python" not in plan


def test_attribution_has_no_window_or_python(spark, sf001):
    plan = plan_text(attribution.channel_attribution_report(spark, sf001))
    assert "Window" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert "partial_min_by" in plan


def test_touch_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_text(attribution.first_paper_touch(spark, sf001))
    assert "PushedFilters: [IsNotNull(stream_key), IsNotNull(first_marketing_activity_key)]" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
