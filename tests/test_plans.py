"""Physical-plan checks: no 1,440-way expansion, Python only at model seams, pushed-down time ranges."""

from __future__ import annotations

import os
import re

from ballotlens.plans import common, models, sentiment, terms


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_rolling_means_have_no_python_and_no_wide_expand(spark):
    plan = _plan(sentiment.rolling_means(common.confident(spark, _root())))
    assert "EvalPython" not in plan
    assert "Expand" not in plan


def test_term_counts_stay_in_the_jvm(spark):
    plan = _plan(terms.window_counts(terms.terms(spark, _root())))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_zero_shot_model_runs_once_per_row(spark):
    plan = _plan(models.zero_shot_party(spark, _root()))
    assert len(re.findall(r"ArrowEvalPython", plan)) == 1


def test_trend_pushes_its_time_range_into_the_message_scan(spark):
    plan = _plan(sentiment.sentiment_trend_24h(spark, _root()))
    scan = [line for line in plan.splitlines() if "post_messages" in line and "PushedFilters" in line]
    assert scan and "msg_time" in scan[0].split("PushedFilters")[1]


def test_running_sums_of_windows_never_end_at_the_partition(spark):
    """A frame that runs to the end of its partition is summed anew for every row."""
    plan = _plan(sentiment.rolling_means(common.confident(spark, _root())))
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
