"""Stored measurements: updates that can be repeated or split, backfills, and reports without raw data."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ballotlens.plans import common, measurements, posts, sentiment
from ballotlens.session import prepare, work_dir
from ballotlens.sources import points as P


def _store(spark, path):
    return sorted(map(tuple, P.read_points(spark, f"{path}/{P.MEANS_MEASUREMENT}").select(
        "metric", "time", F.round("average_1h", 9), "n_obs", "date").collect()))


def test_updates_can_be_repeated_and_split(spark, small):
    until, since = measurements.UPDATE_TO, measurements.UPDATE_FROM
    early = measurements.landed_observations(spark, small, None, since)
    day = measurements.landed_observations(spark, small, since, until)
    once, split = work_dir(spark, "once"), work_dir(spark, "split")
    measurements.add_observations(spark, early, once)
    before = _store(spark, once)
    changed = {(r.metric, r.time) for r in measurements.add_observations(spark, day, once).collect()}
    after = _store(spark, once)
    assert changed and {row for row in after if row[:2] not in changed} == {row for row in before if row[:2] not in changed}
    assert measurements.add_observations(spark, day, once).count() == 0 and _store(spark, once) == after

    measurements.add_observations(spark, early.where("msg_id % 2 = 0"), split)
    for part in (day.where("msg_id % 3 = 0"), early, day):
        measurements.add_observations(spark, part, split)
    assert _store(spark, split) == after
    want = sentiment.rolling_means(measurements.landed_observations(spark, small, None, until))
    assert [(m, t, a, n) for m, t, a, n, _ in after] == sorted(
        map(tuple, want.select("metric", "window_end", F.round("average_1h", 9), "n_obs").collect()))


def test_an_update_that_broke_off_can_be_repeated(spark):
    """The means were replaced, but the new observations were not noted yet. Made-up observations."""
    prepare(spark)
    rows = [(k, datetime(2026, 11, 1 + k % 3, 5), "m", float(k), 1.0) for k in range(12)]
    obs = spark.createDataFrame(rows, "msg_id long, event_time timestamp, name string, value double, confidence double")
    whole, broken = work_dir(spark, "whole"), work_dir(spark, "broken")
    for store in (whole, broken):
        measurements.add_observations(spark, obs.where("msg_id < 6"), store)
    changed = measurements.add_observations(spark, obs, whole).collect()
    means = P.read_points(spark, f"{whole}/{P.MEANS_MEASUREMENT}")
    P.write_points(means, f"{broken}/{P.MEANS_MEASUREMENT}", mode="overwrite")
    assert sorted(measurements.add_observations(spark, obs, broken).collect()) == sorted(changed)
    assert _store(spark, broken) == _store(spark, whole)


def test_backfill_removes_withdrawn_points_and_nothing_else(spark, small):
    obs = common.confident(spark, small)
    table = f"{work_dir(spark, 'withdrawn')}/points"
    P.write_points(sentiment.means_points(sentiment.rolling_means(obs)), table)
    start, end = date(2026, 11, 1), date(2026, 11, 8)
    outside = lambda: sorted(map(tuple, P.read_points(spark, table).where((F.col("date") < start) | (F.col("date") >= end)).collect()))
    before = outside()
    # All observations that reach the range are withdrawn, but for those of one day.
    left = obs.where((F.to_date("event_time") < start - timedelta(days=1)) | (F.to_date("event_time") == date(2026, 11, 5)) | (F.to_date("event_time") >= end))
    for _ in range(2):
        sentiment.backfill(spark, left, table, start, end)
        found = P.read_points(spark, table).where((F.col("date") >= start) & (F.col("date") < end))
        assert {r.date for r in found.select("date").distinct().collect()} == {date(2026, 11, 5), date(2026, 11, 6)}
        assert outside() == before


def test_dashboard_needs_only_stored_tables(spark, small, tmp_path):
    """The folder's own tables are out of reach for the second report."""
    folder = str(tmp_path / "tables")
    os.symlink(small, folder)
    first = measurements.refresh_dashboard(spark, folder).collect()
    os.unlink(folder)
    assert sorted(measurements.dashboard(spark, folder).collect(), key=str) == sorted(first, key=str) and first


def test_archived_posts_survive_the_round_trip(spark, small):
    archive = posts.archive_raw_points(spark, small).collect()
    messages = posts.replay_archive(spark, small).collect()
    fields = ["title", "author", "url", "created_utc", "score", "id", "subreddit", "selftext"]
    values = [json.loads(m.value) for m in messages]
    assert all(set(v) == set(fields) and v["id"] == m.post_id and v["subreddit"] == m.key for v, m in zip(values, messages))
    assert sorted((tuple(v[f] for f in fields) for v in values), key=str) == sorted((tuple(a[f] for f in fields) for a in archive), key=str)


@pytest.mark.parametrize("seconds, millis", [(1_790_000_000.1239, 1_790_000_000_123), (-1.9999, -1999), (0.0, 0), (1_790_000_000.0, 1_790_000_000_000)])
def test_creation_times_are_cut_to_milliseconds(spark, seconds, millis):
    row = (None, None, None, seconds, None, "p", "c", None)
    archive = spark.createDataFrame([row], "title string, author string, url string, created_utc double, score long, id string, subreddit string, selftext string")
    found = posts.archived_messages(archive).select(F.unix_millis("event_time"), "value").first()
    assert found[0] == millis and json.loads(found[1])["title"] is None


def test_every_tracked_post_is_scored_or_listed(spark, small):
    from ballotlens.plans import reactions
    open_ids = {r.msg_id for r in reactions.unscored_posts(spark, small).collect()}
    scored = {r.msg_id for r in sentiment.score_posts(spark, small).collect()}
    assert open_ids and not open_ids & scored
    assert open_ids | scored == {r.msg_id for r in common.tracked(spark, small).select("msg_id").collect()}
