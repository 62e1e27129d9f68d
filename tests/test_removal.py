"""Removing an author: the stores afterwards equal those of tables that never held the author's posts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ballotlens.plans import common, removal
from ballotlens.session import work_dir


def _rows(spark, store):
    """All stored rows by table, with means rounded."""
    out = {}
    for name in removal.STORED:
        rows = removal.stored(spark, store, name)
        if "average_1h" in rows.columns:
            rows = rows.withColumn("average_1h", F.round("average_1h", 9))
        out[name] = sorted(map(tuple, rows.collect()), key=str)
    return out


def _store_without(spark, folder, authors, scratch):
    """The stores of the same tables without some authors' messages."""
    os.makedirs(scratch)
    for table in os.listdir(folder):
        if table != "post_messages.parquet":
            os.symlink(os.path.join(folder, table), os.path.join(scratch, table))
    gone = common.posts(spark, folder).where(F.col("author").isin(authors)).select("msg_id")
    common.messages(spark, folder).join(gone, "msg_id", "left_anti").write.parquet(f"{scratch}/post_messages.parquet")
    store = work_dir(spark, "without")
    removal.store_everything(spark, scratch, store)
    return _rows(spark, store)


def test_stores_look_as_if_the_author_had_never_posted(spark, small, tmp_path):
    store = work_dir(spark, "removal-test")
    removal.store_everything(spark, small, store)
    assert removal.withdraw_author(spark, small, store, removal.AUTHOR).count() > 0
    once = _rows(spark, store)
    assert removal.withdraw_author(spark, small, store, removal.AUTHOR).count() == 0
    assert _rows(spark, store) == once

    # A second author goes too; the first one's posts must not come back with the means worked out anew.
    other = common.confident(spark, small, among=common.posts(spark, small).where("author <> 'roundup_bot'")).select("msg_id") \
        .join(common.posts(spark, small), "msg_id").groupBy("author").count().orderBy(F.desc("count"), "author").first()["author"]
    assert removal.withdraw_author(spark, small, store, other).count() > 0
    assert _rows(spark, store) == _store_without(spark, small, [removal.AUTHOR, other], str(tmp_path / "tables"))


def test_a_removal_that_broke_off_is_finished_by_the_next_run(spark, small, monkeypatch):
    whole, broken = work_dir(spark, "whole"), work_dir(spark, "broken")
    for store in (whole, broken):
        removal.store_everything(spark, small, store)
    removal.withdraw_author(spark, small, whole, removal.AUTHOR)

    replace, calls = removal.P.replace_dates, []

    def fails_at_the_second_table(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made up for the test")
        replace(*args)

    with monkeypatch.context() as patch:
        patch.setattr(removal.P, "replace_dates", fails_at_the_second_table)
        with pytest.raises(OSError):
            removal.withdraw_author(spark, small, broken, removal.AUTHOR)
    removal.withdraw_author(spark, small, broken, removal.AUTHOR)
    assert _rows(spark, broken) == _rows(spark, whole)
