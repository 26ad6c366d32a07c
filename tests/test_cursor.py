"""Paging with the cursor returns every play once, in order, with no gap."""

import calendar
import os

from tests.compare import spark_rows
from tests.conftest import data_dir
from tunelake.schemas import POLL_CURSORS
from tunelake.sources import cursor
from tunelake.sources.cursor import plays_after_cursor
from tunelake.sources.tables import read_table


def _ms(ts):
    return calendar.timegm(ts.timetuple()) * 1000 + ts.microsecond // 1000


def test_moving_the_cursor_pages_through_the_log(spark):
    root = os.path.join(data_dir(), "sf0.01")
    log = read_table(spark, root, "play_log")
    cursors = read_table(spark, root, "poll_cursors")
    first = plays_after_cursor(log, cursors, limit=7).collect()
    last = {}
    for r in first:
        last[r.user_id] = max(last.get(r.user_id, r.played_at_utc), r.played_at_utc)
    moved = spark.createDataFrame([(u, _ms(t), None) for u, t in last.items()], POLL_CURSORS)
    second = plays_after_cursor(log, moved, limit=7).collect()
    both = plays_after_cursor(log, cursors, limit=14).collect()
    paged = sorted((r.user_id, r.played_at_utc) for r in first + second
                   if r.user_id in last)
    whole = sorted((r.user_id, r.played_at_utc) for r in both if r.user_id in last)
    assert paged == whole
    assert len(set(paged)) == len(paged)


def test_large_limits_give_the_same_plays(spark, monkeypatch):
    root = os.path.join(data_dir(), "sf0.001")
    log, cursors = read_table(spark, root, "play_log"), read_table(spark, root, "poll_cursors")
    for limit in (1, 60, 5000):
        expected = spark_rows(plays_after_cursor(log, cursors.limit(3), limit))
        monkeypatch.setattr(cursor, "GROUP_LIMIT", 0)
        counted = plays_after_cursor(log, cursors.limit(3), limit)
        assert spark_rows(counted) == expected and counted.columns == log.columns
        monkeypatch.undo()
