"""Time-zone conversion gives the same wall-clock times in any session zone."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tunelake.functions.time import epoch_ms_to_utc, instant_to_utc, iso_instant_to_utc, utc_to_local

# UTC wall-clock times around daylight-saving changes of New York and Berlin.
TIMES = [dt.datetime(2025, 3, 9, 6, 59, 59, 999000), dt.datetime(2025, 3, 9, 7, 0),
         dt.datetime(2025, 11, 2, 5, 30), dt.datetime(2025, 11, 2, 6, 30),
         dt.datetime(2025, 3, 30, 0, 59), dt.datetime(2025, 3, 30, 1, 0), dt.datetime(2025, 1, 31, 16, 0)]
ZONES = ["America/New_York", "Europe/Berlin", "Asia/Kuala_Lumpur"]


def _expected(t, zone):
    return t.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_utc_to_local_in_any_session_zone(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(t,) for t in TIMES], "t timestamp_ntz")
        for zone in ZONES:
            got = [r.x for r in df.select(utc_to_local("t", zone).alias("x")).collect()]
            assert got == [_expected(t, zone) for t in TIMES], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_instants_and_texts_become_utc_wall_clock(spark):
    df = spark.createDataFrame([("2025-01-18T10:00:00.123Z", 1737194400123),
                                ("2025-01-18T10:00:00.123+00:00", 1737194400123),
                                ("2025-01-18T10:00:00+01:00", None), ("2025-02-30T10:00:00Z", None),
                                ("junk", None), (None, None)], "text string, ms long")
    rows = df.select(iso_instant_to_utc("text").alias("t"), epoch_ms_to_utc("ms").alias("m"),
                     instant_to_utc(F.timestamp_millis("ms")).alias("i")).collect()
    want = dt.datetime(2025, 1, 18, 10, 0, 0, 123000)
    assert [r.t for r in rows] == [want, want, None, None, None, None]
    assert rows[0].m == want and rows[2].m is None
    assert rows[0].i == want and rows[2].i is None


def test_time_text_ignores_the_session_zone(spark):
    from tunelake.functions.time import local_time_text

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:44:46 does not exist in New York on this day; as a wall-clock value it is fine.
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 44, 46, 999000),), (None,)], "t timestamp_ntz")
        assert [r.x for r in df.select(local_time_text("t").alias("x")).collect()] == ["02:44:46", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
