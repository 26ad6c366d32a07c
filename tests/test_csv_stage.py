"""Staging plays as CSV and reading them back loses nothing."""

import datetime as dt
import os

from tests.compare import spark_rows
from tunelake.schemas import FLAT_PLAYS
from tunelake.sources.csv_stage import read_staged_csv, write_staged_csv

# Made-up rows with the text shapes that break naive CSV handling.
ODD_TEXT = [
    'comma, inside', 'double "quoted" word', '"starts with a quote', "tab\tinside",
    "  leading and trailing  ", "trailing tab\t", "line\nbreak", "back\\slash \\\"", "",
    "Ñandú 🌙 Ёлка", " nbsp edges ", "'single'", ",", '"', "a" * 600,
]


def test_round_trip_keeps_every_value(spark, scratch):
    rows = []
    for i, text in enumerate(ODD_TEXT):
        at = dt.datetime(2025, 1, 18, 10, 0, 0, 123000 + i)
        rows.append((i, i, 7, at, at.date(), text, text, 1000 + i, text, None, text, None, text, text, at))
    rows.append((99, 0, None, None, None, None, None, None, None, None, None, None, None, None, None))
    df = spark.createDataFrame(rows, FLAT_PLAYS)
    path = write_staged_csv(df, os.path.join(scratch, "staging", "plays"))
    back = read_staged_csv(spark, path, FLAT_PLAYS)
    assert spark_rows(back) == spark_rows(df)
    empty = [r for r in back.collect() if r.poll_id == ODD_TEXT.index("")]
    assert empty[0].song_name == "" and empty[0].album_art_link is None
