"""Landed JSON read with the explicit nested schemas flattens like the Parquet copy."""

import os

from tests.compare import spark_rows
from tests.conftest import data_dir
from tunelake.sources import library, polls
from tunelake.sources.catalog import latest_docs
from tunelake.sources.tables import read_artist_docs_json, read_pages_json, read_polls_json, read_table


def test_json_polls_pages_and_docs(spark, scratch):
    root = os.path.join(data_dir(), "odd")
    for name, reader, flatten in [
        ("play_polls", read_polls_json, polls.flatten_plays),
        ("library_pages", read_pages_json, library.flatten_saved),
        ("artist_docs", read_artist_docs_json, latest_docs),
    ]:
        landed = read_table(spark, root, name)
        path = os.path.join(scratch, name)
        landed.write.json(path)
        back = reader(spark, path)
        assert back.schema == landed.schema
        assert spark_rows(flatten(back)) == spark_rows(flatten(landed)), name
