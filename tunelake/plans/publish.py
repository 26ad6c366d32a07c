"""All listening and saved-library reports, built from one stored state and published together."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake import DEFAULT_TZ
from tunelake.plans import listening, saved
from tunelake.plans.store import TableStore

REPORTS = [*listening.REPORTS, *saved.REPORTS]


def publish_reports(store: TableStore, hits: DataFrame, pages: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rebuild both stars and all reports; return each report's name, rows and listeners.

    Nothing counts before everything is written: readers see the old reports or the new ones, and
    a run that fails leaves the old ones. Any session that reaches the store's folder reads them by
    name after ``store.publish(REPORTS)``.
    """
    with store.together():
        listening.rebuild_listening(store, tz)
        listening.refresh_reports(store, hits)
        with saved.loaded_library(store, pages) as library:
            saved.rebuild_saved(store, library, tz)
    store.publish(REPORTS)
    return functools.reduce(DataFrame.unionByName, [
        store.read(name).agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"),
                             F.countDistinct("user_id").alias("listeners")) for name in REPORTS])
