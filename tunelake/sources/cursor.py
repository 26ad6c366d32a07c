"""Bounded reads of stored plays after a per-listener cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.time import epoch_ms_to_utc


#: Largest number of rows that Spark keeps per group before a shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
GROUP_LIMIT = 1000


def check_limit(limit: int) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 1:
        raise ValueError(f"limit must be a positive integer, got {limit!r}")
    return limit


def _first_by_counts(plays: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` earliest plays per listener without sorting anyone's history.

    Running totals over a listener's hours, of which there are few, name the hours that are taken
    whole and the one where the limit is reached. Only that hour's plays are numbered.
    """
    hour = F.date_trunc("hour", "played_at_utc")
    plays = plays.withColumn("__hour", hour)
    earlier = Window.partitionBy("user_id").orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (plays.groupBy("user_id", "__hour").agg(F.count(F.lit(1)).alias("__plays"))
             .withColumn("__left", F.lit(limit) - F.coalesce(F.sum("__plays").over(earlier), F.lit(0))).where("__left > 0")
             .select(F.col("user_id").alias("__user"), F.col("__hour").alias("__taken"), "__plays", "__left"))
    taken = plays.join(hours, F.col("user_id").eqNullSafe(F.col("__user")) & F.col("__hour").eqNullSafe(F.col("__taken")))
    order = Window.partitionBy("user_id", "__hour").orderBy("played_at_utc")
    last = taken.where("__plays > __left").withColumn("__n", F.row_number().over(order)).where("__n <= __left").drop("__n")
    return taken.where("__plays <= __left").unionByName(last).drop("__user", "__taken", "__hour", "__plays", "__left")


def plays_after_cursor(plays: DataFrame, cursors: DataFrame, limit: int = 50) -> DataFrame:
    """Per listener, the ``limit`` earliest plays strictly after its cursor.

    The cursor is ``after_ms`` in epoch milliseconds; no cursor row or a NULL cursor
    means "from the start". Moving the cursor to the last returned play and asking again
    continues with no gap or repeat, because the order is total on (listener, instant).
    The filter on a per-listener ``row_number`` becomes a window group limit, so each
    partition keeps at most ``limit`` rows per listener before the shuffle. Spark does that for
    limits up to 1000; beyond, counts per hour tell where the last play lies.
    """
    check_limit(limit)
    cursor = cursors.select("user_id", epoch_ms_to_utc("after_ms").alias("__cursor"))
    after = (plays.join(cursor, "user_id", "left")
             .where(F.col("__cursor").isNull() | (F.col("played_at_utc") > F.col("__cursor")))
             .drop("__cursor"))
    if limit > GROUP_LIMIT:
        return _first_by_counts(after, limit)
    order = Window.partitionBy("user_id").orderBy("played_at_utc")
    return (after.withColumn("__n", F.row_number().over(order))
            .where(F.col("__n") <= limit).drop("__n"))
