"""The stateful streaming aggregation of daily totals equals its batch result."""

import os
import shutil

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from tunelake.operators import clean, loads, star
from tunelake.schemas import PLAY_LOG
from tunelake.sources.tables import read_table
from tunelake.streaming.daily_totals import running_daily_totals


def test_running_totals_survive_a_restart(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")
    log = read_table(spark, root, "play_log")
    inserted = loads.new_plays(log, read_table(spark, root, "play_polls"))
    tracks = star.dim_tracks(clean.clean_plays(log))
    staged = os.path.join(scratch, "staged")
    inserted.withColumn("__half", (F.hash("user_id", "played_at_utc") % 2 == 0)).write.partitionBy("__half").parquet(staged)
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    os.makedirs(landing)
    for half, name in (("true", "first"), ("false", "second")):
        source = os.path.join(staged, f"__half={half}")
        for f in os.listdir(source):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(source, f), os.path.join(landing, f"{name}-{f}"))
        stream = spark.readStream.schema(PLAY_LOG).parquet(landing)
        query = (running_daily_totals(stream, tracks).writeStream.outputMode("complete")
                 .format("memory").queryName("running_totals")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    got = spark.table("running_totals")
    want = running_daily_totals(inserted, tracks)
    assert spark_rows(got) == spark_rows(want)
