"""From raw documents to packed training sequences.

Toxic documents go first, then those that fail the quality rules, whose boilerplate lines are
cut from the rest. One document of each group of near copies stays. What is left is packed.
Each stage's result is written as Parquet and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import jobs, labelled, line_rules, near_dups, toxicity
from tunelake.llm.shared import keep
from tunelake.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.learn(labelled.every(docs, labels, "toxic"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return toxicity.score(rows, model, id_column="document").where("score < 0.5").select("document.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return line_rules.clean(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and of each repeated row."""
    kept = near_dups.link(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .withColumn("digest", F.xxhash64("text")).dropDuplicates(["doc_id", "digest"]).drop("digest"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return jobs.pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents in the folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
