"""The operators applied to whole tables: functions of a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import (
    alignment,
    bpe,
    licences,
    line_rules,
    lm,
    near_dups,
    neighbours,
    packing,
    perspectives,
    quality,
    token_counts,
    toxicity,
)
from tunelake.llm.shared import keep
from tunelake.sources.tables import table_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; digests of both."""
    return bpe.round_trip(_documents(spark, root), _tokenizer("byte_bpe_50k.json"))


def check_lines(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    return line_rules.judge(_documents(spark, root)).select(
        "doc_id", *line_rules.MEASURES, "base_failed", "kept", F.size("removed").alias("n_removed_lines"))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return licences.scan(_documents(spark, root))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_sequences(_documents(spark, root))


def pack_sequences(documents: DataFrame) -> DataFrame:
    cut = packing.pieces(documents, _tokenizer("word_bpe_49k.json"))
    sizes = keep(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pack")
    return packing.pack(sizes)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality."""
    return quality.classify(_documents(spark, root), spark.read.parquet(table_path(root, "labels")))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic."""
    return toxicity.classify(_documents(spark, root), spark.read.parquet(table_path(root, "labels")))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_dups.link(_documents(spark, root))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document under a model of the corpus."""
    return lm.evaluate(_documents(spark, root))


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of one embedding in a hundred, among all."""
    return neighbours.nearest(spark.read.parquet(table_path(root, "embeddings")))


def rotate_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the side of each participant, with masks."""
    return perspectives.rotate(spark.read.parquet(table_path(root, "conversations")))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, and whether it is longer than 2048 of them."""
    return token_counts.count_tokens(_documents(spark, root), _tokenizer("word_bpe_49k.json"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary lie against each other in every document."""
    return alignment.align(_documents(spark, root), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
