"""From raw documents to model input: filter, remove copies and leaks, encode.

Each stage takes the documents that the stage before it kept.  Between stages
the documents are written as Parquet, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import benchmark_leaks, near_duplicates, passage_quality, piece_encoding, repeated_passages
from almanac.llm.piece_lattice import default_model
from almanac.operators.graph import cut_lineage
from almanac.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on ``labels``, takes for poor."""
    model = passage_quality.train(docs, read_table(spark, sf_dir, "labels"))
    scored = passage_quality.score_quality(docs, model)
    return scored.where(F.col("score") >= passage_quality.GOOD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 percent of its word runs or more."""
    copies = near_duplicates.near_duplicate_components(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes, that occur more than once; ``n_chars`` follows the text.

    Passages are searched from 200 bytes on, which 51 words reach unless they
    have fewer than three letters on average.
    """
    cut = repeated_passages.remove_repeated_passages(docs, length=200, words=51).withColumnRenamed("kept_text", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    leaks = benchmark_leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    return piece_encoding.encode_text(docs, default_model())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
