"""From raw documents to token ids for language-model training.

Each stage gets what the stage before it kept and returns the columns of
`documents`; the last returns the encoded corpus.  Between stages the
documents are written to the session's shared folder and read back, so a lost
executor or a restart never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm import bpe
from quarterline.llm.decontamination import contaminated
from quarterline.llm.near_duplicates import near_duplicates
from quarterline.llm.passages import cut_repeated_passages
from quarterline.llm.tables import written
from quarterline.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity chain, fitted on `labels`, does not reject."""
    return without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    copies = near_duplicates(docs).where("doc_id > class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds too."""
    return cut_repeated_passages(docs).withColumn(
        "n_chars", F.when(F.col("cut_words") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of `benchmark`, not even an edited one."""
    leaks = contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the text they decode to."""
    return bpe.encode(docs, decoded=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
