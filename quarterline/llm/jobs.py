"""The text operators applied to whole tables, one function per job.

Every job has the signature `job(spark, tables_dir) -> DataFrame` and reads
the tables `documents`, `labels`, `pages` and `benchmark` as it needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm import bpe, licenses, sharding, token_files, toxicity, url_filter
from quarterline.llm.decontamination import contaminated
from quarterline.llm.exact_copies import exact_copies
from quarterline.llm.near_duplicates import near_duplicates
from quarterline.llm.passages import cut_repeated_passages
from quarterline.llm.search import search
from quarterline.session import new_output_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return bpe.encode(_table(spark, tables_dir, "documents"), decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of its near duplicates and the class's size."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold too."""
    return cut_repeated_passages(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the probabilities of the toxicity categories."""
    return toxicity.judged(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or edited."""
    return contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document with its shard and slot, and its shard after one is added."""
    tree = sharding.even_tree(shards)
    placed = sharding.placed(_table(spark, tables_dir, "documents"), tree)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree)).alias("grown_shard"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the rule or the path template that allows or blocks it.

    A page's address ends in the number of the document it shows.  Pages of
    documents reviewed as junk or toxic are bad examples.
    """
    pages, labels = _table(spark, tables_dir, "pages"), _table(spark, tables_dir, "labels")
    number = F.expr("try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)', 1) AS bigint)")
    reviewed = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") != 0)).alias("bad"))
    shown = pages.select("page_id", number.alias("doc_id")).join(reviewed, "doc_id")
    return url_filter.judge(pages, shown.select("page_id", "bad"))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    folder = new_output_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the license phrases and notices it holds."""
    return licenses.scan(_table(spark, tables_dir, "documents"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with an equal text."""
    return exact_copies(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
