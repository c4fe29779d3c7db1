"""From raw documents to the token ids of a clean corpus.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables. ``run`` writes each stage's result to shared storage and
reads it back for the next, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, decontaminate, languages, near_dups, quality
from shoplens.llm.tables import held_out, read
from shoplens.runtime import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return languages.keep_known_languages(docs, languages.learn_languages(docs.where(~held_out(F.col("doc_id")))))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    labels = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.keep_good(docs, quality.learn_quality(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dups.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts that are left."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(spark))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
