"""Corpus queries over a folder of tables.

Each takes the session and the folder and covers its whole table. Models learn
only from documents that are not held out, so the rest can measure them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    byte_bpe,
    decontaminate,
    languages,
    main_text,
    near_dups,
    quality,
    repeated_text,
    token_counts,
    token_files,
    vector_search,
    warc,
    whitening,
)
from shoplens.llm.tables import held_out, read
from shoplens.runtime import run_folder


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, data_dir, "documents")
    model = languages.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = languages.predict_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in a newly written set of token files."""
    path = run_folder(spark, "token-files")
    token_files.write_tokens(read(spark, data_dir, "documents"), path)
    rows = token_files.read_tokens(spark, path)
    return rows.select("doc_id", "start", "n_tokens", token_files.ids_checksum("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = quality.score_quality(docs, quality.learn_quality(docs, labels))
    good = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", good)


def document_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokens = byte_bpe.read_ranks(spark)
    encoded = byte_bpe.encode_documents(read(spark, data_dir, "documents"), tokens)
    decoded = byte_bpe.decode_documents(encoded, tokens)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and in tokens."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"))


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, and where."""
    return decontaminate.benchmark_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dups.near_duplicates(read(spark, data_dir, "documents"), shingle_words=2)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return vector_search.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as they read back from newly written web archives."""
    records = warc.read_archives(warc.write_archives(read(spark, data_dir, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as up to 16 uncorrelated components of unit variance."""
    return whitening.whitened_embeddings(read(spark, data_dir, "embeddings"))


def document_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses as text of 100 bytes or more that stood earlier."""
    sizes = F.transform("removed", lambda span: span["end"] - span["start"])
    return repeated_text.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
