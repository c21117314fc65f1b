"""Named queries: each applies one operator to the whole table of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import (
    class_model, decontamination, embedding_links, language_id, line_dedup, mixing, near_passages, nearest_vectors,
    repeated_bytes, simhash, url_filter, vector_codes)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify_language(docs.select("doc_id", "text"), docs.where(_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "margin", "accepted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the number of items and the largest share covered."""
    found = decontamination.with_benchmark_matches(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.where(F.size("matches") > 0).select(
        "doc_id", F.size("matches").alias("n_items"), F.array_max("matches.coverage").alias("coverage"))


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs).select("doc_id", "text", "lines_removed")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.labelled_urls(spark)).select(
        "page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken",
                                        F.col("draws.shard").alias("shards"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to strings of 100 bytes that stand earlier, and a digest of what it keeps."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_bytes.remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates and group of every embedding."""
    return embedding_links.linked_embeddings(_table(spark, folder, "embeddings"), min_cosine=0.9)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a class-based model; a fifth of the documents is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold(5) != 1).alias("train"))
    return class_model.score_texts(docs).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that near-duplicate a passage of an earlier document."""
    return near_passages.repeated_passages(_table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compressed_vectors(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    rows = _table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(rows, rows.where("vec_id % 50 = 0"))
