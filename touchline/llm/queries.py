"""Queries over the text tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    byte_bpe, decontamination, exact_dedup, language, packing, quality, simhash, suffix_dedup, token_files, top_k, toxicity,
    whitening,
)
from touchline.session import work_dir
from touchline.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text encoded to byte-level BPE ids and decoded again."""
    return byte_bpe.round_trip_digests(read_table(spark, tables_dir, "documents"),
                                       tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their place in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token files, read them back, and list where each document lies."""
    folder = f"{work_dir(spark)}/token-files-{uuid.uuid4().hex[:12]}"
    token_files.write(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays among those equal up to white space."""
    return exact_dedup.duplicates(read_table(spark, tables_dir, "documents"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)


def finite_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id`` and ``embedding`` of all vectors that hold nothing but finite numbers."""
    table = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    return table.where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-matching other vectors for every fiftieth one, by exact integer inner product."""
    vectors = finite_vectors(spark, tables_dir).select(
        "id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, disguised words restored."""
    return toxicity.score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its words and their neighbours."""
    return language.identify(read_table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    found = suffix_dedup.repeats(read_table(spark, tables_dir, "documents"), length=400)
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that a benchmark item also has."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"), window=10)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["after"] - h["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's place along the eight directions in which all vectors vary most, at unit variance."""
    vectors = finite_vectors(spark, tables_dir).select(
        F.col("id").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000).alias("vector"))
    return whitening.whiten(vectors, components=8, id_col="vec_id")
