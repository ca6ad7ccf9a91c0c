"""The operators over whole tables of a data folder, with production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycanon.llm.byte_bpe import decode_texts, encode_texts
from paycanon.llm.decontamination import contamination
from paycanon.llm.lexical_search import rank_documents
from paycanon.llm.line_dedup import drop_repeated_lines
from paycanon.llm.near_duplicates import near_duplicates
from paycanon.llm.packing import pack_sequences, token_lengths
from paycanon.llm.quality import score_quality
from paycanon.llm.tables import write_shared
from paycanon.llm.token_counts import count_tokens
from paycanon.llm.token_planes import read_token_planes, write_token_planes
from paycanon.llm.vector_search import nearest
from paycanon.session import shared_work_dir

#: Closes each document in token files.
END_ID = 2
#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048
#: Documents with more tokens are marked as too long for one context.
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, label: str) -> str:
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read these back, and give each document's place and checksum."""
    folder = _new_folder(spark, "token-planes")
    write_token_planes(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder, END_ID)
    return read_token_planes(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is quoted from benchmark items."""
    return contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, counted with a cache that starts empty."""
    counts = count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), _new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def byte_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents by byte-level BPE and decode the ids; digests of both show that nothing is lost."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_texts(encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def pack(documents: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Documents in training sequences; those of one source or with equal texts are kept apart.

    ``groups`` has one ``group`` for a ``doc_id``; documents of one group are kept apart too.
    """
    sized = token_lengths(
        documents.select("doc_id", "source", F.xxhash64("text").alias("cluster"), "text"), tokenizer_file("word_bpe_49k.json"))
    if groups is not None:
        sized = sized.join(groups, "doc_id", "left").withColumn("cluster", F.coalesce("group", "cluster")).drop("group")
    return pack_sequences(sized, SEQUENCE_TOKENS)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its words."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences; near-duplicates are kept apart."""
    documents = _table(spark, data_dir, "documents")
    found = near_duplicates(documents).where("n_shingles > 0").groupBy("doc_id").agg(F.min("component_id").alias("group"))
    return pack(documents, write_shared(found, "groups"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the lines removed that repeat earlier ones."""
    return drop_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")
