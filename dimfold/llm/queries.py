"""The operators applied to whole tables, one function of (spark, source folder) each.

Tokenizer files are taken from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm import (
    jaccard_join, language_model, lattice_dedup, line_dedup, piece_encoding, quality_rules, sharding, source_mix, token_files, toxicity,
    warc,
)


def ready(spark: SparkSession) -> None:
    """Point checkpoints at the folder in ``spark.checkpoint.dir``, if the session has not done so itself."""
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(folder)


def _documents(spark: SparkSession, source: str) -> DataFrame:
    ready(spark)
    return spark.read.parquet(f"{source}/documents.parquet")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents with the class of near copies that each belongs to."""
    return jaccard_join.near_duplicates(_documents(spark, source))


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents as piece ids, with the checksum of the text decoded from them."""
    encoded = piece_encoding.encode_pieces(_documents(spark, source), piece_model())
    return piece_encoding.decode_pieces(encoded, piece_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), F.crc32("decoded").alias("text_crc32"), "ids")


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """How many copies of each document the mix takes, with its source's target."""
    return source_mix.mix_sources(_documents(spark, source)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "expected")


def rated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents with their quality measures and verdict."""
    return quality_rules.rate_quality(_documents(spark, source))


def documents_without_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Documents with later copies of repeated passages cut out."""
    return line_dedup.remove_repeated_lines(_documents(spark, source))


def _new_folder(spark: SparkSession, name: str) -> str:
    ready(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents dealt to eight shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_bytes(_documents(spark, source)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Where each document's token ids stand in the token files, with their checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    folder = _new_folder(spark, "tokens")
    token_files.write_tokens(_documents(spark, source), folder, definition)
    return token_files.token_index(spark, folder)


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Pages as read back from their archives: payload size and digest, and which page holds a revisit's payload."""
    folder = _new_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{source}/pages.parquet"), folder)
    rows = warc.read_archives(spark, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to").checkpoint()
    held = rows.select(F.col("page_id").alias("holder"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d"))
    return rows.join(held, rows["refers_to"] == held["holder"], "left").select(
        "page_id", F.coalesce("payload_bytes", "b").alias("payload_bytes"), F.coalesce("payload_digest", "d").alias("payload_digest"), "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Vectors with their number of near copies and the class of near copies that each belongs to."""
    ready(spark)
    return lattice_dedup.near_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))


def scored_documents(spark: SparkSession, source: str) -> DataFrame:
    """Documents with their log10 probability under a trigram model of six sevenths of them."""
    return language_model.score_texts(_documents(spark, source))


def rated_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Documents with how likely each is toxic, learnt from three quarters of the labelled ones."""
    docs = _documents(spark, source)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{source}/labels.parquet").filter(~held_out).select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.learn_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
