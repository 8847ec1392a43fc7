"""Prepares a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, source folder) and returns a DataFrame that is
written before the next stage reads it.  All but the last keep the columns of
the documents table.  ``run`` needs a session whose ``spark.checkpoint.dir`` every
executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm import jaccard_join, line_dedup, piece_encoding, quality_rules, queries, source_mix


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep.  Null and empty texts go."""
    queries.ready(spark)
    kept = quality_rules.rate_quality(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages; one of which nothing is left goes."""
    queries.ready(spark)
    cut = line_dedup.remove_repeated_lines(docs)
    changed = F.col("words_removed") > 0
    return (cut.filter(~changed | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near copies.  Texts without words are copies of nothing."""
    queries.ready(spark)
    kept = jaccard_join.near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many rows of each document as the mix takes copies.  Texts without words have none."""
    queries.ready(spark)
    copies = source_mix.mix_sources(docs).filter("copies > 0").select("doc_id", F.col("copies").cast("int").alias("__copies"))
    return docs.join(copies, "doc_id").select(*docs.columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("__copy")).drop("__copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every row; a document that the mix repeats is encoded once, and keeps all its rows."""
    queries.ready(spark)
    ids = piece_encoding.encode_pieces(docs.dropDuplicates(["doc_id"]), queries.piece_model())
    return docs.select("doc_id").join(ids, "doc_id").select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids")


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_passages),
    ("n-gram Jaccard join", near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is stored below ``spark.checkpoint.dir``."""
    queries.ready(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
