"""Training corpus from raw documents: filter, remove duplicates and test passages, encode.

Each stage takes ``(spark, docs, data folder)`` and works on all that the stage
before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import bpe, decontaminate, language, near_duplicates, queries, toxicity
from tradewind.llm.samples import label_per_document
from tradewind.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without texts that have no letters or fit none of the corpus's languages."""
    model = language.fit_language_model(docs)
    return docs.where(model.identify(F.col("text"))["accepted"])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without toxic documents, as the folder's labels mark them."""
    model = toxicity.fit_toxicity_model(docs, label_per_document(queries.table(spark, data_dir, "labels"), "toxic"))
    return docs.where(~model.score(F.col("text"))["toxic"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the least id; rows that repeat id and text count once.

    Different texts that share an id, or have none, are documents of their own.
    """
    own = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.xxhash64(F.col("text").isNull(), "text").alias("text"),
    )
    kept = near_duplicates.near_duplicates(docs.select(own.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("own")).distinct()
    once = docs.join(kept, own == kept["own"], "left_semi")
    return once.dropDuplicates(["doc_id", "text"])


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold passages of the folder's benchmark."""
    blocks = decontaminate.benchmark_blocks(queries.table(spark, data_dir, "benchmark"))
    return docs.where(decontaminate.find_leaks(F.col("text"), blocks)["n_hit"] == 0)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, token ids, their number, and whether they decode to the text's exact bytes."""
    ranks = bpe.read_ranks(queries.tokenizer_dir())
    encoded = docs.select("doc_id", "text", bpe.round_trip(F.col("text"), ranks).alias("tokens"))
    exact = F.col("tokens.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "tokens.ids", F.size("tokens.ids").cast("long").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is a table in the shared folder."""
    docs = queries.table(spark, data_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
