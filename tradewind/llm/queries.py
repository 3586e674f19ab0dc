"""Text-preparation queries over a folder of tables; each takes ``(spark, data folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import bpe, decontaminate, extract, language, near_duplicates, ngram_lm, quality, shards, toxicity
from tradewind.llm.exact_duplicates import exact_duplicates
from tradewind.llm.samples import id_remainder, label_per_document
from tradewind.session import export_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_dir() -> str:
    """Folder of the tokenizers' rank files, named by the environment."""
    return os.environ["TOKENIZER_DIR"]


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words those cover."""
    blocks = decontaminate.benchmark_blocks(table(spark, data_dir, "benchmark"))
    docs = table(spark, data_dir, "documents").select("doc_id", decontaminate.find_leaks(F.col("text"), blocks).alias("leaks"))
    return docs.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("leaks.items"), ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and digests of them and of the text they decode to."""
    ranks = bpe.read_ranks(tokenizer_dir())
    encoded = table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("tokens"))
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens.ids", " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by id, is never learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = language.fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual each document's word pairs are in the whole corpus."""
    return ngram_lm.score_documents(table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and the sentences behind it; a third of the labels, by id, is never learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    labels = label_per_document(table(spark, data_dir, "labels").where(~held_out), "toxic")
    model = toxicity.fit_toxicity_model(docs, labels)
    judged = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("found"))
    return judged.select(
        "doc_id", "held_out", "found.score", F.col("found.toxic").cast("int").alias("predicted"), "found.offending"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", extract.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels, by id, is never learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = label_per_document(table(spark, data_dir, "labels").where(~held_out), "quality")
    model = quality.fit_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_shards(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """Shards of near equal bytes for all documents, and each document's place in its shard."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    records = records.withColumn("virtual_slot", shards.virtual_slot(F.col("doc_id"), F.col("text_crc32")))
    folder = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    slots = shards.kept_slot_map(records, count, f"{export_root(spark)}/slot-maps/{folder}")
    placed = shards.sharded(records, slots, "doc_id", "text_crc32")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))
