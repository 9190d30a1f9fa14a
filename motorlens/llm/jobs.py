"""The training-data jobs over a dataset folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.decontamination import find_leaks
from motorlens.llm.html_extract import extract_main_text
from motorlens.llm.importance_sampling import resample_towards
from motorlens.llm.license_scan import scan_licenses
from motorlens.llm.minhash_dedup import near_duplicate_groups
from motorlens.llm.repeated_passages import without_repeats
from motorlens.llm.source_mixing import DIMENSIONS, mix_sources
from motorlens.llm.token_alignment import align_tokens
from motorlens.llm.token_files import token_checksums, tokenized_documents
from motorlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from motorlens.llm.vector_dedup import linked_vectors
from motorlens.llm.warc_archive import archived_pages

TOXIC_AT = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents that are not held out."""
    return fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document: exact phrases counted and placed, all labels,
    and the confidence of the clearest detection."""
    found = scan_licenses(_table(spark, folder, "documents"))
    phrases = F.filter("found", lambda x: x["phrase"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda x: x["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda x: x["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["confidence"])), F.lit(0.0)).alias("score"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents whose sources, languages and topics follow flattened shares,
    with the target and the expected share of each row's source, language and topic."""
    chosen = mix_sources(_table(spark, folder, "documents"))
    shares = [F.col(f"mix_{d}_{kind}").alias(f"{d}_{kind}") for d in DIMENSIONS for kind in ("target", "reached")]
    return chosen.select("doc_id", "source", "lang", F.col("mix_topic").alias("topic"), F.col("mix_weight").alias("target_share"), F.col("mix_probability").alias("probability"), *shares)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from the WARC archive that the job writes."""
    return archived_pages(_table(spark, folder, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicate_groups(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, from labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_AT).cast("int").alias("predicted"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in the token files that the job writes."""
    return token_checksums(tokenized_documents(_table(spark, folder, "documents"), default_tokenizer()))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and group of near duplicates, and whether it is the one to keep."""
    return linked_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the place of those drawn."""
    return resample_towards(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages found elsewhere too, and a digest of
    the words that are left."""
    left = without_repeats(_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between the ids that two tokenizers give every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_tokens(_table(spark, folder, "documents"), default_tokenizer(), pieces, digest=True)
    return aligned.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})
