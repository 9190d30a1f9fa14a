"""From raw documents to token files: the stages of a training corpus.

Each stage takes what the one before it kept. ``run`` writes every stage's result to the
shared folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm import jobs
from motorlens.llm.decontamination import find_leaks
from motorlens.llm.minhash_dedup import near_duplicate_groups
from motorlens.llm.source_mixing import mix_sources
from motorlens.llm.token_files import token_checksums, tokenized_documents
from motorlens.llm.toxicity import score_toxicity
from motorlens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = jobs.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < jobs.TOXIC_AT).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 0.8 of its five-word shingles."""
    groups = near_duplicate_groups(docs, threshold=Fraction(8, 10))
    return docs.join(groups.where(~F.col("kept")).select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics follow flattened shares."""
    return mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; returns each one's position, length and checksum."""
    return token_checksums(tokenized_documents(docs, jobs.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
