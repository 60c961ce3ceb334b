"""A cleaning pipeline for training documents.

Toxic documents go, one document of each group of near copies stays, secrets
are masked, and what is left is packed into training sequences.  Each stage
reads what the one before has written.

Stages treat odd rows alike: null texts count as empty, rows without a
``doc_id`` cannot be matched with others and stay, rows repeated under one
``doc_id`` are one document from the second stage on, and empty tables pass
through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_topology.llm import jobs
from spark_topology.llm.packing import pack_documents
from spark_topology.llm.secrets import find_secrets, masked
from spark_topology.llm.simhash import group_near_duplicates
from spark_topology.llm.toxicity import score_toxicity
from spark_topology.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the rejection score."""
    tagger = jobs.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs.select(COLUMNS), tagger).filter(F.col("toxicity") < jobs.TOXIC_FROM).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = group_near_duplicates(docs, words=3, radius=2)
    copies = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    rest = docs.select(COLUMNS).join(copies, "doc_id", "left_anti")
    return rest.filter("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(rest.filter("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mask."""
    text = masked(F.col("text"), F.col("secrets"))
    found = find_secrets(docs.select(COLUMNS)).withColumn("text", text)
    length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length.cast("bigint")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their place in the training sequences."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
