"""Jobs over a folder of tables: each takes a session and the folder and returns its result.

Tokenizer files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .chat_format import format_conversations, formatting_digest
from .nearest_vectors import nearest_vectors
from .packing import pack_documents
from .piece_codec import decode_pieces, encode_pieces
from .repeated_passages import remove_repeated_passages
from .secrets import find_secrets, spans_text
from .simhash import group_near_duplicates
from .token_alignment import align_tokens
from .token_files import read_token_files, token_checksums, write_token_files
from .toxicity import Tagger, score_toxicity, train_tagger
from .vector_links import link_vectors
from .warc import audit_replicas, write_warc

END_OF_DOCUMENT = 2
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents as token files and returns each document's place and checksum read from them."""
    path = run_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_checksums(read_token_files(spark, path))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth vector."""
    found = nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).drop("tokens")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether decoding them gives the text back."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    path, model = run_folder(spark, "piece-ids"), tokenizer_file("piece_bpe_32k.model")
    encode_pieces(documents, model).write.parquet(path)
    decoded = decode_pieces(spark.read.parquet(path), model)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> Tagger:
    """A tagger from the labelled documents, without the third held out for checks."""
    learnt = labels.select("doc_id", "toxic").filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    return train_tagger(documents, learnt)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, and which of them were held out from learning."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, learn_toxicity(documents, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxic_spans",
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """Writes conversations as marked text with loss flags and returns digests of what can be read back."""
    spark = conversations.sparkSession
    path = run_folder(spark, "chats")
    format_conversations(conversations).write.parquet(path)
    return formatting_digest(spark.read.parquet(path))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return group_near_duplicates(_table(spark, folder, "documents"), words=3, radius=2)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts per known form, and all spans."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    many = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(many, ("assign", "access", "hex")),
        F.sha2(spans_text(known), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )


def audit_archives(pages: DataFrame, replica: DataFrame) -> DataFrame:
    """Writes both tables of pages as WARC archives and returns where the second differs from the first."""
    spark = pages.sparkSession
    root = run_folder(spark, "archives")
    write_warc(pages, f"{root}/first")
    write_warc(replica, f"{root}/second")
    return audit_replicas(spark, f"{root}/first", f"{root}/second")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return link_vectors(_table(spark, folder, "embeddings"), threshold=0.95)


def strip_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 20 words or more that an earlier place already holds."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def align_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in all documents."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
