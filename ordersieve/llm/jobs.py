"""Jobs over a folder of Parquet tables: documents, labels, benchmark, embeddings and pages.

Every job is ``job(spark, data_dir) -> DataFrame`` and reads its tables whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.byte_pairs import decode_documents, encode_documents
from ordersieve.llm.decontaminate import decontaminate
from ordersieve.llm.embedding_dedup import near_duplicate_vectors
from ordersieve.llm.language_id import identify_language
from ordersieve.llm.line_dedup import remove_shared_lines
from ordersieve.llm.near_dedup import near_duplicates
from ordersieve.llm.packing import pack_documents
from ordersieve.llm.quality import score_quality
from ordersieve.llm.substring_dedup import remove_repeated_passages
from ordersieve.llm.toxicity import score_toxicity
from ordersieve.llm.warc import read_archives, write_archives
from ordersieve.sources.tables import read_table

GOOD_QUALITY = 0.3
TOXIC = 0.5


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """(doc_id, label) outside the held-out fifth of the documents."""
    return (read_table(spark, data_dir, "labels").where(_fold(5) != 0)
            .select("doc_id", F.col(column).alias("label")))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside 10-word windows of benchmark items, and a digest of those items."""
    found = decontaminate(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are 85 % alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned outside the held-out fold."""
    scores = score_quality(read_table(spark, data_dir, "documents"), training_labels(spark, data_dir, "quality"))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned outside the held-out fold."""
    scores = score_toxicity(read_table(spark, data_dir, "documents"), training_labels(spark, data_dir, "toxic"))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document holds, as a digest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 4096."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), with_ids=False).drop("ids")


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines they share, in order, with an earlier one."""
    return remove_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    labels = docs.where(_fold(3) != 1).select("doc_id", F.col("lang").alias("label"))
    return identify_language(docs, labels).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair tokens of each document and the text that they decode to, as digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    coded = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
