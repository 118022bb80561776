"""A training corpus in five steps: toxicity, shared lines, near-duplicates, benchmark passages, packing.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersieve.llm.decontaminate import decontaminate
from ordersieve.llm.jobs import TOXIC, tokenizer_file, training_labels
from ordersieve.llm.line_dedup import remove_shared_lines
from ordersieve.llm.near_dedup import near_duplicates
from ordersieve.llm.packing import pack_documents
from ordersieve.llm.toxicity import score_toxicity
from ordersieve.session import materialize
from ordersieve.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scores = score_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _without(docs, scores.where(scores["score"] >= TOXIC))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines repeated from earlier ones; those left without any words go.

    A document that had no words before stays. n_chars follows the new text.
    """
    left = remove_shared_lines(docs)
    kept = left.where("n_removed = 0 or text rlike '[^ \\t-\\r]'")
    return kept.selectExpr(*("CASE WHEN n_removed = 0 THEN n_chars ELSE length(text) END AS n_chars"
                             if c == "n_chars" else f"`{c}`" for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose members share four fifths of their shingles."""
    return _without(docs, near_duplicates(docs, percent=80, bands=12).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a 10-word window of a benchmark item."""
    return _without(docs, decontaminate(docs, read_table(spark, data_dir, "benchmark")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, placed in training sequences of 4096."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
