"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.session import materialize


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, most_bytes: int = 256_000_000) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents with a text, of at most ``most_bytes`` in all.

    The sample is fixed by the hashes of the doc_ids, so a rerun fits the same
    model. Only ids pass through the top-k, never texts. Texts are whole; one
    of more than a hundredth of ``most_bytes`` is left out, so that a few very
    long ones never fill the sample.
    """
    chosen = (labels.select("doc_id", "label").where("doc_id is not null and label is not null")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    short = docs.select("doc_id", "text").where(F.octet_length("text") <= most_bytes // 100)
    found = materialize(short.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"), "labelled-sample")
    # At most ``rows`` numbers are added up here, without their texts.
    sizes = found.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    so_far = F.sum("bytes").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    kept = sizes.withColumn("so_far", so_far).where(F.col("so_far") <= most_bytes).select("doc_id")
    return found.join(F.broadcast(kept), "doc_id").select("doc_id", "text", "label")
