"""Removal of long word sequences that already occur in an earlier document.

Every window of ``window`` words has a rolling (Rabin-Karp) hash. Equal
windows also have equal smallest shingles, their anchor, and a document has
only about one anchor per 20 words. So anchors are counted first, and only
windows whose anchor occurs in several documents are counted themselves.
Covered words merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.llm.hashing import NOT_SPACE, byte_texts, window_hashes, word_hashes, word_spans
from ordersieve.session import materialize

ANCHOR_WORDS = 8
#: Windows that a task holds at once to find the copies among its own documents.
BLOCK_WINDOWS = 1_000_000


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For every window, the smallest hash among its shingles."""
    size = min(ANCHOR_WORDS, window)
    least, width, target = window_hashes(words, size), 1, window - size + 1
    while width < target and len(least):
        step = min(width, target - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_anchors(word_hashes(t or b"", NOT_SPACE), window)).view(np.int64)
                     for t in byte_texts(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))],
                                             ["row_key", "doc_id", "anchors"])
    return run


def _runs(positions: np.ndarray, window: int) -> np.ndarray:
    """Sorted window starts as maximal covered (start, end) word intervals, flattened."""
    if not len(positions):
        return np.empty(0, np.int64)
    breaks = np.flatnonzero(np.diff(positions) > window)
    starts = positions[np.concatenate([[0], breaks + 1])]
    ends = positions[np.concatenate([breaks, [len(positions) - 1]])] + window
    return np.stack([starts, ends], axis=1).ravel()


def _shared_windows(window: int):
    """Windows worth counting, once per block of documents.

    Within a block the earliest document speaks for all copies of a window:
    its windows are emitted with their hash, while those of later documents
    are known to be repeats and are emitted as finished intervals. A window in
    a third of all documents thus sends one row per block, not per document.
    """
    def flush(held: list) -> pa.RecordBatch:
        held.sort(key=lambda x: x[1])
        hashes = np.concatenate([h for _, _, h, _ in held])
        at = np.concatenate([p for _, _, _, p in held])
        doc = np.repeat(np.arange(len(held)), [len(h) for _, _, h, _ in held])
        ids = np.array([x[1] for x in held])
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        first_doc = ids[doc[order[np.flatnonzero(new)]]][np.cumsum(new) - 1]
        repeat = np.zeros(len(hashes), bool)
        repeat[order] = ids[doc[order]] > first_doc
        keys = np.array([x[0] for x in held])
        edges = np.searchsorted(doc, np.arange(len(held) + 1))
        done = [_runs(at[a:b][repeat[a:b]], window) for a, b in zip(edges[:-1], edges[1:])]
        with_runs = [i for i, r in enumerate(done) if len(r)]
        open_ = np.flatnonzero(~repeat)
        n, m = len(open_), len(with_runs)
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([hashes[open_].view(np.int64), keys[with_runs]])),
            pa.array(np.concatenate([keys[doc[open_]], keys[with_runs]])),
            pa.array(np.concatenate([ids[doc[open_]], ids[with_runs]])),
            pa.array(np.concatenate([at[open_], np.zeros(m, np.int64)]).astype(np.int32)),
            pa.array([None] * n + [done[i] for i in with_runs], pa.list_(pa.int64())),
        ], ["hash", "row_key", "doc_id", "at", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for key, doc_id, text, shared in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                 byte_texts(batch.column(2)), batch.column(3)):
                words = word_hashes(text or b"", NOT_SPACE)
                anchors = np.asarray(shared.values).view(np.uint64)
                at = np.flatnonzero(np.isin(window_anchors(words, window), anchors))
                if len(at):
                    held.append((key, doc_id, window_hashes(words, window)[at], at))
                    size += len(at)
                if size >= BLOCK_WINDOWS:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept_texts = [], [], []
            for text, starts, runs in zip(byte_texts(batch.column(1)), batch.column(2), batch.column(3)):
                data = text or b""
                first, last = word_spans(np.frombuffer(data, np.uint8), NOT_SPACE)
                edges = np.zeros(len(first) + 1, np.int64)
                if starts.is_valid:
                    at = np.asarray(starts.values)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                if runs.is_valid:
                    pairs = np.asarray(runs.values).reshape(-1, 2)
                    np.add.at(edges, pairs[:, 0], 1)
                    np.add.at(edges, pairs[:, 1], -1)
                keep = np.cumsum(edges[:-1]) == 0
                n_words.append(len(first))
                n_removed.append(int(len(first) - keep.sum()))
                words = data.split()
                kept_texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept_texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """One row per row of docs: doc_id, n_words, n_removed, kept_text.

    A word is removed when a window of ``window`` words that covers it also
    starts in a document with a smaller doc_id; windows are judged on the
    input, not on what is left. kept_text joins the other words by one space.

    Only doc_id and text are read. A null text has no words; a shorter text
    has no window and stays whole; rows with a null doc_id have no place in
    the order, so they stay whole and remove nothing from others.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    ordered = texts.where("doc_id is not null")
    anchors = materialize(ordered.mapInArrow(_anchors(window), "row_key bigint, doc_id bigint, anchors array<bigint>")
                          .select("row_key", "doc_id", F.explode("anchors").alias("anchor")), "anchors")
    shared = materialize(anchors.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
                         .where("lo < hi").select("anchor"), "shared-anchors")
    by_doc = materialize(anchors.join(shared, "anchor").groupBy("row_key").agg(F.collect_set("anchor").alias("anchors")),
                         "document-anchors")
    counted = materialize(
        ordered.join(by_doc, "row_key").select("row_key", "doc_id", "text", "anchors")
        .mapInArrow(_shared_windows(window),
                    "hash bigint, row_key bigint, doc_id bigint, at int, runs array<bigint>"), "windows")
    first = F.min(F.when(F.col("runs").isNull(), F.col("doc_id"))).over(Window.partitionBy("hash"))
    repeats = (counted.withColumn("first", first).where("runs is not null or doc_id > first")
               .groupBy("row_key").agg(F.collect_list(F.when(F.col("runs").isNull(), F.col("at"))).alias("starts"),
                                       F.flatten(F.collect_list("runs")).alias("runs")))
    return (texts.join(repeats, "row_key", "left").select("doc_id", "text", "starts", "runs")
            .mapInArrow(_cut(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"))
