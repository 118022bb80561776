"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` words. A window can only
occur where its rarest shingle occurs, so that one shingle, its necessary
prefix, is looked up in the documents. Its position fixes where the window
would start; starts outside the document are dropped by the length and
position bounds, and the rest are compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.hashing import LOWER, Lookup, byte_set, byte_texts, window_hashes, word_hashes
from ordersieve.llm.workers import leaves_no_memory

#: Words of lower-case letters, digits and non-ASCII characters.
IN_WORD = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
SHINGLE = 3


def _words(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").translate(LOWER), IN_WORD)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    return words if size == 1 else window_hashes(words, size)


@dataclass
class _Windows:
    """Windows of equal length: their words (one row each) and the item each comes from."""

    words: np.ndarray
    items: np.ndarray

    @property
    def shingle(self) -> int:
        return min(SHINGLE, self.words.shape[1])

    def shingles(self) -> np.ndarray:
        """Shingle hashes, one row per window."""
        return np.stack([_shingles(row, self.shingle) for row in self.words])


def _windows_of(rows: list, window: int) -> list[_Windows]:
    by_length: dict[int, tuple[list, list]] = {}
    for item, text in rows:
        words = _words(text.encode())
        size = min(window, len(words))
        if size:
            spans = np.lib.stride_tricks.sliding_window_view(words, size)
            found = by_length.setdefault(size, ([], []))
            found[0].append(spans)
            found[1].extend([item] * len(spans))
    return [_Windows(np.concatenate(w), np.array(i, object)) for w, i in by_length.values()]


def _count_shingles(lookups: dict[int, Lookup]):
    """Occurrences in the documents of each looked-up shingle, summed per task."""
    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {size: np.zeros(len(look.keys), np.int64) for size, look in lookups.items()}
        for batch in batches:
            for text in byte_texts(batch.column(0)):
                words = _words(text)
                for size, look in lookups.items():
                    counts[size] += np.bincount(look.find(_shingles(words, size))[1], minlength=len(look.keys))
        for size, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), size, np.int32)), pa.array(seen),
                                              pa.array(n[seen])], ["size", "shingle", "n"])
    return run


def _find_windows(groups: list[_Windows], rarity: dict[int, np.ndarray], lookups: dict[int, Lookup]):
    prepared = []
    for group in groups:
        shingles, look = group.shingles(), lookups[group.shingle]
        ranks = rarity[group.shingle][np.searchsorted(look.keys, shingles)]
        offset = ranks.argmin(axis=1)
        prefix = shingles[np.arange(len(shingles)), offset]
        order = np.argsort(prefix, kind="stable")
        prepared.append((group.words[order], group.items[order], offset[order], prefix[order], Lookup(prefix),
                         group.shingle))

    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans, items = [], [], []
            for text in byte_texts(batch.column(2)):
                words = _words(text)
                by_size = {size: _shingles(words, size) for size in lookups}
                hit, named = [], set()
                for window, item, offset, prefix, look, size in prepared:
                    at, key = look.find(by_size[size])
                    if not len(at):
                        continue
                    first = np.searchsorted(prefix, look.keys[key])
                    n = np.searchsorted(prefix, look.keys[key], "right") - first
                    which = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                    start = np.repeat(at, n) - offset[which]
                    length = window.shape[1]
                    fits = (start >= 0) & (start + length <= len(words))
                    start, which = start[fits], which[fits]
                    for j in range(length):
                        same = words[start + j] == window[which, j]
                        start, which = start[same], which[same]
                    hit += [(s, s + length) for s in np.unique(start).tolist()]
                    named.update(item[which].tolist())
                n_words.append(len(words))
                spans.append(np.array(hit, np.int32).tobytes())
                items.append(sorted(named))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(spans, pa.binary()),
                 pa.array(items, pa.list_(pa.string()))], ["row_key", "doc_id", "n_words", "spans", "items"])
    return run


def _covered(spans: pd.Series) -> pd.Series:
    """Number of words inside any of the (start, end) spans."""
    def count(blocks) -> int:
        pairs = np.frombuffer(b"".join(blocks), np.int32).reshape(-1, 2)
        if not len(pairs):
            return 0
        edges = np.zeros(pairs.max() + 1, np.int64)
        np.add.at(edges, pairs[:, 0], 1)
        np.add.at(edges, pairs[:, 1], -1)
        return int((np.cumsum(edges) > 0).sum())
    return spans.map(count)


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, block_items: int = 20_000,
                  block_bytes: int = 50_000_000) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items, contaminated.

    n_hit counts the words inside any occurrence of an item's window of
    ``window`` consecutive words (an item of fewer words is one window), and
    items names the items with such windows. The benchmark is a stated set of
    queries: it is read in blocks of about ``block_items`` items or ``block_bytes``
    of text, whichever is less. A block is the only part ever sent to all tasks,
    and each is searched in all documents.

    Only doc_id, text and item_id, text are read. A null text has no words;
    items without an item_id or text are ignored; equal (doc_id, text) rows
    count once; without items nothing is contaminated.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, math.ceil(size["items"] / block_items), math.ceil(size["bytes"] / block_bytes))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        groups = _windows_of([tuple(r) for r in rows], window)
        shingles: dict[int, list] = {}
        for group in groups:
            shingles.setdefault(group.shingle, []).append(group.shingles().ravel())
        lookups = {size: Lookup(np.concatenate(s)) for size, s in shingles.items()}
        rarity = {size: np.zeros(len(look.keys), np.int64) for size, look in lookups.items()}
        if lookups:
            counts = texts.select("text").mapInArrow(_count_shingles(lookups), "size int, shingle bigint, n bigint")
            for size, shingle, n in counts.groupBy("size", "shingle").agg(F.sum("n")).collect():
                rarity[size][shingle] = n
        part = texts.mapInArrow(_find_windows(groups, rarity, lookups),
                                "row_key bigint, doc_id bigint, n_words bigint, spans binary, items array<string>")
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("row_key", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_list("spans").alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return merged.select("doc_id", "n_words", F.pandas_udf(_covered, "bigint")("spans").alias("n_hit"), "items").select(
        "*", (F.col("n_hit") > 0).alias("contaminated"))
