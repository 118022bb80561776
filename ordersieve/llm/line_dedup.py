"""Removal of lines that a document shares, in order, with an earlier one.

The first document that holds a line stands for all its holders. Each later
holder is aligned with it by patience diff, and the aligned common blocks are
deleted from the later document. A line in a third of all documents thus costs
one pair per holder. Where the line still stands in several documents, because
they hold it in another order than the first, the next of them take its place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.hashing import NOT_SPACE, byte_texts, span_hashes, word_hashes
from ordersieve.llm.workers import leaves_no_memory
from ordersieve.session import materialize


def patience_match(a: list[int], b: list[int], anchors: set[int],
                   keys_a: list[int] | None = None, keys_b: list[int] | None = None) -> list[int]:
    """Positions in b of the lines that a patience diff aligns with a.

    Lines of ``anchors`` that occur once on either side anchor the alignment:
    the longest run of them that is in order on both sides is kept, and the
    gaps between are aligned the same way. In a gap without such lines, the
    repeated ones anchor it, first with first, second with second. Equal lines
    next to a gap's ends always match. With ``keys_a`` and ``keys_b``, anchors
    are told by these keys of the lines, and lines with equal keys are equal.
    """
    keys_a, keys_b = keys_a or a, keys_b or b
    matched = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append(b0)
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append(b1)
        if a0 == a1 or b0 == b1:
            continue
        in_b = Counter(x for x in keys_b[b0:b1] if x in anchors)
        places = {}
        for i, x in enumerate(keys_a[a0:a1], a0):
            if x in in_b:
                places.setdefault(x, []).append(i)
        once = {x: at for x, at in places.items() if len(at) == in_b[x] == 1}
        left = {x: iter(at) for x, at in (once or places).items()}
        tails, ends, before = [], [], {}
        for j in range(b0, b1):
            i = next(left.get(keys_b[j], iter(())), None)
            if i is not None:
                k = bisect_left(tails, i)
                before[(i, j)] = ends[k - 1] if k else None
                tails[k:k + 1], ends[k:k + 1] = [i], [(i, j)]
        chain, last = [], ends[-1] if ends else None
        while last:
            chain.append(last)
            last = before[last]
        if not chain:
            continue
        corners = [(a0 - 1, b0 - 1), *reversed(chain), (a1, b1)]
        matched += [j for _, j in chain]
        todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(corners, corners[1:])]
    return sorted(matched)


def passage_keys(lines: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """Hash of the shortest run of lines from each line on that has ``min_words`` words, or 0.

    Blank lines start no run, and a short line none that ends in a long one,
    as the long line is a run of its own.
    """
    ends = np.cumsum(words)
    starts = np.arange(len(lines))
    last = np.searchsorted(ends, ends - words + min_words)
    known = np.flatnonzero((words > 0) & (last < len(lines)))
    known = known[(last[known] == starts[known]) | (words[last[known]] < min_words)]
    keys = np.zeros(len(lines), np.int64)
    keys[known] = span_hashes(lines.view(np.uint64), known, last[known] + 1).view(np.int64)
    return keys


def _lines(min_words: int):
    """Hash and number of words of each line, and the key of the passage that starts there."""
    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes, keys = [], [], []
            for text in byte_texts(batch.column(2)):
                data = text or b""
                words = word_hashes(data, NOT_SPACE)
                # Words before each line end, so that a line is a span of the document's words.
                counts = np.array([len(line.split()) for line in data.split(b"\n")])
                ends = np.cumsum(counts)
                hashes.append(span_hashes(words, ends - counts, ends).view(np.int64))
                sizes.append(counts)
                keys.append(passage_keys(hashes[-1], counts, min_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(x, pa.list_(pa.int64())) for x in (hashes, sizes, keys))],
                ["row_key", "doc_id", "lines", "words", "passages"])
    return run


def _align(min_words: int):
    """Lines to delete from the later document of each pair."""
    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deleted = []
            for first, lines, words in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                block, found = [], []
                # Lines that the later document lacks count as long, so that no shared run goes over them.
                size = dict(zip(lines, words))
                theirs, mine = (passage_keys(np.array(x, np.int64), np.array([size.get(i, min_words) for i in x]),
                                             min_words).tolist() for x in (first, lines))
                for j in [*patience_match(first, lines, set(mine) - {0}, theirs, mine), None]:
                    if block and (j is None or j > block[-1] + 1):
                        if sum(words[i] for i in block) >= min_words:
                            found += block
                        block = []
                    block.append(j)
                deleted.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deleted, pa.list_(pa.int32()))],
                                             ["row_key", "deleted"])
    return run


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_lines, n_removed, texts = [], [], []
        for text, deleted in zip(byte_texts(batch.column(1)), batch.column(2).to_pylist()):
            lines = [] if text is None else text.split(b"\n")
            gone = set(deleted or ())
            n_lines.append(len(lines))
            n_removed.append(len(gone))
            texts.append(b"\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string()), *batch.columns[3:]],
            ["doc_id", "n_lines", "n_removed", "text", *batch.schema.names[3:]])


def _deleted_lines(sequences: DataFrame, held: DataFrame, min_words: int) -> DataFrame:
    """(row_key, deleted): positions of the lines that each document shares with earlier ones."""
    earlier = sequences.select(F.col("row_key").alias("first"), F.col("lines").alias("first_lines"))
    later = sequences.select("row_key", "lines", "words")
    shared = held.groupBy("passage").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    standing = materialize(held.join(shared.select("passage"), "passage").withColumn("met", F.lit(False)), "shared-passages")
    found = held.sparkSession.createDataFrame([], "row_key bigint, deleted array<int>")
    turn = 0
    while True:
        # One first holder per passage and group. More groups each time, so that few turns are needed
        # even when many holders keep a passage.
        group = F.pmod(F.xxhash64("row_key"), F.lit(max(1, 2 ** (turn - 1))))
        last = standing.groupBy("passage").agg(F.max("doc_id").alias("last"))
        firsts = materialize(standing.where("not met").groupBy("passage", group.alias("group"))
                             .agg(F.min(F.struct("doc_id", "row_key")).alias("first")).join(last, "passage")
                             .where("first.doc_id < last").select("passage", "first"), "first-holders")
        if firsts.isEmpty():
            return found.groupBy("row_key").agg(F.array_distinct(F.flatten(F.collect_list("deleted"))).alias("deleted"))
        pairs = materialize(standing.join(firsts, "passage").where("doc_id > first.doc_id")
                            .select("row_key", F.col("first.row_key").alias("first")).distinct(), "pairs")
        deleted = materialize(
            pairs.join(earlier, "first").join(later, "row_key").select("row_key", "first_lines", "lines", "words")
            .mapInArrow(_align(min_words), "row_key bigint, deleted array<int>").where(F.size("deleted") > 0)
            .groupBy("row_key").agg(F.flatten(F.collect_set("deleted")).alias("deleted")), "deleted")
        found = found.unionByName(deleted)
        gone = deleted.select("row_key", F.explode("deleted").alias("at")).distinct()
        done = firsts.select("passage", F.col("first.row_key").alias("row_key"), F.lit(True).alias("done"))
        standing = materialize(
            standing.join(gone, ["row_key", "at"], "left_anti").join(done, ["passage", "row_key"], "left")
            .select("passage", "row_key", "doc_id", "at", (F.col("met") | F.col("done").isNotNull()).alias("met")),
            "shared-passages")
        turn += 1


def remove_shared_lines(docs: DataFrame, *, min_words: int = 10) -> DataFrame:
    """One row per row of docs: doc_id, n_lines, n_removed, text and docs' other columns.

    Two documents are aligned when they share a passage, which is a line or a
    run of shorter lines of at least ``min_words`` words together, and one of
    them is the first (smallest doc_id) to hold it. From the later one, aligned
    blocks of as many words are deleted; the first copy of every passage stays.
    Holders that keep the passage are aligned with the next of them, until each
    has met all earlier ones. Documents are always aligned as
    they came, with all their lines. Lines are equal when their words are.

    A null text stays null and an empty one stays empty; rows with a null
    doc_id are neither changed nor aligned. Other columns are passed on;
    those named n_lines or n_removed are replaced.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_removed")]
    key = F.xxhash64("doc_id", "text").alias("row_key")
    texts = docs.select(key, "doc_id", "text").where("doc_id is not null and text is not null")
    sequences = materialize(texts.mapInArrow(
        _lines(min_words),
        "row_key bigint, doc_id bigint, lines array<bigint>, words array<bigint>, passages array<bigint>")
        .dropDuplicates(["row_key"]), "lines")
    held = sequences.select("row_key", "doc_id", F.posexplode("passages").alias("at", "passage")).where("passage <> 0")
    deleted = _deleted_lines(sequences, held, min_words)
    rest = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    return (docs.select(key, "doc_id", "text", *others).join(deleted, "row_key", "left")
            .select("doc_id", "text", "deleted", *others)
            .mapInArrow(_delete, f"doc_id bigint, n_lines bigint, n_removed bigint, text string{rest}"))
