"""Spelling variants: words one edit apart, each led to its most frequent form.

Words one insertion, deletion or replacement apart agree on the first half of
the shorter one or on the rest of it. Words are sorted by such a half and laid
out as padded matrices of code points. Blocks of rows are compared densely,
every row with every other: two words are near when their common prefix and
suffix together reach the longer length less one. Halves that very many words
share are cut into tiles, pairs of blocks that go to different tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.hashing import LOWER, byte_texts
from ordersieve.session import materialize

#: Runs of A-Z, a-z and the characters U+00C0 to U+00FF, in UTF-8.
WORD = re.compile(rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])++")
BLOCK_ROWS = 128
TILE_ROWS = 4096


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter[bytes] = Counter()
        for text in byte_texts(batch.column(0)):
            found.update(WORD.findall((text or b"").translate(LOWER)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): the runs of letters in all texts, A-Z in lower case."""
    return (docs.select("text").mapInArrow(_count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _matrix(words: list[bytes], pad: int) -> np.ndarray:
    """One row of code points per word, padded at the end. Code points are one byte each."""
    width = max(map(len, words))
    return np.frombuffer(b"".join(w.ljust(width, bytes([pad])) for w in words), np.uint8).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of every row of one matrix with every row of the other."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.int32)
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y
        if not same.any():
            break
        length += same
    return length


class _Block:
    def __init__(self, words: list[bytes], keys: list[int], sides: list[int]):
        self.words, self.keys, self.sides = words, np.array(keys), np.array(sides)
        self.lengths = np.array([len(w) for w in words])
        backwards = [w[::-1] for w in words]
        # Different padding on the two sides of a comparison never matches.
        self.rows = _matrix(words, 0), _matrix(backwards, 0)
        self.columns = _matrix(words, 1), _matrix(backwards, 1)


def near_pairs(one: _Block, other: _Block, shorter: np.ndarray, by_suffix: np.ndarray) -> Iterator[tuple[int, int]]:
    """Rows of two blocks that share a key and are one edit apart.

    ``shorter`` and ``by_suffix`` describe the keys of the first block's rows.
    A pair counts only under the key of its shorter length, and under its
    common rest only when the first halves differ, so it is found once.
    """
    prefix = _common(one.rows[0], other.columns[0])
    suffix = _common(one.rows[1], other.columns[1])
    a, b = one.lengths[:, None], other.lengths
    near = ((one.keys[:, None] == other.keys) & (np.minimum(a, b) == shorter[:, None]) & (np.abs(a - b) <= 1)
            & (prefix + suffix >= np.maximum(a, b) - 1)
            & ~(by_suffix[:, None] & (prefix >= shorter[:, None] // 2))
            & ((one.sides[:, None] != other.sides) | (one.sides[:, None] == 2)))
    if one is other:
        near &= np.arange(len(a))[:, None] < np.arange(len(b))
    return zip(*(x.tolist() for x in np.nonzero(near)))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs among rows sorted by key; only the blocks of the key at hand are held."""
    held: list[tuple[_Block, np.ndarray, np.ndarray]] = []
    waiting: list[tuple] = []
    key, number = None, 0
    found: list[tuple[str, str]] = []

    def close_block() -> None:
        words, keys, sides, shorter, kinds = zip(*waiting)
        block = _Block(words, keys, sides), np.array(shorter), np.array(kinds) == "s"
        waiting.clear()
        held[:] = [h for h in held if h[0].keys[-1] >= block[0].keys[0]]
        held.append(block)
        for earlier, short, suffixed in held:
            found.extend((earlier.words[i].decode("latin-1"), block[0].words[j].decode("latin-1"))
                         for i, j in near_pairs(earlier, block[0], short, suffixed))

    def taken() -> pa.RecordBatch:
        a, b = zip(*found) if found else ((), ())
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(a, pa.string()), pa.array(b, pa.string())], ["a", "b"])

    for batch in batches:
        columns = batch.to_pydict()
        for word, side, *this in zip(*(columns[c] for c in ("word", "side", "shorter", "kind", "half", "tile"))):
            if this != key:
                # Words of very different lengths would make a wide matrix.
                if waiting and this[0] != key[0]:
                    close_block()
                key, number = this, number + 1
            waiting.append((word.encode("latin-1"), number, side, this[0], this[1]))
            if len(waiting) == BLOCK_ROWS:
                close_block()
        yield taken()
    if waiting:
        close_block()
        yield taken()


def words_one_edit_apart(words: DataFrame, least_length: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(a, b), once per pair of the distinct words that differ by one edit; all have ``least_length`` or more.

    A task compares at most about ``tile_rows`` words of one half with as many others.
    """
    size = F.length("word")
    keys = words.select("word", F.explode(F.array(size, size - 1)).alias("shorter")).where(F.col("shorter") >= least_length)
    keys = keys.select("word", "shorter", F.explode(F.array(
        F.struct(F.lit("p").alias("kind"), F.expr("left(word, shorter div 2)").alias("half")),
        F.struct(F.lit("s").alias("kind"), F.expr("right(word, shorter - shorter div 2)").alias("half")))).alias("k")
    ).select("word", "shorter", "k.kind", "k.half")
    key = ["shorter", "kind", "half"]
    many = keys.groupBy(*key).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("blocks")).where("blocks > 1")
    blocked = keys.join(many, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    # A tile (i, j) compares block i with block j; in the tiles (i, i) all rows are on side 2.
    tiled = blocked.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "word", *key, (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("tile"),
        F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"))
    ordered = tiled.repartition(*key, "tile").sortWithinPartitions(*key, "tile")
    return ordered.mapInArrow(_compare, "a string, b string")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms, doubling the steps every round."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, *, least_length: int = 5, least_count: int = 3, factor: int = 2) -> DataFrame:
    """One row per frequent word: word, n, n_near, form, form_n, root.

    A word is a maximal run of Latin letters with A-Z in lower case, at least
    ``least_length`` code points long and met ``least_count`` times. n_near
    counts the words one inserted, deleted or replaced code point away. The
    form is the most frequent of them (of equal ones the first in code-point
    order) if it is ``factor`` times as frequent as the word, else null. The
    root is the last of the forms that follow each other from the word; a
    word without a form is its own root.

    Only the text column is read. Null and empty texts hold no words, and
    repeated rows count each time.
    """
    words = materialize(count_words(docs).where((F.col("n") >= least_count) & (F.length("word") >= least_length)), "words")
    pairs = materialize(words_one_edit_apart(words, least_length), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b").groupBy("a").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    led = F.col("best.less") <= -factor * F.col("n")
    found = materialize(words.join(near.withColumnRenamed("a", "word"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, F.col("best.b")).alias("form"), F.when(led, -F.col("best.less")).alias("form_n")), "word-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
