"""Packing of tokenized documents into sequences of fixed length.

Documents are tokenized in Spark tasks. Their pieces are dealt into groups of
bounded size, longest first, and each group is packed on its own by best fit:
a piece goes into the open sequence that it fills best. Open sequences are
kept by free space, with one bit per amount of space, so the best fit is the
lowest set bit at or above the piece's length. The number of open sequences
is fixed; when one too many is open, the fullest is closed.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.hashing import byte_texts
from ordersieve.llm.workers import leaves_no_memory
from ordersieve.session import materialize

CACHED_WORDS = 500_000
_encoders: dict[str, WordEncoder] = {}

#: Signs between a letter or digit and white space.
_LAST_SIGNS = re.compile(rb"(?<=[a-z0-9])([.,;:!?|#$%&*]+)(?=[ \n])")


def _words(text: bytes) -> list[bytes]:
    """Words in lower case, the signs at their ends apart, so that fewer of them differ."""
    if b"<|" in text:  # could be a special token's string, which has its case and signs
        return text.split()
    return _LAST_SIGNS.sub(rb" \1", text.lower()).split()


class WordEncoder:
    """Token ids of texts, with each distinct word encoded once and kept for later texts.

    For tokenizers that ignore case and never join characters across white
    space, or letters and signs. Ids are unsigned little-endian 32-bit integers.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        # A word of letters mostly ends with its one word-end token, so many can share a call.
        plain = [i for i, t in enumerate(texts) if t.isalpha()] if self.ends_word.any() else []
        rest = set(range(len(words))).difference(plain)
        lines = [plain[at:at + 1000] for at in range(0, len(plain), 1000)]
        joined = [" ".join(texts[i] for i in line) for line in lines]
        for line, encoded in zip(lines, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            flat = self._flat([encoded])
            ends = np.flatnonzero(self.ends_word[flat]) + 1
            if len(ends) == len(line):
                self._keep([words[i] for i in line], flat, ends.tolist())
            else:  # Some letters become several signs, such as the first of 'İstanbul' in lower case.
                rest.update(line)
        rest = sorted(rest)
        encoded = self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)
        self._keep([words[i] for i in rest], self._flat(encoded), list(accumulate(len(e) for e in encoded)))

    @staticmethod
    def _flat(encoded: list) -> np.ndarray:
        return np.fromiter(chain.from_iterable(e.ids for e in encoded), "<u4")

    def _keep(self, words: list[bytes], flat: np.ndarray, ends: list[int]) -> None:
        data = flat.tobytes()
        self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(words, [0, *ends], ends))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [_words(text) for text in texts]
        words = set().union(*split)
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known.clear()
        self._learn(list(words.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encode_texts(texts: list[bytes], tokenizer_file: str) -> list[bytes]:
    """Token ids of each text; a worker keeps one encoder per tokenizer."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file].encode(texts)


def _pieces(tokenizer_file: str, end_id: int, length: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = []
                encoded = encode_texts([t or b"" for t in byte_texts(part.column(1))], tokenizer_file)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded):
                    ids += end
                    for i, start in enumerate(range(0, len(ids), 4 * length)):
                        piece = ids[start:start + 4 * length]
                        rows.append((doc_id, i, start // 4, len(piece) // 4, zlib.crc32(piece), piece))
                columns = list(zip(*rows))
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                   pa.int64()))]
                ids = pa.array(columns[5] if with_ids else [None] * len(rows), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*arrays, ids], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
        if tokenizer_file in _encoders:
            _encoders[tokenizer_file].known.clear()
    return run


def best_fit(lengths: list[int], capacity: int, open_bins: int) -> tuple[list[int], list[int]]:
    """(bin, offset) of each item, packed in the order given."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    occupied, n_open, n_bins = 0, 0, 0
    bins, offsets = [], []
    for length in lengths:
        fitting = occupied >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                occupied ^= 1 << space
            n_open -= 1
        else:
            space, chosen = capacity, n_bins
            n_bins += 1
        bins.append(chosen)
        offsets.append(capacity - space)
        if space > length:
            by_space[space - length].append(chosen)
            occupied |= 1 << (space - length)
            n_open += 1
        if n_open > open_bins:
            fullest = (occupied & -occupied).bit_length() - 1
            by_space[fullest].pop()
            if not by_space[fullest]:
                occupied ^= 1 << fullest
            n_open -= 1
    return bins, offsets


def _pack_group(capacity: int, open_bins: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = best_fit(frame["length"].tolist(), capacity, open_bins)
        group = int(frame["group"].iloc[0])
        return frame.drop(columns="group").assign(sequence_id=(group << 32) + np.array(bins, np.int64), offset=offsets)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, *, length: int = 4096, end_id: int = 1,
                   open_bins: int = 2048, group_pieces: int = 8192, with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset.

    A document is its token ids and ``end_id``. Only documents longer than
    ``length`` are cut, into pieces of that length, the last one shorter.
    Pieces with equal sequence_id lie gapless from offset 0. ids holds the
    piece's ids as little-endian 32-bit integers, or null without
    ``with_ids``. ``tokenizer_file`` must be readable at that path on every
    machine.

    Only doc_id and text are read. A null or empty text is ``end_id`` alone;
    repeated rows are packed once each, also those with a null doc_id.
    """
    docs = docs.select("doc_id", "text")
    kind = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")
    pieces = materialize(docs.mapInArrow(_pieces(tokenizer_file, end_id, length, with_ids), kind).withColumn(
        "row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    # Only lengths are packed, so a group is small however long its documents are.
    packed = pieces.drop("ids").withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("group").applyInPandas(
        _pack_group(length, open_bins), kind.replace(", ids binary", "") + ", row bigint, sequence_id bigint, offset bigint")
    ids = packed.join(pieces.select("row", "ids"), "row") if with_ids else packed.withColumn("ids", F.lit(None).cast("binary"))
    return ids.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")
