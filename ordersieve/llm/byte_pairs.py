"""Byte-pair encoding in linear time, and its decoding.

A word's tokens are found without replaying its merges. An Aho-Corasick
automaton names the longest token at every position of the word. The encoder
takes it, goes back to a shorter token or an earlier position where it must,
and keeps only neighbours that merging would leave apart. Whether two tokens
stay apart depends on them alone, so a table holds the answer for each pair.
A sequence whose neighbours all stay apart is the one that merging gives.

Decoding copies each token's bytes from one buffer by a table of offsets.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from ordersieve.llm.hashing import byte_texts
from ordersieve.llm.workers import leaves_no_memory

#: Up to here all Unicode versions agree on letters and numbers; texts with later characters are split by the library.
_AGREED = 0x0557
_LATER = re.compile(r"[^\x00-\u0557]")


def _characters(kind: str) -> str:
    """The letters (L) or numbers (N) up to the agreed character, for a regular expression's brackets."""
    return "".join(re.escape(c) for c in map(chr, range(_AGREED + 1)) if unicodedata.category(c)[0] == kind)


def _split_pattern() -> re.Pattern:
    """Words, contractions, numbers and signs, each with the space before it, then white space."""
    letter, number, space = _characters("L"), _characters("N"), r"\t-\r \x85\xa0"
    return re.compile(f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


SPLIT = _split_pattern()
_NEVER = 1 << 60
CACHED_WORDS = 400_000
CACHED_PAIRS = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _KnownWords(dict):
    """Token ids of words met before, as bytes."""

    def __init__(self, coder: BytePairCodec):
        self.coder = coder

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.coder.tokens(word.encode()), "<i4").tobytes()
        return ids


class BytePairCodec:
    """Token ids of texts and back, for a byte-level vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            described = json.load(f)
        model, added = described["model"], described["added_tokens"]
        splitter = described["pre_tokenizer"]
        if (model["type"], splitter["type"]) != ("BPE", "ByteLevel") or splitter["add_prefix_space"] \
                or described["normalizer"] or not splitter["use_regex"] or model.get("ignore_merges") \
                or any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
            raise ValueError(f"not a plain byte-level vocabulary: {tokenizer_file}")
        byte_of = byte_alphabet()
        ids = model["vocab"]
        text = {i: bytes(map(byte_of.__getitem__, token)) for token, i in ids.items()}
        self.special = {a["content"]: a["id"] for a in added}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if added else None

        self.merged: dict[tuple[int, int], int] = {}  # rank of the merge of two tokens
        parts: dict[int, tuple[int, int, int]] = {}  # a token's rank and the two tokens that make it
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = ids[left], ids[right], ids[left + right]
            self.merged.setdefault((a, b), rank)
            parts.setdefault(whole, (rank, a, b))
        self.right_edge = {t: self._edge(t, parts, 2) for t in text}
        self.left_edge = {t: self._edge(t, parts, 1) for t in text}
        self.apart: dict[tuple[int, int], bool] = {}

        # Tokens that merging their own bytes gives.
        reachable = {data.decode("latin-1"): t for t, data in text.items()
                     if len(data) == 1 or t in parts and self._stay_apart(*parts[t][1:], until=parts[t][0])}
        self.size = {t: len(token) for token, t in reachable.items()}
        self.shorter = {t: next((reachable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in reachable), None)
                        for token, t in reachable.items()}
        self.automaton = ahocorasick.Automaton()
        for token, t in reachable.items():
            self.automaton.add_word(token, t)
        self.automaton.make_automaton()

        text |= {i: content.encode() for content, i in self.special.items()}
        ordered = [text.get(i, b"") for i in range(max(text) + 1)]
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.offsets = np.array([0, *accumulate(map(len, ordered))], np.int64)
        self.known = _KnownWords(self)
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge while a token is built, each with the rank that ends it."""
        edge = [(token, _NEVER)]
        while token in parts:
            rank, *halves = parts[token]
            token = halves[side - 1]
            edge.append((token, rank))
        return edge[::-1]

    def _stay_apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge of a rank below ``until`` crosses the border of two neighbouring tokens.

        Merges run by rank, equal ones from the left.
        """
        a, b = iter(self.right_edge[left]), iter(self.left_edge[right])
        (x, x_ends), (y, y_ends) = next(a), next(b)
        while True:
            rank = self.merged.get((x, y), _NEVER)
            if rank < x_ends and rank <= y_ends and rank < until:
                return False
            if x_ends == y_ends == _NEVER:
                return True
            if x_ends <= y_ends:
                x, x_ends = next(a)
            else:
                y, y_ends = next(b)

    def _compatible(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self.apart:
            if len(self.apart) >= CACHED_PAIRS:
                self.apart.clear()
            self.apart[pair] = self._stay_apart(left, right)
        return self.apart[pair]

    def tokens(self, word: bytes) -> list[int]:
        """Token ids of one word, in time that grows with its length."""
        longest = [0] * len(word)
        for end, token in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - self.size[token]] = token  # later ends are longer
        dead = bytearray(len(word) + 1)  # positions from which the rest cannot be encoded
        found: list[int] = []
        at, token = 0, longest[0]
        while True:
            end = at + self.size[token]
            if not dead[end] and (not found or self._compatible(found[-1], token)):
                found.append(token)
                if end == len(word):
                    return found
                at, token = end, longest[end]
            elif self.shorter[token] is not None:
                token = self.shorter[token]
            else:
                dead[at] = 1
                token = found.pop()
                at -= self.size[token]

    def _words(self, text: str) -> Iterable[str]:
        if not _LATER.search(text):
            return SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self._words(text)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; a special token's string becomes that token."""
        if not self._special or not self._special.search(text):
            return np.frombuffer(self._encode_plain(text), "<i4")
        parts, at = [], 0
        for m in self._special.finditer(text):
            parts += [self._encode_plain(text[at:m.start()]), np.array([self.special[m[0]]], "<i4").tobytes()]
            at = m.end()
        return np.frombuffer(b"".join([*parts, self._encode_plain(text[at:])]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        before = np.cumsum(sizes) - sizes
        places = np.repeat(starts - before, sizes)
        places += np.arange(len(places))
        return self.bytes[places].tobytes().decode("utf-8", "replace")


_codecs: dict[str, BytePairCodec] = {}


def codec(tokenizer_file: str) -> BytePairCodec:
    """A worker keeps the tables of each vocabulary."""
    if tokenizer_file not in _codecs:
        _codecs[tokenizer_file] = BytePairCodec(tokenizer_file)
    return _codecs[tokenizer_file]


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _int_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.array([0, *accumulate(map(len, arrays))], np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) with the token ids of each whole text.

    Only doc_id and text are read. A null or empty text has no ids; a null
    doc_id stays null and repeated rows give repeated results.
    ``tokenizer_file`` must be readable at that path on every machine.
    """
    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(tokenizer_file)
        for part in _parts(batches):
            ids = [coder.encode((t or b"").decode()) for t in byte_texts(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), _int_lists(ids)], ["doc_id", "ids"])
        coder.known.clear()  # the worker lives on, for other work

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, text) with the text that the ids stand for; null ids give an empty text."""
    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(tokenizer_file)
        for part in _parts(batches):
            flat = part.column(1)
            texts = [coder.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else "" for ids in flat]
            yield pa.RecordBatch.from_arrays([part.column(0), flat, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
