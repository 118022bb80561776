"""Toxicity from gradient-boosted trees over dense text features.

Features are computed in Arrow batches; the trees and the isotonic
calibration are Spark ML models. The lexicon holds stated insults, and words
and word beginnings that the labelled sample has almost only in toxic texts,
so that it follows the corpus's languages and inflections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.hashing import (
    BYTE_VALUES, LOWER, Lookup, byte_set, byte_texts, span_hashes, word_hashes, word_spans)
from ordersieve.llm.sampling import labelled_sample
from ordersieve.llm.workers import leaves_no_memory
from ordersieve.session import materialize

#: Insults, in English, German, French and Spanish.
INSULTS = (
    "idiot", "idiots", "moron", "morons", "stupid", "dumb", "loser", "losers", "clown", "clowns", "pathetic", "worthless",
    "scum", "trash", "garbage", "disgusting", "imbecile", "fool", "fools", "jerk", "freak", "creep", "filth", "vermin",
    "bastard", "bitch", "asshole", "dumbass", "retard", "pig", "hate", "kill",
    "dumm", "dummkopf", "trottel", "depp", "abschaum", "arschloch", "wertlos", "versager",
    "imbécile", "crétin", "connard", "débile", "ordure", "minable",
    "estúpido", "imbécil", "basura", "escoria", "inútil", "patético",
)
#: Words that address the reader.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "ihr", "euch", "sie",
                 "tu", "toi", "te", "vous", "votre", "ton", "tú", "usted", "ustedes", "vosotros", "ti")
#: Signs that stand for a letter, and the letters; other signs inside a word are left out.
DISGUISES = (b"013457@$!", b"oieastasi")

_LETTERS = byte_set(b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
_UNMASK = bytes.maketrans(*DISGUISES)
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in DISGUISES[0])
_NEAR_WORDS = 5
#: Lengths in bytes of the word beginnings that can enter the lexicon.
_BEGINNINGS = (4, 5)


def _hash_list(words: tuple[str, ...]) -> np.ndarray:
    return np.array([word_hashes(w.encode(), _LETTERS)[0] for w in words], np.uint64)


def word_terms(lower: bytes) -> np.ndarray:
    """One row per word: the hash of the word, then of its beginnings, which differ from those of whole words."""
    data = np.frombuffer(lower, np.uint8)
    starts, ends = word_spans(data, _LETTERS)
    values = BYTE_VALUES[data]
    return np.stack([span_hashes(values, starts, ends),
                     *(span_hashes(values, starts, np.minimum(starts + n, ends)) ^ np.uint64(n) for n in _BEGINNINGS)],
                    axis=1)


def _in_lexicon(lower: bytes, lexicon: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, positions of words in the lexicon)."""
    terms = word_terms(lower)
    return terms[:, 0], np.unique(lexicon.find(terms.ravel())[0] // terms.shape[1])


def text_features(text: bytes, lexicon: Lookup, readers: Lookup) -> list[float]:
    """Dense features of a whole text."""
    lower = text.translate(LOWER)
    words, hits = _in_lexicon(lower, lexicon)
    addressed = readers.find(words)[0]
    n, size = max(len(words), 1), max(len(text), 1)
    near = 0
    if len(hits) and len(addressed):
        after = np.searchsorted(addressed, hits)
        gap = np.minimum(np.abs(addressed[np.minimum(after, len(addressed) - 1)] - hits),
                         np.abs(hits - addressed[np.maximum(after - 1, 0)]))
        near = int((gap <= _NEAR_WORDS).sum())
    masked = max(0, len(_in_lexicon(lower.translate(_UNMASK, _SIGNS), lexicon)[1]) - len(hits))
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [float(np.log1p(n)), float(len(hits)), len(hits) / n, float(len(np.unique(words[hits]))), len(addressed) / n,
            near / n, kinds[65:91].sum() / size, kinds[33] / size, (kinds[33:48].sum() + kinds[58:65].sum()) / size,
            masked / n]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(word_terms(t.translate(LOWER))).view(np.int64) for t in byte_texts(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), batch.column(1)], ["terms", "label"])


def telling_terms(sample: DataFrame, *, odds: float = 20.0, share: float = 0.02, least: int = 4,
                  most: int = 5_000) -> np.ndarray:
    """Terms held by toxic texts ``odds`` times as often as by others, and by a ``share`` of them at least.

    The ``most`` frequent ones are taken, so that every task can hold them.
    """
    texts = sample.select("text", "label").dropDuplicates(["text"])
    counts = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = counts.get(1.0, 0), counts.get(0.0, 0)
    held = texts.mapInArrow(_terms, "terms array<bigint>, label double").select(F.explode("terms").alias("term"), "label")
    found = (held.groupBy("term").agg(F.sum("label").alias("n"), F.sum(1 - F.col("label")).alias("others"))
             .where(F.col("n") >= max(least, share * toxic))
             .where(F.col("n") * max(clean, 1) >= odds * F.col("others") * max(toxic, 1))
             .orderBy(F.desc("n"), "term").limit(most).collect())
    return np.array([r.term for r in found], np.int64).view(np.uint64)


def _features(lexicon: Lookup, readers: Lookup):
    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t or b"", lexicon, readers) for t in byte_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64())), *batch.columns[2:]],
                                             ["doc_id", "features", *batch.schema.names[2:]])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, *, sample: int = 6_000, trees: int = 20, depth: int = 4,
                   insults: tuple[str, ...] = INSULTS, readers: tuple[str, ...] = SECOND_PERSON) -> DataFrame:
    """(doc_id, score) for every row of docs; score is the probability of label 1.

    labels holds (doc_id, label); at most ``sample`` labelled documents of docs
    fit the lexicon and the trees (two thirds) and the calibration (one third). Every
    document is scored whole. Only doc_id and text are read. A null or empty
    text has features of its own and gets a score like any other. When the
    sample lacks either label, every score is the share of label 1, or 0
    without labels.
    """
    chosen = materialize(labelled_sample(docs, labels, sample).select(
        "doc_id", "text", F.col("label").cast("double"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates")), "labelled-texts")
    lexicon = np.concatenate([_hash_list(insults), telling_terms(chosen.where("not calibrates"))])
    features = _features(Lookup(lexicon), Lookup(_hash_list(readers)))
    scored = docs.select("doc_id", "text").mapInArrow(features, "doc_id bigint, features array<double>")
    fitted = materialize(
        chosen.mapInArrow(features, "doc_id bigint, features array<double>, label double, calibrates boolean")
        .select("label", array_to_vector("features").alias("features"), "calibrates").coalesce(2), "toxicity-sample")
    counts = {(r.calibrates, r.label): r["count"] for r in fitted.groupBy("calibrates", "label").count().collect()}
    if len(counts) < 4:
        total = sum(counts.values())
        share = sum(n for (_, label), n in counts.items() if label == 1) / total if total else 0.0
        return scored.select("doc_id", F.lit(share).alias("score"))
    trees_model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7, minInstancesPerNode=5).fit(
        fitted.where("not calibrates"))
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    steps = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        trees_model.transform(fitted.where("calibrates")).select(margin, "label"))
    margins = trees_model.transform(scored.select("doc_id", array_to_vector("features").alias("features")))
    return steps.transform(margins.select("doc_id", margin)).select(
        "doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
