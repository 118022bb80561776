"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; the maximum of
each filter feeds a softmax over the languages. A text is cut into windows
that cover it whole, and its windows' log-probabilities are averaged by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.sampling import labelled_sample

WINDOW = 256
UNKNOWN = "und"


def windows_of(text: bytes) -> np.ndarray:
    """The text in rows of WINDOW bytes, the last one padded with zeros."""
    padded = np.zeros(-(-len(text) // WINDOW) * WINDOW, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return padded.reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Per width, a table of shape (width, 256, filters): what a byte at each place adds to each filter."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Filter responses (window, place, filter) for each width."""
        found = []
        for table in self.tables:
            places = WINDOW - len(table) + 1
            total = table[0][windows[:, :places]]
            for i in range(1, len(table)):
                total += table[i][windows[:, i:i + places]]
            found.append(total)
        return found

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.weights + self.offset
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def predict(self, texts: list[bytes], at_once: int = 64) -> list[tuple[str, float]]:
        """(language, probability) of each text that is not empty."""
        windows = [windows_of(t) for t in texts]
        flat = np.concatenate(windows)
        scores = np.concatenate([
            self.log_probabilities(np.concatenate([r.max(axis=1) for r in self.responses(flat[i:i + at_once])], axis=1))
            for i in range(0, len(flat), at_once)])
        first = np.cumsum([0, *map(len, windows)])[:-1]
        filled = (flat != 0).sum(axis=1)[:, None]
        mean = np.add.reduceat(scores * filled, first) / np.maximum(np.add.reduceat(filled, first), 1)
        p = np.exp(mean - mean.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        best = p.argmax(axis=1)
        return [(self.languages[b], float(row[b])) for b, row in zip(best, p)]


def fit_network(samples: list[tuple[bytes, str]], *, widths: tuple[int, ...] = (2, 3, 4), filters: int = 16,
                epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Train on one random window per text and epoch, with Adam; rarer languages weigh more."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    target = np.array([languages.index(language) for _, language in samples])
    share = np.bincount(target, minlength=len(languages)) / len(target)
    size = filters * len(widths)
    parts = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in widths]
    parts += [np.zeros(size, np.float32), rng.normal(0, 0.1, (size, len(languages))).astype(np.float32),
              np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    net = ByteNetwork(languages, parts[:-3], *parts[-3:])
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(samples))
        for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
            rows = []
            for i in chosen:
                text = samples[i][0]
                start = int(rng.integers(0, max(1, len(text) - WINDOW + 1)))
                rows.append(windows_of(text[start:start + WINDOW])[0])
            x, rows_at = np.stack(rows), np.arange(len(chosen))
            responses = net.responses(x)
            peaks = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
            active = np.maximum(pooled + net.bias, 0)
            error = np.exp(net.log_probabilities(pooled))
            error[rows_at, target[chosen]] -= 1
            error *= (1 / (share[target[chosen]] * len(languages) * len(chosen)))[:, None]
            back = (error @ net.weights.T) * (active > 0)
            slopes = []
            for k, (table, peak) in enumerate(zip(net.tables, peaks)):
                own, slope = back[:, k * filters:(k + 1) * filters], np.zeros_like(table)
                for i in range(len(table)):
                    np.add.at(slope[i], (x[rows_at[:, None], peak + i], np.arange(filters)[None, :]), own)
                slopes.append(slope)
            slopes += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            step += 1
            for part, slope, (first, second) in zip(parts, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                part -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return net


def _identify(net: ByteNetwork | None, docs_at_once: int = 200):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, docs_at_once) for i in range(0, batch.num_rows, docs_at_once)):
                texts = part.column(1).to_pylist()
                lettered = [i for i, t in enumerate(texts) if net and t and any(map(str.isalpha, t))]
                found = [(UNKNOWN, 0.0)] * len(texts)
                if lettered:
                    for i, guess in zip(lettered, net.predict([texts[i].encode() for i in lettered])):
                        found[i] = guess
                languages, scores = zip(*found)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages, pa.string()),
                                                  pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, labels: DataFrame, *, sample: int = 4_000) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of docs.

    labels holds (doc_id, label) with language names; at most ``sample``
    labelled documents of docs train the network, every document is read
    whole. Only doc_id and text are read. A text that is null or has no letter
    is ``und`` with score 0, as is every text when there are no labels.
    """
    samples = [(r.text.encode(), r.label) for r in labelled_sample(docs, labels, sample).where(
        F.length("text") > 0).select("text", "label").toLocalIterator()]
    net = fit_network(samples) if samples else None
    return docs.select("doc_id", "text").mapInArrow(_identify(net), "doc_id bigint, lang_pred string, score double")
