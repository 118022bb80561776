"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's features, and those of its neighbours, are
shares of byte kinds and of repeated words; the chain ties neighbouring labels together. A
document's quality is the mean probability of its lines being good, weighted
by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordersieve.llm.hashing import BYTE_VALUES, NOT_SPACE, byte_texts, span_hashes, word_spans
from ordersieve.llm.sampling import labelled_sample

_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b".", b",;:", b"!", b"?",
          b"|", b"#$%&*@^~=+<>_/\\", b"()[]{}\"'`-")
_KIND_OF = np.full(256, len(_KINDS))
for _i, _chars in enumerate(_KINDS):
    _KIND_OF[list(_chars)] = _i
N_FEATURES = 3 * (len(_KINDS) + 5)


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(features, length) of each line that is not empty; both are empty without such lines."""
    data = np.frombuffer(text, np.uint8)
    ends = np.append(np.flatnonzero(data == 10), len(data))
    lengths = np.diff(ends, prepend=-1) - 1
    kinds = len(_KINDS) + 1
    line = np.repeat(np.arange(len(ends)), lengths + 1)[:len(data)]
    counts = np.bincount(line * kinds + _KIND_OF[data], minlength=len(ends) * kinds).reshape(-1, kinds)
    counts[:-1, -1] -= 1  # the line feed itself
    # Words that repeat one of the two before them.
    starts, word_ends = word_spans(data, NOT_SPACE)
    words = span_hashes(BYTE_VALUES[data], starts, word_ends)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[2:] |= words[2:] == words[:-2]
    repeats = np.bincount(line[starts[again]], minlength=len(ends))
    counts, repeats, lengths = counts[lengths > 0], repeats[lengths > 0], lengths[lengths > 0]
    if not len(lengths):
        return np.empty((0, N_FEATURES), np.float32), lengths
    own = np.column_stack([counts / lengths[:, None], np.log1p(lengths), lengths / (counts[:, 3] + 1) / 10,
                           repeats / (counts[:, 3] + 1), np.ones(len(lengths))]).astype(np.float32)
    around = np.zeros((len(own) + 2, own.shape[1]), np.float32)
    around[1:-1] = own
    return np.column_stack([own, around[:-2], around[2:]]), lengths


def line_marginals(scores: np.ndarray, sizes: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each line, and of each (from, to) pair of labels summed over neighbours.

    scores holds the lines of several documents one after the other, sizes the
    number of lines of each. The forward and backward passes go line by line
    through all documents at once.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    active = [int(np.searchsorted(-sizes[order], -t)) for t in range(int(sizes.max(initial=0)))]
    emit = np.stack([1 / (1 + np.exp(np.clip(scores, -30, 30))), 1 / (1 + np.exp(-np.clip(scores, -30, 30)))], axis=1)
    moves = np.exp(stay)
    ahead, behind = emit.copy(), np.ones_like(emit)
    for t, n in enumerate(active):
        at = first[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ moves
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        onward = emit[at] * behind[at]
        joint = ahead[at - 1][:, :, None] * moves * onward[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = onward @ moves.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), pairs


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class QualityModel:
    """Weights of the line features, label-to-label weights and the final logistic scale."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    stay: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    prior: float = 0.5

    def document_marginals(self, features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of good lines; NaN for documents without lines."""
        scores = ((features - self.mean) / self.scale) @ self.weights + self.bias
        good, _ = line_marginals(scores, sizes, self.stay)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        with np.errstate(invalid="ignore"):
            return np.bincount(doc, good * lengths, len(sizes)) / np.bincount(doc, lengths, len(sizes))

    def score(self, texts: list[bytes]) -> np.ndarray:
        found = [line_features(t) for t in texts]
        sizes = np.array([len(n) for _, n in found])
        mean = self.document_marginals(np.concatenate([f for f, _ in found]), np.concatenate([n for _, n in found]), sizes)
        known = np.clip(np.nan_to_num(mean, nan=0.5), 1e-6, 1 - 1e-6)
        return np.where(np.isnan(mean), self.prior, _sigmoid(self.slope * np.log(known / (1 - known)) + self.shift))


def fit_quality(samples: list[tuple[bytes, int]], *, steps: int = 250, rate: float = 0.1,
                penalty: float = 1e-3, seed: int = 0) -> QualityModel:
    """Fit the field by gradient ascent, every line taking its document's label.

    A third of the documents is kept back from the field and fits the logistic
    scale that turns mean marginals into probabilities.
    """
    order = np.random.default_rng(seed).permutation(len(samples))
    found = [line_features(samples[i][0]) for i in order]
    labels = np.array([samples[i][1] for i in order], float)
    used = np.array([len(n) > 0 for _, n in found], bool)
    if not used.any():
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0, np.zeros((2, 2)),
                            prior=float(labels.mean()) if len(labels) else 0.5)
    found, kept = [f for f, u in zip(found, used) if u], labels[used]
    cut = max(1, 2 * len(found) // 3)
    x = np.concatenate([f for f, _ in found[:cut]])
    sizes = np.array([len(n) for _, n in found[:cut]])
    y = np.repeat(kept[:cut], sizes)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    pairs_seen = np.diag([((sizes - 1) * (1 - kept[:cut])).sum(), ((sizes - 1) * kept[:cut]).sum()])
    # Long documents do not outweigh short ones.
    theta = np.zeros(x.shape[1] + 5)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        stay = theta[-4:].reshape(2, 2)
        good, pairs = line_marginals(x @ theta[:-5] + theta[-5], sizes, stay)
        miss = y - good
        slope = np.concatenate([x.T @ miss, [miss.sum()], (pairs_seen - pairs).ravel()]) / len(y) - penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    model = QualityModel(mean, scale, theta[:-5].copy(), float(theta[-5]), theta[-4:].reshape(2, 2).copy(),
                         prior=float(labels.mean()))
    rest = found[cut:] or found
    marginals = np.clip(model.document_marginals(
        np.concatenate([f for f, _ in rest]), np.concatenate([n for _, n in rest]),
        np.array([len(n) for _, n in rest])), 1e-6, 1 - 1e-6)
    z, t = np.log(marginals / (1 - marginals)), kept[cut:] if len(found) > cut else kept
    design, fit = np.column_stack([z, np.ones(len(z))]), np.array([1.0, 0.0])
    for _ in range(25):
        p = _sigmoid(design @ fit)
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        fit = fit + np.linalg.solve(hessian, design.T @ (t - p) - 0.1 * (fit - [0.1, 0.0]))
    model.slope, model.shift = float(max(fit[0], 0.0)), float(fit[1])
    return model


def _score(model: QualityModel, docs_at_once: int = 1_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, docs_at_once) for i in range(0, batch.num_rows, docs_at_once)):
                scores = model.score([t or b"" for t in byte_texts(part.column(1))])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, *, sample: int = 4_000) -> DataFrame:
    """(doc_id, score) for every row of docs; score is the probability of label 1.

    labels holds (doc_id, label); at most ``sample`` labelled documents of docs
    fit the model, every document is scored whole. Only doc_id and text are
    read. A null text, or one without a line that is not empty, gets the share
    of label 1 in the sample; without labels every score is 0.5.
    """
    rows = labelled_sample(docs, labels, sample).select("text", "label").toLocalIterator()
    model = fit_quality([(r.text.encode(), int(r.label)) for r in rows])
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id bigint, score double")
