"""Document quality from a conditional random field over lines.

Every line is good or bad.  A linear-chain conditional random field weighs what
a line and its neighbours look like, and how labels follow each other.
Forward-backward gives each line's chance of being good; a document's quality is
the mean of these chances, weighted by the lines' lengths.  Labels are known for
documents only, so in training all lines of a document carry its label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opsframe.llm.blocks import text_blocks
from opsframe.llm.labelled import labelled_sample
from opsframe.llm.wordhash import rolling_shingles, split_words

# Labelled documents that a model is fitted on, at most.
MAX_LABELLED = 4_000
STEPS = 200
# Texts whose lines are described together when fitting.
FIT_BLOCK = 64
# Kinds of characters whose share in a line is a feature.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!", b".,;:?", b"{}[]()=_/\\@~^+")


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_TABLES = [_table(kind) for kind in KINDS]


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line with a word, and the first line of every text."""
    words = split_words(texts)
    n = len(words.hashes)
    if not n:
        return np.zeros((0, 3 * (len(KINDS) + 5))), np.zeros(0), np.zeros(len(texts) + 1, np.int64)
    buf = np.frombuffer(b" ".join((t or "").encode("utf-8", "surrogatepass") for t in texts) + b" ", np.uint8)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    row = np.searchsorted(np.flatnonzero(buf == 10), words.starts)
    opens = np.ones(n, bool)
    opens[1:] = (row[1:] != row[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(opens)
    line = np.cumsum(opens) - 1
    count = np.diff(np.append(start, n))
    low, high = words.starts[start], words.ends[np.append(start[1:], n) - 1]
    length = (high - low).astype(float)
    columns = []
    for table in _TABLES:
        sums = np.concatenate([[0], np.cumsum(table[buf], dtype=np.int64)])
        columns.append((sums[high] - sums[low]) / length)
    shingle, _ = rolling_shingles(words, 3)
    key = (text.astype(np.uint64) << np.uint64(48)) | shingle
    _, place, times = np.unique(key, return_inverse=True, return_counts=True)
    pair = np.unique((line.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    columns += [np.add.reduceat((times[place] > 1).astype(float), start) / count,
                np.bincount((pair >> np.uint64(40)).astype(int), minlength=len(start)) / count,
                np.log1p(count) / 5, np.log1p(np.diff(words.first))[text[start]] / 7,
                np.add.reduceat((words.ends - words.starts).astype(float), start) / count / 10]
    own = np.column_stack(columns)
    first = np.searchsorted(text[start], np.arange(len(texts) + 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1][first[:-1] < len(own)]] = 0
    after[first[1:][first[1:] > 0] - 1] = 0
    return np.hstack([own, before, after]), length, first


class LineModel:
    """Weights of a two-label chain: emission weights for "good" and moves between labels."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def _chains(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scaled forward and backward values of all lines; chains advance together, longest first."""
        emit = np.column_stack([np.zeros(len(x)), np.clip(x @ self.weights[:-1] + self.weights[-1], -20, 20)])
        emit = np.exp(emit - emit.max(axis=1, keepdims=True))
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, size = first[:-1][order], size[order]
        steps = [begin[:np.searchsorted(-size, -t)] + t for t in range(size[0] if len(size) else 0)]
        move = np.exp(self.moves)
        ahead, back = np.zeros((len(x), 2)), np.ones((len(x), 2))
        for t, at in enumerate(steps):
            value = emit[at] * (ahead[at - 1] @ move if t else 1.0)
            ahead[at] = value / value.sum(axis=1, keepdims=True)
        for at in reversed(steps[1:]):
            value = (emit[at] * back[at]) @ move.T
            back[at - 1] = value / value.sum(axis=1, keepdims=True)
        return emit, move, ahead, back, np.concatenate(steps[1:]) if len(steps) > 1 else np.zeros(0, int)

    def good(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of every line to be good."""
        _, _, ahead, back, _ = self._chains(x, first)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1)

    def gradient(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log likelihood of the line labels ``y``."""
        emit, move, ahead, back, inner = self._chains(x, first)
        both = ahead * back
        miss = y - both[:, 1] / both.sum(axis=1)
        pair = ahead[inner - 1][:, :, None] * move * (emit * back)[inner][:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        moves = -pair.sum(axis=0)
        np.add.at(moves, (y[inner - 1].astype(int), y[inner].astype(int)), 1)
        return np.append(x.T @ miss, miss.sum()), moves

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Quality of every text; 0 for one without words."""
        x, length, first = line_features(texts)
        if not len(x):
            return np.zeros(len(texts))
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        weight = np.bincount(text, length, len(texts))
        return np.bincount(text, length * self.good(x, first), len(texts)) / np.maximum(weight, 1)


def fit_lines(texts: list[str], labels: np.ndarray, steps: int = STEPS) -> LineModel:
    """Fit a chain by gradient steps of adaptive size; every document weighs the same for each line."""
    # A few texts at a time: reading a text takes far more memory than its features.
    parts = [line_features(texts[i:i + FIT_BLOCK]) for i in range(0, max(1, len(texts)), FIT_BLOCK)]
    x = np.concatenate([part[0] for part in parts])
    first = np.cumsum(np.concatenate([[0], *(np.diff(part[2]) for part in parts)])).astype(np.int64)
    model = LineModel(np.zeros(x.shape[1] + 1), np.zeros((2, 2)))
    if not len(x):
        return model
    y = np.repeat(labels, np.diff(first)).astype(float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / scale
    mean_grad, mean_square = [np.zeros_like(p) for p in (model.weights, model.moves)], [0.0, 0.0]
    for step in range(1, steps + 1):
        for i, (part, grad) in enumerate(zip((model.weights, model.moves), model.gradient(x, first, y))):
            grad = grad / len(x) - 1e-4 * part
            mean_grad[i] = 0.9 * mean_grad[i] + 0.1 * grad
            mean_square[i] = 0.99 * mean_square[i] + 0.01 * grad ** 2
            part += 0.1 * mean_grad[i] / (1 - 0.9 ** step) / (np.sqrt(mean_square[i] / (1 - 0.99 ** step)) + 1e-8)
    model.weights[-1] -= (model.weights[:-1] * mean / scale).sum()
    model.weights[:-1] /= scale
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> LineModel:
    """Fit a model from ``labels`` (``doc_id``, ``quality``) on at most ``max_rows`` documents."""
    rows = labelled_sample(docs, labels, "quality", max_rows).orderBy("doc_id").toArrow()
    return fit_lines(rows.column("text").to_pylist(), rows.column("label").to_numpy())


def _score(model: LineModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            scores = model.scores(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])
    return score


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every document.

    ``docs`` needs a bigint ``doc_id`` and ``text``; other columns are ignored.
    A null, empty or blank text scores 0.
    """
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id bigint, score double, predicted int")
