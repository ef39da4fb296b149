"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text in both directions and labels every byte;
the mean of these labels is the document's. It is trained by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import arrays
from encore.llm.samples import distinct_sample

HIDDEN, WINDOW = 8, 64
#: Windows whose states are in memory at once, however long a text is.
POOLED = 4096
UNKNOWN = "und"


def _soft_sign(x: np.ndarray) -> np.ndarray:
    """From -1 to 1 like tanh, at a fraction of its cost."""
    return x / (1 + np.abs(x))


def _soft_step(x: np.ndarray) -> np.ndarray:
    """From 0 to 1 like the logistic function."""
    return 0.5 + 0.5 * _soft_sign(x)


def _step_slope(y: np.ndarray) -> np.ndarray:
    """Slope of _soft_step where it is y."""
    return 0.5 * np.square(1 - np.abs(2 * y - 1))


class Network:
    """Weights of the update gate, the reset gate and the candidate, each for both reading directions.

    given: (3, 2, 256, HIDDEN), what a byte adds; carried: (3, 2, HIDDEN, HIDDEN), what
    the last state adds; seen and bias: from both directions' states to the languages.
    """

    def __init__(self, labels: list[str], weights: list[np.ndarray] | None = None) -> None:
        self.labels = labels
        rng = np.random.default_rng(11)
        shapes = (3, 2, 256, HIDDEN), (3, 2, HIDDEN, HIDDEN), (2 * HIDDEN, len(labels)), (len(labels),)
        self.weights = weights or [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]

    def states(self, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """(positions, windows, 2 * HIDDEN) for bytes (positions, windows)."""
        given, carried = self.weights[:2]
        size, n = text.shape
        text = text.astype(np.intp)
        out = np.empty((size, n, 2 * HIDDEN), np.float32)
        state, now = np.zeros((2, n, HIDDEN), np.float32), np.empty((3, 2, n, HIDDEN), np.float32)
        for t in range(size):
            for gate in range(3):
                for side, at in enumerate((t, size - 1 - t)):
                    np.take(given[gate, side], text[at], 0, out=now[gate, side], mode="clip")
            update = _soft_step(now[0] + state @ carried[0])
            reset = _soft_step(now[1] + state @ carried[1])
            last = state @ carried[2]
            fresh = _soft_sign(now[2] + reset * last)
            if trace is not None:
                trace.append((state, last, update, reset, fresh))
            state = fresh + update * (state - fresh)
            out[t, :, :HIDDEN], out[size - 1 - t, :, HIDDEN:] = state
        return out

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probabilities of the languages at every position."""
        odds = np.exp(np.clip(states @ self.weights[2] + self.weights[3], -30, 30))
        return odds / odds.sum(-1, keepdims=True)

    def slopes(self, text: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all positions, one window per label."""
        _, carried, seen, _ = self.weights
        trace: list = []
        states = self.states(text, trace)
        error = self.label(states)
        error[:, np.arange(len(labels)), labels] -= 1
        error /= text.size
        back = error @ seen.T
        size = len(text)
        d_carried, into = np.zeros_like(carried), np.empty((3, 2, size, len(labels), HIDDEN), np.float32)
        d_state = np.zeros((2, len(labels), HIDDEN), np.float32)
        for t in reversed(range(size)):
            state, last, update, reset, fresh = trace[t]
            d_state = d_state + np.stack([back[t, :, :HIDDEN], back[size - 1 - t, :, HIDDEN:]])
            d_fresh = d_state * (1 - update) * np.square(1 - np.abs(fresh))
            added = np.stack([d_state * (state - fresh) * _step_slope(update), d_fresh * last * _step_slope(reset), d_fresh])
            into[:, 0, t], into[:, 1, size - 1 - t] = added[:, 0], added[:, 1]
            added[2] *= reset
            d_carried += state.transpose(0, 2, 1) @ added
            d_state = d_state * update + (added @ carried.transpose(0, 1, 3, 2)).sum(0)
        flat = text.ravel()
        columns = into.reshape(6, -1, HIDDEN).transpose(0, 2, 1).reshape(6 * HIDDEN, -1)
        d_given = np.stack([np.bincount(flat, c, 256) for c in columns]).reshape(3, 2, HIDDEN, 256).transpose(0, 1, 3, 2)
        return [d_given, d_carried, np.tensordot(states, error, ((0, 1), (0, 1))), error.sum((0, 1))]

    def train(self, text: np.ndarray, labels: np.ndarray, steps: int = 250, size: int = 384, rate: float = 0.02) -> None:
        """Adam over random batches of windows (window, position)."""
        rng = np.random.default_rng(5)
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(labels), size)
            slopes = self.slopes(text[chosen].T, labels[chosen])
            for w, m, s, d in zip(self.weights, mean, square, slopes):
                m += 0.1 * (d - m)
                s += 0.01 * (d * d - s)
                w -= rate * min(1, 2 - 2 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities (row, language) over all bytes of each text; zeros for an empty one."""
        data, offsets = arrays.text_bytes(texts)
        windows = -(-np.diff(offsets) // WINDOW)
        rows = np.repeat(np.arange(len(windows)), windows)
        starts = offsets[rows] + WINDOW * (np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows))
        sums = np.zeros((len(windows), len(self.labels)))
        for first in range(0, len(rows), POOLED):
            row = rows[first : first + POOLED]
            at = starts[first : first + POOLED, None] + np.arange(WINDOW)
            inside = at < offsets[row + 1][:, None]
            text = np.where(inside, data[np.minimum(at, len(data) - 1)], 0)
            by_window = np.einsum("twk,wt->wk", self.label(self.states(np.ascontiguousarray(text.T))), inside.astype(np.float32))
            np.add.at(sums, row, by_window)
        return sums / np.maximum(1, np.diff(offsets))[:, None]


def _fit(windows_each: int, steps: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(3)
        windows, langs = [], []
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for start in rng.integers(0, max(1, len(data) - WINDOW), windows_each):
                    part = data[start : start + WINDOW]
                    windows.append(np.r_[part, np.zeros(WINDOW - len(part), np.uint8)])
                    langs.append(lang)
        if not langs:
            return
        labels, index = np.unique(langs, return_inverse=True)
        network = Network(labels.tolist())
        network.train(np.array(windows), index, steps)
        yield pa.RecordBatch.from_pylist([{"labels": network.labels, "weights": [w.astype(np.float64).ravel() for w in network.weights]}])
    return run


def fit(labelled: DataFrame, limit: int = 4_000, steps: int = 250) -> Network | None:
    """A network from (text, lang), trained in one task on about `limit` different texts; None if there is no text with a language."""
    known = labelled.where("lang is not null and length(text) > 0").select("text", "lang")
    rows = distinct_sample(known, "text", limit).orderBy(F.xxhash64("text"), "lang").coalesce(1)
    found = rows.mapInArrow(_fit(8, steps), "labels array<string>, weights array<array<double>>").collect()
    if not found:
        return None
    empty = Network(list(found[0].labels))
    return Network(empty.labels, [np.array(w, np.float32).reshape(e.shape) for w, e in zip(found[0].weights, empty.weights)])


def identify(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """(id_col, lang_pred, score) for each row: the language with the highest mean probability over all bytes.

    A text that is null or has no letter is UNKNOWN with score 0, as is every text without a network. With
    `keep_text`, column `text` comes last; it is null where a text has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for part in arrays.slices(batch, "text", 1 << 18):
                pooled = network.pool(part.column("text")) if network else np.zeros((part.num_rows, 1))
                best, score = pooled.argmax(1), pooled.max(1)
                names = [network.labels[k] if s > 0 else UNKNOWN for k, s in zip(best, score)]
                columns = [part.column("id"), pa.array(names, pa.string()), pa.array(np.minimum(1, score).astype(np.float64))]
                yield pa.RecordBatch.from_arrays(columns + [part.column("text")] * keep_text, names=["id", "lang_pred", "score"] + ["text"] * keep_text)

    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"))
            .mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double{', text string' * keep_text}").withColumnRenamed("id", id_col))
