"""Document quality by a small convolutional network over bytes, in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Learned filters slide over each chunk, each filter keeps its strongest
response there, and the chunks' responses are averaged and combined into one
probability.  No step depends on how long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.samples import labelled_sample

CHUNK, WIDTH, STEP = 256, 8, 4
DEPTH, FILTERS = 8, 24
#: Chunks that are in memory at once, and those of one text in a step of the
#: fit, drawn anew each time.
BLOCK, FIT_CHUNKS = 512, 256


@dataclass
class ByteNet:
    """``embed`` (256, DEPTH), ``filters`` (WIDTH * DEPTH, FILTERS), ``bias``,
    ``out`` (FILTERS) and ``offset``."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.out, self.offset]


def byte_chunks(text: str | None) -> np.ndarray:
    """Chunks of CHUNK bytes plus the first WIDTH - STEP of the next one,
    zero-padded; an empty text has one chunk of zeros."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    count = max(1, -(-len(raw) // CHUNK))
    padded = np.zeros(count * CHUNK + WIDTH - STEP, np.uint8)
    padded[: len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - STEP)[::CHUNK]


def _windows(net: ByteNet, chunks: np.ndarray) -> np.ndarray:
    """Embedded windows (chunk, position, WIDTH * DEPTH), one each STEP bytes."""
    seen = net.embed[chunks].reshape(len(chunks), -1)
    spans = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * DEPTH, axis=1)
    return np.ascontiguousarray(spans[:, :: STEP * DEPTH])


def _pooled(net: ByteNet, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strongest response of each filter in each chunk, its position, the windows."""
    windows = _windows(net, chunks)
    responses = windows @ net.filters
    best = responses.argmax(1)
    strongest = np.take_along_axis(responses, best[:, None], 1)[:, 0] + net.bias
    return np.maximum(strongest, 0), best, windows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def probabilities(net: ByteNet, texts: Iterator[str | None]) -> np.ndarray:
    """Probability of label 1 for each text."""
    scores = []
    for text in texts:
        chunks, total = byte_chunks(text), np.zeros(FILTERS)
        for at in range(0, len(chunks), BLOCK):
            total += _pooled(net, chunks[at : at + BLOCK])[0].sum(0)
        scores.append(total / len(chunks) @ net.out + net.offset[0])
    return _sigmoid(np.array(scores, dtype=float))


def _slopes(net: ByteNet, docs: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss; only the strongest windows carry any."""
    sizes = np.array([len(d) for d in docs])
    starts, chunks = np.cumsum(sizes) - sizes, np.concatenate(docs)
    pooled, best, windows = _pooled(net, chunks)
    means = np.add.reduceat(pooled, starts) / sizes[:, None]
    error = (_sigmoid(means @ net.out + net.offset[0]) - labels) / len(docs)
    back = np.repeat(error / sizes, sizes)[:, None] * net.out * (pooled > 0)
    strongest = np.take_along_axis(windows, best[:, :, None], 1)
    to_filters = np.einsum("cf,cfw->wf", back, strongest)
    to_windows = back[:, :, None] * net.filters.T
    seen = np.take_along_axis(chunks, (best[:, :, None] * STEP + np.arange(WIDTH)).reshape(len(chunks), -1), 1)
    by_byte = to_windows.reshape(-1, DEPTH).T
    to_embed = np.stack([np.bincount(seen.ravel(), slopes, 256) for slopes in by_byte], 1)
    return [to_embed, to_filters, back.sum(0), error @ means, np.array([error.sum()])]


def fit_network(texts: list[str], labels: np.ndarray, steps: int = 750, rate: float = 0.01) -> ByteNet:
    """Fit by ``steps`` of Adam, each on 32 texts, in as many passes as that takes.

    Without texts of both labels every score is the labelled share, or 0.5
    without any label.
    """
    rng = np.random.default_rng(11)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    net = ByteNet(
        rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
        rng.normal(0, 0.25, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        np.array([np.log(share / (1 - share))], np.float32),
    )
    if len(set(labels.tolist())) < 2:
        net.out[:] = 0
        return net
    docs = [byte_chunks(t) for t in texts]
    drawn = lambda chunks: chunks if len(chunks) <= FIT_CHUNKS else chunks[rng.choice(len(chunks), FIT_CHUNKS, replace=False)]
    first, second = ([np.zeros_like(p) for p in net.parts()] for _ in range(2))
    step = 0
    while step < steps:
        order = rng.permutation(len(docs))
        for at in range(0, len(docs), 32):
            rows = order[at : at + 32]
            step += 1
            now = rate * (1 - 0.9 * min(1, step / steps))
            slopes = _slopes(net, [drawn(docs[i]) for i in rows], labels[rows])
            for part, slope, m, v in zip(net.parts(), slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                part -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: Column, max_rows: int = 4_000) -> ByteNet:
    """Fit on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``quality``)."""
    sample = labelled_sample(docs, labels, "quality", held_out, max_rows)
    return fit_network(sample.text.tolist(), sample.label.to_numpy(int))


def score_quality(docs: DataFrame, net: ByteNet, threshold: float = 0.3) -> DataFrame:
    """``docs`` with a ``score`` from each row's whole text alone, and
    ``predicted``, 1 from ``threshold`` on.

    Returns ``doc_id``, ``score`` and ``predicted``; other columns are
    ignored.  Null texts count as empty, and an empty text has a score too.
    Repeated rows give repeated results.
    """
    return docs.select("doc_id", quality_score(net)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def quality_score(net: ByteNet):
    """The network as a column function of a text column."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(probabilities(net, texts))

    return score


def keep_quality(docs: DataFrame, net: ByteNet, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, all columns."""
    return docs.where(quality_score(net)("text") >= threshold)
