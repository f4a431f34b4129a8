"""Language identification by a convolutional network over bytes.

Texts are cut into windows of fixed length.  Each byte has a small learned vector; filters of
several widths slide over the window in steps of two bytes, the largest answer of each filter goes
to a softmax layer, and the mean of the windows' shares, by filled bytes, decides for the whole text.  The network is
trained in NumPy with Adam, on at most ``max_texts`` windows drawn evenly from the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.bytetext import Block, blocks

WINDOW, SIZE = 256, 8
#: Filters by width in bytes.
FILTERS = {2: 8, 3: 8, 4: 8, 6: 8}
_WIDEST, _COUNT = max(FILTERS), sum(FILTERS.values())
#: Which numbers of a position's bytes each filter sees.
_SEEN = np.concatenate([np.repeat(np.arange(_WIDEST * SIZE)[:, None] < width * SIZE, n, 1) for width, n in FILTERS.items()], 1).astype(np.float32)


@dataclass
class ByteNetwork:
    """Weights: byte vectors, filters with biases, and the softmax layer with biases."""

    languages: list[str]
    parts: list[np.ndarray]

    def _positions(self, windows: np.ndarray) -> np.ndarray:
        steps = self.parts[0][windows].reshape(len(windows), WINDOW // 2, 2 * SIZE)
        count = WINDOW // 2 - _WIDEST // 2 + 1
        return np.concatenate([steps[:, k : k + count] for k in range(_WIDEST // 2)], 2)

    def answers(self, windows: np.ndarray) -> np.ndarray:
        """Scores of each window for each language, before the softmax."""
        _, filters, bias, layer, shift = self.parts
        found = self._positions(windows)
        largest = (found.reshape(-1, found.shape[2]) @ filters).reshape(len(windows), -1, _COUNT).max(1)
        return np.maximum(largest + bias, 0) @ layer + shift

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        vectors, filters, bias, layer, shift = self.parts
        found, every = self._positions(windows), np.arange(len(windows))
        seen = found @ filters
        where = seen.argmax(1)
        inner = np.maximum(np.take_along_axis(seen, where[:, None], 1)[:, 0] + bias, 0)
        error = softmax(inner @ layer + shift)
        error[every, truth] -= 1
        error /= len(windows)
        back = (error @ layer.T) * (inner > 0)
        inputs = found[every[:, None], where]  # window, filter, numbers of the position with the largest answer
        by_byte = (back[:, :, None] * filters.T[None]).reshape(len(windows), _COUNT, _WIDEST, SIZE)
        at = windows[every[:, None, None], 2 * where[:, :, None] + np.arange(_WIDEST)]
        for_vectors = np.zeros_like(vectors)
        np.add.at(for_vectors, at, by_byte)
        return [for_vectors, np.einsum("wf,wfn->nf", back, inputs) * _SEEN, back.sum(0), inner.T @ error, error.sum(0)]


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def cut(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block's texts, the last of each filled up with zeros, and the windows per text."""
    sizes = np.diff(block.offsets)
    count = -(-sizes // WINDOW)
    windows = np.zeros((int(count.sum()), WINDOW), np.uint8)
    first = np.concatenate([[0], np.cumsum(count)])[:-1] * WINDOW
    windows.reshape(-1)[np.arange(len(block.data)) + np.repeat(first - block.offsets[:-1], sizes)] = block.data
    return windows, count


def train(texts: list[str], languages: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Fit the network on one window from the start of each text."""
    names = sorted(set(languages))
    truth = np.searchsorted(names, languages)
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(windows, texts):
        raw = text.encode()[:WINDOW]
        row[: len(raw)] = np.frombuffer(raw, np.uint8)
    random = np.random.default_rng(seed)
    shapes = [(256, SIZE), (_WIDEST * SIZE, _COUNT), (_COUNT,), (_COUNT, len(names)), (len(names),)]
    parts = [(random.normal(0, scale, shape)).astype(np.float32) for shape, scale in zip(shapes, (0.5, 0.2, 0, 0.2, 0))]
    parts[1] *= _SEEN
    network = ByteNetwork(names, parts)
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step, steps = 0, epochs * max(1, -(-len(texts) // batch))
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            step += 1
            chosen = order[start : start + batch]
            for part, mean, square, gradient in zip(parts, means, squares, network.gradients(windows[chosen], truth[chosen])):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                part -= (rate * (1 - step / (steps + 1)) / (1 - 0.9**step)) * mean / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def _recognised(network: ByteNetwork):
    def recognise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), 1 << 19):
                windows, count = cut(block)
                scores = np.concatenate([network.answers(windows[k : k + 512]) for k in range(0, len(windows), 512)] or [np.zeros((0, len(network.languages)))])
                ends, sizes = np.cumsum(count), np.diff(block.offsets)
                filled = np.full(len(windows), WINDOW)
                filled[ends[count > 0] - 1] = ((sizes - 1) % WINDOW + 1)[count > 0]
                sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(softmax(scores) * filled[:, None], 0, dtype=np.float64)])
                share = (sums[ends] - sums[ends - count]) / np.maximum(sizes, 1)[:, None]
                best = share.argmax(1)
                yield pa.record_batch([batch.column(0).slice(block.first, block.rows), pa.array(np.array(network.languages, object)[best], pa.string()),
                                       pa.array(share[np.arange(len(best)), best].clip(0, 1)), batch.column(2).slice(block.first, block.rows)],
                                      names=["doc_id", "lang_pred", "score", "readable"])

    return recognise


def sample(labelled: DataFrame, max_texts: int) -> tuple[list[str], list[str]]:
    """At most ``max_texts`` windows with their languages: rows are chosen by a hash of their ids, and
    each window starts at a place that depends on the id."""
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = max_texts / max(1, len(counts))
    share = F.lit(1.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, each / n)).otherwise(share)
    rank = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20))
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(6)), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    rows = labelled.where(rank < share * (1 << 20)).select("lang", F.col("text").substr(start.cast("int"), F.lit(WINDOW)).alias("text")).limit(max_texts).collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify_languages(docs: DataFrame, max_texts: int = 8_000) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    A quarter of the documents (``crc32`` of the id as text, modulo 4, is 2) is held out from training; the
    others with a text and a ``lang`` may be drawn.  Texts that are null or have no letter get ``und`` and a score of 0, and so
    does every text if nothing is labelled.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    texts, languages = sample(rows.where(~held_out & F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")), max_texts)
    if not texts:
        return rows.select("doc_id", held_out.alias("held_out"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    readable = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    answered = rows.select("doc_id", "text", readable.alias("readable")).mapInArrow(
        _recognised(train(texts, languages)), "doc_id long, lang_pred string, score double, readable boolean")
    return answered.select("doc_id", held_out.alias("held_out"), F.when(F.col("readable"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                           F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"))
