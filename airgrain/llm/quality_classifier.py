"""Score text quality with a small convolutional network over bytes, in numpy.

A filter reads eight bytes, and steps on by four. The filters' answers are
averaged over chunks of 256 bytes that overlap by half and cover the whole
text; a second layer reads each chunk's averages, and the largest answer of any
chunk goes into one probability. So a text is found to be poor by its worst
stretch, wherever that is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

STEP = 4  # bytes from one place of a filter to the next; a filter reads two steps
HALF = 32  # steps in half a chunk
BYTE_DIM, FILTERS, UNITS = 8, 32, 24
BYTES_AT_ONCE = 2_000_000  # whole halves of chunks

TRAINING_ROWS = 4000
TRAINING_BYTES = 50_000  # longer texts are left out of the training sample
TRAINING_STEPS = 900
BATCH = 48
POOR_TEXTS_WEIGHT = 2.0

GOOD_SCORE = 0.3  # texts that score less are poor


class ByteNetwork:
    """The network; ``weights`` maps names to arrays."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights

    @classmethod
    def untrained(cls, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls({
            "bytes": normal(1, 256, BYTE_DIM),
            "filters": normal((2 * STEP * BYTE_DIM) ** -0.5, STEP * BYTE_DIM, 2 * FILTERS),
            "filters_at": np.zeros(FILTERS, np.float32),
            "units": normal(2 * FILTERS**-0.5, FILTERS, UNITS),
            "units_at": np.zeros(UNITS, np.float32),
            "out": normal(UNITS**-0.5, UNITS),
            "out_at": np.zeros(1, np.float32),
        })

    def forward(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Every layer's values for ``texts``; ``logits`` has one for each text."""
        w, half = self.weights, STEP * HALF
        halves = np.array([max(2, -(-len(t) // half)) for t in texts])
        data = np.frombuffer(b"".join(t.ljust(n * half, b"\0") for t, n in zip(texts, halves, strict=True)), np.uint8)
        steps = w["bytes"][data].reshape(-1, STEP * BYTE_DIM)
        both = steps @ w["filters"]
        answers = both[:, :FILTERS] + w["filters_at"]
        answers[:-1] += both[1:, FILTERS:]
        ends = np.cumsum(halves)
        answers[ends[:-1] * HALF - 1] -= both[ends[:-1] * HALF, FILTERS:]  # a text doesn't see the next one
        np.maximum(answers, 0, out=answers)
        means = answers.reshape(-1, HALF, FILTERS).mean(1)
        first = np.delete(np.arange(ends[-1]), ends - 1)  # chunks: each half with the next one of its text
        chunks = (means[first] + means[first + 1]) / 2
        units = np.maximum(chunks @ w["units"] + w["units_at"], 0)
        starts = ends - halves - np.arange(len(texts))
        top = np.maximum.reduceat(units, starts)
        return {
            "data": data, "steps": steps, "answers": answers, "ends": ends, "first": first, "chunks": chunks, "units": units,
            "counts": halves - 1, "top": top, "logits": top @ w["out"] + w["out_at"],
        }

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        out = []
        for part in _by_size(texts, BYTES_AT_ONCE):
            logits = self._long_logits(part[0]) if len(part[0]) > BYTES_AT_ONCE else self.forward(part)["logits"]
            out.append(1 / (1 + np.exp(-logits.astype(float))))
        return np.concatenate(out) if out else np.empty(0)

    def _long_logits(self, text: bytes) -> np.ndarray:
        """The logit of a text that is read in ranges, so that its layers never lie in memory whole.

        Ranges overlap by two halves of a chunk. The last chunk of a range
        lacks the step that follows it, and is left to the next range.
        """
        top, start = np.zeros(UNITS, np.float32), 0
        while start + BYTES_AT_ONCE < len(text):
            units = self.forward([text[start : start + BYTES_AT_ONCE]])["units"][:-1]
            top, start = np.maximum(top, units.max(0)), start + BYTES_AT_ONCE - 2 * STEP * HALF
        top = np.maximum(top, self.forward([text[start:]])["top"])
        return top @ self.weights["out"] + self.weights["out_at"]

    def gradients(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the weighted mean log loss."""
        w, v = self.weights, self.forward(texts)
        error = ((1 / (1 + np.exp(-v["logits"])) - labels) * weights / weights.sum()).astype(w["out"].dtype)
        top = error[:, None] * w["out"]
        largest = v["units"] == np.repeat(v["top"], v["counts"], 0)
        top /= np.add.reduceat(largest, np.cumsum(v["counts"]) - v["counts"], dtype=np.int64)  # equal chunks share it
        units = np.where(largest & (v["units"] > 0), np.repeat(top, v["counts"], 0), 0)
        chunks = units @ w["units"].T / 2
        means = np.zeros((v["ends"][-1], FILTERS), np.float32)
        means[v["first"]] += chunks
        means[v["first"] + 1] += chunks
        answers = np.where(v["answers"] > 0, np.repeat(means / HALF, HALF, 0), 0)
        after = np.zeros_like(answers)
        after[1:] = answers[:-1]
        after[v["ends"][:-1] * HALF] = 0
        both = np.concatenate([answers, after], axis=1)
        data = (both @ w["filters"].T).reshape(-1, BYTE_DIM)
        return {
            "bytes": np.stack([np.bincount(v["data"], data[:, i], 256) for i in range(BYTE_DIM)], axis=1),
            "filters": v["steps"].T @ both, "filters_at": answers.sum(0), "units": v["chunks"].T @ units,
            "units_at": units.sum(0), "out": v["top"].T @ error, "out_at": error.sum(keepdims=True),
        }


def _by_size(texts: list[bytes], most: int) -> Iterator[list[bytes]]:
    """``texts`` in order, in parts of at most ``most`` bytes, one text at least."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def train(texts: list[bytes], labels: np.ndarray, seed: int = 0, steps: int = TRAINING_STEPS) -> ByteNetwork:
    """Fit the network by Adam on random batches; without texts it stays untrained."""
    network, rng = ByteNetwork.untrained(seed), np.random.default_rng(seed)
    if not texts:
        return network
    moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in network.weights.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(texts), BATCH)
        weights = np.where(labels[chosen] > 0, 1.0, POOR_TEXTS_WEIGHT)
        found = network.gradients([texts[i] for i in chosen], labels[chosen], weights)
        rate = 0.004 * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in found.items():
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            network.weights[k] -= (rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Fit the network on ``labels.quality`` (0 or 1) of at most ``rows`` documents that aren't held out.

    The sample takes the documents whose hashed doc_id is smallest, without
    those of over ``TRAINING_BYTES``, and one text of each doc_id, so it has a
    bounded size on the driver.
    """
    known = labels.where("quality IS NOT NULL").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = documents.where(F.octet_length("text") <= TRAINING_BYTES).select("doc_id", "text")
    texts = texts.join(F.broadcast(chosen.distinct()), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    sample = texts.toPandas().sort_values(["doc_id", "text", "quality"])
    return train([t.encode() for t in sample["text"]], sample["quality"].to_numpy(np.float32))


def quality_score(network: ByteNetwork, text: str = "text") -> Column:
    """The probability (double) that the text in column ``text`` is good; a null text counts as empty."""

    def score(texts: pd.Series) -> pd.Series:
        parts = (texts.iloc[i : i + 500] for i in range(0, len(texts), 500))
        return pd.Series(np.concatenate([network.scores([(t or "").encode() for t in p]) for p in parts] or [[]]))

    return F.pandas_udf(score, DoubleType())(F.coalesce(F.col(text).cast("string"), F.lit("")))
