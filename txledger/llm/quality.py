"""Quality classifier: word vectors by random indexing, pooled per document,
and a small neural network with calibrated probabilities."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txledger.llm.byte_text import SPACE, portions, runs, span_hashes, utf8

WORDS, DIMS, MARKS = 8192, 32, 4  # hashed vocabulary; vector size; marks in each word's index vector

_choose = np.random.default_rng(11)
_PLACES = np.stack([_choose.permutation(DIMS)[:MARKS] for _ in range(WORDS)])
_SIGNS = _choose.choice([-1.0, 1.0], (WORDS, MARKS))

_KINDS = np.full(256, 1, np.uint8)  # 0 white space, 1 symbols, 2 letters and digits
_KINDS[SPACE] = 0
_KINDS[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = 2


def word_numbers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed numbers of all words and symbol runs, and each text's range."""
    kinds = _KINDS[data]
    found = [runs(kinds == k, bounds) for k in (1, 2)]
    starts, ends = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    return (span_hashes(data, starts, ends) % np.uint64(WORDS)).astype(np.int64), np.searchsorted(starts, bounds)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of the hashed vocabulary from every text: each word gathers the
    index vectors of its neighbours, so words used alike get like vectors."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS * DIMS)
        for batch in portions(batches, "text"):
            numbers, ranges = word_numbers(*utf8(batch.column("text")))
            inner = np.ones(max(len(numbers) - 1, 0), bool)
            inner[ranges[(ranges > 0) & (ranges < len(numbers))] - 1] = False
            left, right = numbers[:-1][inner], numbers[1:][inner]
            for word, neighbour in ((left, right), (right, left)):
                for k in range(MARKS):
                    total += np.bincount(word * DIMS + _PLACES[neighbour, k], _SIGNS[neighbour, k], WORDS * DIMS)
        vectors = total.reshape(WORDS, DIMS)
        used = np.flatnonzero(vectors.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(vectors[used, d]) for d in range(DIMS))], ["word", *(f"d{d}" for d in range(DIMS))])

    names = [f"d{d}" for d in range(DIMS)]
    parts = docs.select("text").mapInArrow(gather, "word long, " + ", ".join(f"{n} double" for n in names))
    rows = parts.groupBy("word").agg(*(F.sum(n).alias(n) for n in names)).toPandas()  # at most WORDS rows
    vectors = np.zeros((WORDS, DIMS), np.float32)
    vectors[rows["word"].to_numpy()] = rows[names].to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(data: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector and the logarithm of its word count."""
    numbers, ranges = word_numbers(data, bounds)
    sums = np.zeros((len(bounds) - 1, vectors.shape[1]), np.float32)
    some = np.diff(ranges) > 0
    if some.any():
        sums[some] = np.add.reduceat(vectors[numbers], ranges[:-1][some], axis=0)
    counts = np.diff(ranges)[:, None]
    return np.hstack([sums / np.maximum(counts, 1), np.log1p(counts) / 10]).astype(np.float32)


class Network:
    """Two dense layers; the outputs are divided by a temperature fitted on
    rows that the weights were not trained on."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 5):
        self.prior = float((labels.sum() + 1) / (len(labels) + 2))
        self.trained = len(np.unique(labels)) == 2 and len(labels) >= 20
        if not self.trained:
            return
        random = np.random.default_rng(seed)
        order = random.permutation(len(labels))
        held, rest = order[: len(order) // 5], order[len(order) // 5:]
        self.mean, self.spread = inputs[rest].mean(0), inputs[rest].std(0) + 1e-6
        self.weights = [random.normal(0, (2 / inputs.shape[1]) ** 0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
                        random.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1)]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        x, y = (inputs - self.mean) / self.spread, labels.astype(float)
        for _ in range(epochs):
            random.shuffle(rest)
            for at in range(0, len(rest), 128):
                rows, step = rest[at: at + 128], step + 1
                inner = np.maximum(x[rows] @ self.weights[0] + self.weights[1], 0)
                error = (1 / (1 + np.exp(-(inner @ self.weights[2] + self.weights[3]))) - y[rows]) / len(rows)
                back = np.outer(error, self.weights[2]) * (inner > 0)
                slopes = [x[rows].T @ back + 1e-4 * self.weights[0], back.sum(0), inner.T @ error, error.sum(keepdims=True)]
                for w, g, a, b in zip(self.weights, slopes, first, second):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= 0.003 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
        outputs = self.outputs(inputs[held])
        losses = {t: np.logaddexp(0, np.where(labels[held] == 1, -outputs, outputs) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        self.temperature = min(losses, key=losses.get)

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        inner = np.maximum((inputs - self.mean) / self.spread @ self.weights[0] + self.weights[1], 0)
        return inner @ self.weights[2] + self.weights[3]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        if not self.trained:  # too few labels, or all alike
            return np.full(len(inputs), self.prior)
        return 1 / (1 + np.exp(-np.clip(self.outputs(inputs) / self.temperature, -50, 50)))


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, max_rows: int = 20_000) -> Network:
    """Train on at most `max_rows` labelled documents, those with the smallest
    hash of their id. `labels` has doc_id and label (0 or 1; null is left out)."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    sample = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(list(pooled(*utf8(batch.column("text")), shared.value)))], ["doc_id", "label", "inputs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(sample, "doc_id").mapInArrow(pool, f"doc_id {kind}, label int, inputs array<float>")
    rows = texts.toPandas().sort_values(["doc_id", "label"])
    inputs = np.array(rows["inputs"].tolist(), np.float32).reshape(len(rows), vectors.shape[1] + 1)
    return Network(inputs, rows["label"].to_numpy())


def quality_scores(docs: DataFrame, vectors: np.ndarray, network: Network, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: doc_id, score (probability of label 1) and
    predicted (1 from `threshold` on). Takes `doc_id` and `text` only; null
    counts as empty, and empty texts are scored like others."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in portions(batches, "text", 1 << 20):
            found = network.probabilities(pooled(*utf8(batch.column("text")), vectors)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found), pa.array((found >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
