"""Score the quality of texts with word vectors and a small network.

Word vectors come from random indexing: each word has a fixed sparse random
vector, and a word's own vector is the sum of those of its neighbours over
the whole corpus. Words share a bounded table by their hash, so the vectors
fit in memory whatever the corpus. A document is the mean of its words'
vectors; a network with one hidden layer turns that into a probability, which
a temperature calibrates on rows kept out of the training.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bpe_vocabulary import Memo
from slotwise.llm.tables import settle

# Rows and length of the table of word vectors; 1 MB in all.
VECTORS = 8192
LENGTH = 32

# Entries of a word's random vector that are not zero.
SPARSE = 4

# The network learns from at most this many labelled documents.
TRAINING_ROWS = 20_000

HIDDEN = 32
SEED = 7

_WORD = re.compile(r"\w+|[^\w\s]+")
_WORDS_REMEMBERED = 500_000

# Words taken at a time when neighbours are summed.
_CHUNK = 500_000


def _row_of(word: str) -> int:
    """A word's row in the table; row 0 stands for the end of a text."""
    return 1 + crc32(word.encode()) % (VECTORS - 1)


_rows = Memo(_row_of, _WORDS_REMEMBERED)


def word_rows(text: str | None) -> np.ndarray:
    """The rows of a text's words and of its runs of signs, in order."""
    words = _WORD.findall(text or "")
    return np.fromiter(map(_rows.__getitem__, words), dtype=np.int32, count=len(words))


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each row's random vector."""
    random = np.random.default_rng(SEED)
    return random.integers(0, LENGTH, (VECTORS, SPARSE)), random.choice([-1.0, 1.0], (VECTORS, SPARSE))


def neighbour_sums(rows: np.ndarray) -> np.ndarray:
    """For each row of the table the sum of its neighbours' random vectors."""
    places, signs = _random_vectors()
    total = np.zeros(VECTORS * LENGTH)
    for start in range(0, len(rows) - 1, _CHUNK):
        part = rows[start : start + _CHUNK + 1]
        for word, near in ((part[:-1], part[1:]), (part[1:], part[:-1])):
            at = word[:, None] * LENGTH + places[near]
            total += np.bincount(at.ravel(), signs[near].ravel(), VECTORS * LENGTH)
    return total.reshape(VECTORS, LENGTH)


def _sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((VECTORS, LENGTH))
    edge = np.zeros(1, dtype=np.int32)
    for batch in batches:
        parts, size = [edge], 1
        for text in batch.column(0):
            parts += (word_rows(text.as_py()), edge)
            size += len(parts[-2]) + 1
            if size > _CHUNK:
                total += neighbour_sums(np.concatenate(parts))
                parts, size = [edge], 1
        total += neighbour_sums(np.concatenate(parts))
    used = np.flatnonzero(total.any(axis=1))
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(total[used].ravel(), pa.float32()), LENGTH)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), vectors.cast(pa.list_(pa.float32()))], ["row", "vector"]
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors, each of length 1, from all texts of ``docs``."""
    sums = docs.select("text").mapInArrow(_sum_batches, "row int, vector array<float>")
    entries = [F.sum(F.get("vector", F.lit(i))).alias(f"v{i}") for i in range(LENGTH)]
    table = np.zeros((VECTORS, LENGTH))
    for row, *vector in sums.groupBy("row").agg(*entries).collect():  # at most one row for each of the table
        table[row] = vector
    size = np.linalg.norm(table, axis=1, keepdims=True)
    return (table / np.where(size > 0, size, 1)).astype(np.float32)


def _pool_batches(batches: Iterable[pa.RecordBatch], vectors: Broadcast) -> Iterator[pa.RecordBatch]:
    table = vectors.value
    for batch in batches:
        pooled = np.zeros((batch.num_rows, LENGTH), dtype=np.float32)
        for i, text in enumerate(batch.column(1)):
            counts = np.bincount(word_rows(text.as_py()), minlength=1)
            if used := int(counts.sum()):
                words = np.flatnonzero(counts)
                pooled[i] = counts[words] @ table[words] / used
        features = pa.FixedSizeListArray.from_arrays(pa.array(pooled.ravel()), LENGTH).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), features], ["doc_id", "features"])


@dataclass
class Network:
    """Two layers over standardised features, and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        hidden = np.tanh((features - self.mean) / self.scale @ a + b)
        return hidden @ c + d[0]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def train_network(features: np.ndarray, labels: np.ndarray, steps: int = 1500) -> Network:
    """Fit by Adam on four fifths of the rows; calibrate on the others.

    Without rows of both labels every score is the share of label 1, or one
    half if there are no rows at all.
    """
    random = np.random.default_rng(SEED)
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        constant = np.log((share + 1e-6) / (1 - share + 1e-6))
        zeros = [np.zeros((LENGTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([constant])]
        return Network(np.zeros(LENGTH), np.ones(LENGTH), zeros)
    order = random.permutation(len(labels))
    kept_out, used = order[: len(order) // 5], order[len(order) // 5 :]
    mean, scale = features[used].mean(axis=0), features[used].std(axis=0) + 1e-6
    layers = [
        random.normal(0, LENGTH**-0.5, (LENGTH, HIDDEN)),
        np.zeros(HIDDEN),
        random.normal(0, HIDDEN**-0.5, HIDDEN),
        np.zeros(1),
    ]
    network = Network(mean, scale, layers)
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, steps + 1):
        rows = random.choice(used, min(256, len(used)))
        x = (features[rows] - mean) / scale
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -50, 50))) - labels[rows]) / len(rows)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] -= 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(kept_out):
        network.temperature = _best_temperature(network.logits(features[kept_out]), labels[kept_out])
    return network


def _best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    signed = np.where(labels > 0, logits, -logits)
    return min(np.geomspace(0.25, 8, 61), key=lambda t: np.logaddexp(0, -signed / t).sum())


def _score_batches(batches: Iterable[pa.RecordBatch], network: Network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = batch.column(1).flatten().to_numpy().reshape(-1, LENGTH)
        scores = pa.array(network.probability(features), pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, from its text alone.

    ``labels`` has ``(doc_id, quality)`` with 1 for good texts; the network
    learns from about ``training_rows`` of them at most, picked by a hash of the id.
    Null and empty texts are scored as a text without words. Labels that are
    null or belong to no document are not used. Repeated rows get equal scores.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs))
    pooled = settle(
        docs.select("doc_id", "text").mapInArrow(
            partial(_pool_batches, vectors=vectors), "doc_id bigint, features array<float>"
        ),
        "pooled-vectors",
    )
    given = labels.select("doc_id", "quality").where("quality is not null").dropDuplicates(["doc_id"])
    known = pooled.join(given, "doc_id")
    share = training_rows / max(known.count(), 1)
    # picked by a hash, so that the executors send little more than the sample
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30))
    sample = known.where(picked).select("features", "quality").limit(training_rows).collect()
    features = np.array([r.features for r in sample], dtype=np.float32).reshape(-1, LENGTH)
    network = train_network(features, np.array([r.quality for r in sample], dtype=np.float64))
    return pooled.mapInArrow(partial(_score_batches, network=network), "doc_id bigint, score double")
