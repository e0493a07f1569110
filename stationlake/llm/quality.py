"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector. Its word vector is the sum of its
neighbours' index vectors over the whole corpus, so words used alike are close.
A document is described by the mean and spread of its words' vectors and by how
much they change from one word to the next; a two-layer network turns that
into a probability, which is calibrated with a temperature on rows kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.toxicity import fold, labelled_texts
from stationlake.llm.words import mix, run_hashes, slices, utf8

#: Labelled documents to learn from, at most; a fixed choice by hash of their ids.
LEARN_ROWS = 20_000

#: Hash buckets of words, length of their vectors, and places filled in an index vector.
WORDS, SIZE, FILLED = 4096, 32, 4

#: Rows of the table of word vectors that are summed in one piece, and pieces summed at a time.
PIECES, FAN = 16, 64

#: Hidden units, passes over the labelled rows, and rows in a step.
HIDDEN, PASSES, STEP = 32, 30, 256

#: Text in bytes whose word vectors are held at a time.
TEXT = 1 << 20

_KINDS = np.full(256, 3, np.uint8)  # 0 white space, 1 letters, 2 digits, 3 anything else
_KINDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_KINDS[65:91] = _KINDS[97:123] = _KINDS[128:] = 1
_KINDS[48:58] = 2
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * (_KINDS > 0)

_random = np.random.default_rng(11)
_PLACES = np.argsort(_random.random((WORDS, SIZE)), axis=1)[:, :FILLED]
_SIGNS = _random.choice(np.array([-1, 1]), (WORDS, FILLED))


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of letters, digits or signs, as written, and where each text's begin."""
    data, at = utf8(texts)
    kinds = _KINDS[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kinds[1:] != kinds[:-1]
    begins[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & (kinds > 0))
    return (run_hashes(data, starts, _VALUES.__getitem__) % np.uint64(WORDS)).astype(np.int64), np.searchsorted(starts, at)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the neighbours' index vectors of every word in a partition."""
    total = np.zeros(WORDS * SIZE)
    for batch in batches:
        for rows in slices(batch, "text"):
            bucket, at = words(rows.column("text"))
            near = np.ones(max(0, len(bucket) - 1), bool)
            near[at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(bucket))] - 1] = False
            left, right = bucket[:-1][near], bucket[1:][near]
            for a, b in ((left, right), (right, left)):
                for k in range(FILLED):
                    total += np.bincount(a * SIZE + _PLACES[b, k], _SIGNS[b, k], WORDS * SIZE)
    pieces = [x.astype(np.float64).tobytes() for x in np.split(total, PIECES)]
    yield pa.RecordBatch.from_pydict({"piece": pa.array(range(PIECES), pa.int32()), "sums": pa.array(pieces, pa.binary())})


def _sum(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py()) for x in table.column("sums"))
    return pa.table({"piece": table.column("piece")[:1].cast(pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors of all word buckets, learned from all texts."""
    kind = "piece int, sums binary"
    sums = (
        documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .mapInArrow(_neighbours, kind)
        .groupBy("piece", F.pmod(F.xxhash64("sums"), F.lit(FAN)))
        .applyInArrow(_sum, kind)
        .groupBy("piece")
        .applyInArrow(_sum, kind)
    )
    pieces = sorted(sums.collect())
    vectors = np.concatenate([np.zeros(0), *(np.frombuffer(x["sums"]) for x in pieces)])
    vectors = vectors.reshape(-1, SIZE) if len(vectors) else np.zeros((WORDS, SIZE))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def describe(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's pooled word vectors: mean, spread, mean change between neighbours; and its length."""
    bucket, at = words(texts)
    n = np.diff(at)
    held = np.flatnonzero(n)
    out = np.zeros((len(n), 3 * SIZE + 1), np.float32)
    if len(held):
        own = vectors[bucket]
        change = np.zeros_like(own)
        np.abs(own[1:] - own[:-1], out=change[1:])
        change[at[held]] = 0
        count = n[held, None]
        mean = np.add.reduceat(own, at[held]) / count
        out[held, :SIZE] = mean
        out[held, SIZE : 2 * SIZE] = np.sqrt(np.maximum(np.add.reduceat(own**2, at[held]) / count - mean**2, 0))
        out[held, 2 * SIZE : 3 * SIZE] = np.add.reduceat(change, at[held]) / np.maximum(count - 1, 1)
        out[held, -1] = np.log1p(n[held])
    return out


class Network:
    """One hidden layer of tanh units and a temperature over standardised inputs."""

    def __init__(self, values: list[np.ndarray]):
        self.mean, self.spread, self.inner, self.inner_bias, self.outer, self.rest = values

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh((inputs - self.mean) / self.spread @ self.inner + self.inner_bias)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        bias, temperature = self.rest
        return 1 / (1 + np.exp(-((self._hidden(inputs) @ self.outer + bias) / temperature).clip(-500, 500)))

    @classmethod
    def learn(cls, inputs: np.ndarray, labels: np.ndarray) -> Network:
        """Fit log loss with Adam on four fifths of the rows, then the temperature on the rest."""
        random = np.random.default_rng(5)
        order = random.permutation(len(labels))
        apart, learn = order[: len(order) // 5], order[len(order) // 5 :]
        mean, spread = (inputs.mean(axis=0), inputs.std(axis=0) + 1e-3) if len(labels) else (0.0, 1.0)
        width = 3 * SIZE + 1
        net = cls([mean, spread, random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([0.0, 1.0])])
        state = [np.zeros((2, *x.shape)) for x in (net.inner, net.inner_bias, net.outer, net.rest[:1])]
        step = 0
        for _ in range(PASSES):
            for rows in np.array_split(random.permutation(learn), max(1, len(learn) // STEP)):
                if not len(rows):
                    continue
                step += 1
                hidden, own = net._hidden(inputs[rows]), (inputs[rows] - mean) / spread
                slope = (1 / (1 + np.exp(-(hidden @ net.outer + net.rest[0]).clip(-500, 500))) - labels[rows]) / len(rows)
                back = slope[:, None] * net.outer * (1 - hidden**2)
                moves = (own.T @ back + 1e-4 * net.inner, back.sum(axis=0), hidden.T @ slope + 1e-4 * net.outer, np.array([slope.sum()]))
                for value, s, g in zip((net.inner, net.inner_bias, net.outer, net.rest[:1]), state, moves, strict=True):
                    s[0] = 0.9 * s[0] + 0.1 * g
                    s[1] = 0.999 * s[1] + 0.001 * g**2
                    value -= 0.005 * (s[0] / (1 - 0.9**step)) / (np.sqrt(s[1] / (1 - 0.999**step)) + 1e-8)
        raw = net._hidden(inputs[apart]) @ net.outer + net.rest[0]
        tried = np.exp(np.linspace(-1, 2, 61))
        sign = 2 * labels[apart] - 1
        net.rest[1] = tried[np.argmin([np.logaddexp(0, -sign * raw / t).sum() for t in tried])] if len(apart) >= 20 else 1.0
        return net


def learn_quality(documents: DataFrame, labels: DataFrame, vectors: np.ndarray, label: str = "quality", most: int = LEARN_ROWS) -> Network:
    """Fit the network to the labelled documents, ``most`` of them at the most.

    ``labels`` has ``doc_id`` and the label, 1 or 0; other values are ignored,
    and of several labels of one document the highest counts."""
    held = documents.sparkSession.sparkContext.broadcast(vectors)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", TEXT):
                inputs = [x.tobytes() for x in describe(rows.column("text"), held.value)]
                yield pa.RecordBatch.from_pydict({"label": rows.column("label"), "inputs": pa.array(inputs, pa.binary())})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column("label").to_numpy(), b"".join(b.column("inputs").to_pylist())) for b in batches]
        labels = np.concatenate([np.empty(0), *(x for x, _ in rows)])
        inputs = np.frombuffer(b"".join(x for _, x in rows), np.float32).reshape(len(labels), -1 if len(labels) else 3 * SIZE + 1)
        order = np.lexsort((*inputs.T[:3], labels))  # the same rows in any order give the same network
        net = Network.learn(inputs[order].astype(np.float64), labels[order])
        parts = (net.mean, net.spread, net.inner, net.inner_bias, net.outer, net.rest)
        yield pa.RecordBatch.from_pydict({"part": pa.array([np.asarray(x, np.float64).tobytes() for x in parts], pa.binary())})

    found = (
        labelled_texts(documents, labels, label, most)
        .mapInArrow(described, "label int, inputs binary")
        .repartition(1)
        .mapInArrow(fit, "part binary")
        .collect()
    )
    values = [np.frombuffer(x["part"]) for x in found]
    values[2] = values[2].reshape(3 * SIZE + 1, HIDDEN)
    return Network(values)


def score_quality(documents: DataFrame, vectors: np.ndarray, network: Network, score: str = "quality") -> DataFrame:
    """The documents with each whole text's probability of good quality in a new last column.

    All rows and columns stay; a column of the new one's name is replaced. A
    null text counts as empty, and an empty one is described by zeros."""
    held = documents.sparkSession.sparkContext.broadcast((vectors, network))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        vectors, network = held.value
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [network.scores(describe(rows.column("text"), vectors)) for rows in slices(batch, "text", TEXT)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return documents.withColumn(score, scored(F.col("text").cast("string")))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside fold 1 of 3."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    vectors = word_vectors(documents)
    scored = score_quality(documents, vectors, learn_quality(documents, labels, vectors), "score")
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
