"""Toxic documents by a factorization machine over hashed terms.

Each term of a text (a word, or the start of one) adds its own weight, and each
pair of terms adds the product of their factors. So a word that is harmless
alone can count beside another one, such as a group's name beside an insult.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.words import mix, run_hashes, slices
from stationlake.session import cut_lineage

#: Labelled documents to learn from, at most; a fixed choice by hash of their ids.
LEARN_ROWS = 20_000

#: Buckets that terms are hashed to, and the labelled texts that a term must be in to be learned.
BUCKETS, LEAST_TEXTS = 1 << 24, 3

#: Factors of a term, texts learned from at a time, and how often: all texts so many times, and so many steps at least.
FACTORS, BATCH, ROUNDS, STEPS = 8, 256, 3, 200

#: Chi-squared value from which on a term is learned at full speed, and the least speed of the others.
EVIDENCE, SLOWEST = 100.0, 0.01

#: Bytes of text that a task cuts into terms at a time; temporary arrays take about a hundred times as much.
TEXT = 1 << 18

#: Letters at the start of a word that make a term of their own.
STARTS = (4, 5, 6, 8)

#: Letters in a row that make a term in scripts that leave no blanks between words, and those scripts' ranges.
GRAMS = (1, 2, 3)
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of each character: 0 for a sign or blank, 1 for a letter, digit or accent, 2 for one of an unspaced script."""
    kinds = np.array([unicodedata.category(chr(k))[0] in "LMN" for k in range(0x110000)], np.uint8)
    for first, last in UNSPACED:
        kinds[first : last + 1] *= 2
    return kinds


def _values(letters: np.ndarray) -> np.ndarray:
    return mix(letters.astype(np.uint64)) * (letters > 0)


def terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different buckets of each text's terms, and the text each belongs to.

    Terms are the words, which end at every blank or sign, and their starts; in
    scripts without blanks all short runs of letters. ``wanted`` has a true
    value for each bucket to look for; without it all are."""
    values = [x.lower() if x else "" for x in texts.to_pylist()]
    data = np.frombuffer("\n".join([*values, ""]).encode("utf-32-le", "replace"), np.uint32)
    at = np.cumsum([0, *(len(x) + 1 for x in values)])
    kinds = _kinds()[data]
    found = []

    def add(hashes: np.ndarray, places: np.ndarray) -> None:
        bucket = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
        if wanted is not None:
            own = wanted[bucket]
            bucket, places = bucket[own], places[own]
        found.append((np.searchsorted(at, places, side="right") - 1) * BUCKETS + bucket)

    for kind, lengths in ((1, STARTS), (2, GRAMS)):
        letters = np.where(kinds == kind, data, 0)
        begins = letters > 0
        if kind == 1:
            begins[1:] &= letters[:-1] == 0
        places = np.flatnonzero(begins)
        if kind == 1:
            add(run_hashes(letters, places, _values), places)
        code = np.zeros(len(places), np.uint64)
        for k in range(max(lengths)):
            # Every text ends with a line feed, so only runs that are over already could pass the end.
            letter = letters[np.minimum(places + k, len(letters) - 1)]
            places, code, letter = places[letter > 0], code[letter > 0], letter[letter > 0]
            code = mix(code + letter + np.uint64(k << 32))
            if k + 1 in lengths:
                add(code, places)
    pairs = np.unique(np.concatenate(found))
    return pairs % BUCKETS, pairs // BUCKETS


class FactorizationMachine:
    """Weights and factors of all terms learned."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, bias: float):
        """``weights`` has a row for each of the sorted ``buckets``: its own weight, then its factors."""
        self.buckets, self.weights, self.bias = buckets, weights, bias
        self.wanted = np.zeros(BUCKETS, bool)
        self.wanted[buckets] = True

    def _raw(self, own: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of texts with one term at least, from the weights of their terms; and the sums of those."""
        total = np.add.reduceat(own, begins, axis=0, dtype=np.float64)
        squares = np.add.reduceat((own[:, 1:] ** 2).sum(axis=1), begins, dtype=np.float64)
        return self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(axis=1) - squares), total

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label for each text."""
        raw = np.full(len(texts), self.bias)
        buckets, owner = terms(texts, self.wanted)
        if len(buckets):
            known, begins = np.unique(owner, return_index=True)
            raw[known] = self._raw(self.weights[np.searchsorted(self.buckets, buckets)], begins)[0]
        return _chance(raw)

    @classmethod
    def learn(cls, buckets: np.ndarray, evidence: np.ndarray, terms: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
        """Fit log loss with AdaGrad, some texts at a time.

        ``terms`` has the places in ``buckets`` of all texts' terms, ``sizes``
        their number for each text. Terms with more ``evidence`` of their own
        move faster, so that chance likenesses of rare ones explain nothing
        that a telling term can."""
        n, positive = len(labels), labels.sum()
        random = np.random.default_rng(7)
        start = np.zeros((len(buckets), 1 + FACTORS), np.float32)
        start[:, 1:] = random.normal(0, 0.01, (len(buckets), FACTORS))
        model = cls(buckets, start, float(np.log((positive + 0.5) / (n - positive + 0.5))))
        at = np.concatenate([[0], np.cumsum(sizes)])
        filled = np.flatnonzero(sizes)
        if not len(filled):
            return model
        # Texts come in any order; one that depends on their terms alone makes reruns agree.
        marks = np.array([mix(terms[at[r] : at[r + 1]].astype(np.uint64) + np.uint64(1)).sum() for r in filled])
        rows = random.permutation(filled[np.lexsort((labels[filled], marks))])
        speed = 0.2 * np.clip(evidence / EVIDENCE, SLOWEST, 1).astype(np.float32)[:, None]
        squares, bias_squares = np.ones_like(model.weights), 1.0
        batches = [rows[k : k + BATCH] for k in range(0, len(rows), BATCH)]
        for step in range(max(ROUNDS * len(batches), STEPS)):
            batch = batches[step % len(batches)]
            size = sizes[batch]
            used, k = np.unique(np.concatenate([terms[at[r] : at[r + 1]] for r in batch]), return_inverse=True)
            own = model.weights[used][k]
            raw, total = model._raw(own, np.cumsum(size) - size)
            slope = _chance(raw) - labels[batch]
            each = np.repeat(slope, size)
            moves = np.empty((len(used), 1 + FACTORS), np.float32)
            moves[:, 0] = np.bincount(k, each)
            for f in range(1, 1 + FACTORS):
                moves[:, f] = np.bincount(k, np.repeat(slope * total[:, f], size) - each * own[:, f])
            squares[used] += moves**2
            model.weights[used] -= speed[used] * moves / np.sqrt(squares[used])
            bias_squares += slope.sum() ** 2
            model.bias -= float(0.2 * slope.sum() / np.sqrt(bias_squares))
        return model


def _chance(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-raw.clip(-500, 500)))


def _lists(buckets: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """One list of buckets for each of ``n`` texts."""
    at = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(buckets.astype(np.int32)))


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text", TEXT):
            yield pa.RecordBatch.from_pydict({"label": rows.column("label"), "buckets": _lists(*terms(rows.column("text")), rows.num_rows)})


def known_terms(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The buckets seen in ``LEAST_TEXTS`` texts or more, in order, and what each tells about the label by its chi-squared value.

    ``rows`` has ``label`` (1 or 0) and each text's different ``buckets``."""
    n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = positive / max(1, n)
    found = (
        rows.select("label", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("seen"), F.sum("label").alias("hits"))
        .where(F.col("seen") >= LEAST_TEXTS)
        .toArrow()
        .sort_by("bucket")
    )
    seen, hits = (found.column(c).to_numpy().astype(float) for c in ("seen", "hits"))
    spread = seen * share * (1 - share) * (1 - seen / max(1, n))
    evidence = np.where(spread > 0, (hits - seen * share) ** 2 / np.where(spread > 0, spread, 1), 0)
    return found.column("bucket").to_numpy().astype(np.int64), evidence


def _places(batches: Iterator[pa.RecordBatch], buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``buckets`` of all texts' terms, their number for each text, and the labels.

    Texts are looked up a few at a time, into one buffer that grows, so that
    hardly more than the result is held."""
    places, sizes, labels = bytearray(), [np.empty(0, np.int64)], [np.empty(0)]
    for batch in batches:
        for row in range(0, batch.num_rows, BATCH):
            part = batch.slice(row, BATCH)
            lists = part.column("buckets")
            own = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            k = np.searchsorted(buckets, own).clip(max=max(0, len(buckets) - 1))
            known = buckets[k] == own if len(buckets) else np.zeros(len(own), bool)
            places += k[known].astype(np.int32).tobytes()
            sizes.append(np.bincount(owner[known], minlength=len(lists)))
            labels.append(part.column("label").to_numpy().astype(float))
    return np.frombuffer(places, np.int32), np.concatenate(sizes), np.concatenate(labels)


def _fit(buckets: np.ndarray, evidence: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fit the machine to all rows."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FactorizationMachine.learn(buckets, evidence, *_places(batches, buckets))
        yield pa.RecordBatch.from_pydict({"bias": pa.array([model.bias]), "weights": pa.array([model.weights.tobytes()], pa.binary())})

    return fit


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Text and label of at most so many labelled documents, chosen by a hash of their ids."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def learn_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", most: int = LEARN_ROWS) -> FactorizationMachine:
    """Fit the model to the labelled documents, ``most`` of them at the most.

    ``labels`` has ``doc_id`` and the label, 1 or 0; other values are ignored,
    and of several labels of one document the highest counts. Terms are counted
    by all tasks; one fits the model, with every term seen in a few texts."""
    texts = cut_lineage(labelled_texts(documents, labels, label, most).mapInArrow(_terms_of, "label int, buckets array<int>"))
    buckets, evidence = known_terms(texts)
    fitted = texts.repartition(1).mapInArrow(_fit(buckets, evidence), "bias double, weights binary").first()
    if fitted is None:
        return FactorizationMachine.learn(buckets, evidence, np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))
    return FactorizationMachine(buckets, np.frombuffer(fitted["weights"], np.float32).reshape(-1, 1 + FACTORS), fitted["bias"])


def score_toxicity(documents: DataFrame, model: FactorizationMachine, score: str = "toxicity") -> DataFrame:
    """The documents with each whole text's probability of being toxic in a new last column.

    All rows and columns stay; a column of the new one's name is replaced. A
    null or empty text gets the score of a text without any known term."""
    held = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [held.value.scores(rows.column("text")) for rows in slices(batch, "text", TEXT)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return documents.withColumn(score, scored(F.col("text").cast("string")))


def fold(doc_id: str, folds: int) -> F.Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def toxic_documents(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside fold 0 of 5."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    scored = score_toxicity(documents.select("doc_id", "text"), learn_toxicity(documents, labels), "score")
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
