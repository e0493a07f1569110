"""Probability of whole texts under a word model learned from the corpus.

The model is a trie: first a word, then the words that came before it. It is cut
by word into parts that grow in number with the corpus, so no machine holds it
all: the texts' words travel to the part that knows them, and the sums come back.
Both levels of a part are sequences that only rise, kept in Elias-Fano form, and
every pair has its smoothed probability in 16 bits. A pair is found by a successor
search that begins at its word's own pairs.

After a word ``v`` seen ``n(v)`` times, ``w`` has the probability
``(n(v, w) + S p(w)) / (n(v) + S)``, with ``p`` from counts of single words. That is
a product of ``p(w) + n(v, w) / S``, which the part of ``w`` knows, and ``S / (n(v) + S)``,
which the part of ``v`` knows. In a text each word and the end stand once before
another one (the end before the first word), so the part that is asked for a word
adds both of its factors, and nothing about ``v`` has to be sent to the part of ``w``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.ngram_join import _packed, _unpacked
from stationlake.llm.toxicity import fold
from stationlake.llm.words import slices, word_hashes
from stationlake.session import cut_lineage

#: Words of texts that one task looks up at a time, about.
PART = 1_500_000

#: How many occurrences of the word before weigh as much as the plain word counts.
SMOOTHING = 30.0

#: Stands for the end of a text.
END = np.uint64(0x5EED)

#: Steps of the stored factors for a factor of ten, and the power of ten that the lowest step stands for.
STEPS, LOWEST = 4000.0, -2.0


class RisingSequence:
    """A sorted sequence of whole numbers in Elias-Fano form.

    The low bits of each number are kept as they are; the high bits as one
    bit for each number and one for each step between them."""

    def __init__(self, values: np.ndarray):
        self.first = values[0] if len(values) else np.uint64(0)
        values = values - self.first
        top = int(values[-1]) if len(values) else 0
        self.low_bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if self.low_bits <= 8 * np.dtype(t).itemsize)
        self.low = (values & np.uint64((1 << self.low_bits) - 1)).astype(kind)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        # A one for each number, and a zero wherever the high bits go up by one; filled up with ones.
        self.steps = (int(high[-1]) if len(values) else 0) + 1
        marks = np.ones(-(-(len(values) + self.steps) // 64) * 64, bool)
        marks[: len(values) + self.steps] = False
        marks[high + np.arange(len(values))] = True
        self.marks = np.packbits(marks, bitorder="little").view(np.uint64)
        self.zeros = np.cumsum(64 - np.bitwise_count(self.marks).astype(np.int64)).astype(np.int32)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have high bits below each of these: the ones before a zero of the marks."""
        wanted = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, wanted, side="right")
        rest = wanted - np.where(word > 0, self.zeros[word - 1], 0)
        bits, place = ~self.marks[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            half = bits & np.uint64((1 << width) - 1)
            inside = np.bitwise_count(half)
            on = inside <= rest
            rest = rest - np.where(on, inside, 0)
            bits = np.where(on, bits >> np.uint64(width), half)
            place = place + np.where(on, width, 0)
        return np.where(high > 0, place - wanted, 0)

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number not below each wanted one, and whether it is equal."""
        n = len(self.low)
        inside = wanted >= self.first
        x = np.where(inside, wanted - self.first, np.uint64(0))
        high = x >> np.uint64(self.low_bits)
        known = high < np.uint64(self.steps)
        high = np.where(known, high, np.uint64(0)).astype(np.int64)
        low = x & np.uint64((1 << self.low_bits) - 1)
        a = self._below(high)
        # The ones that follow belong to numbers with the same high bits.
        word, bit = np.divmod(a + high, 64)
        ones = self.marks[word] >> bit.astype(np.uint64)
        run = np.bitwise_count(ones & ~(ones + np.uint64(1))).astype(np.int64)
        stop, longer = a + run, run + bit == 64
        if longer.any():
            stop[longer] = self._below(high[longer] + 1)
        b = stop.copy()
        while (open_ := a < b).any():
            middle = (a + b) >> 1
            less = open_ & (self.low[np.minimum(middle, n - 1)] < low)
            a = np.where(less, middle + 1, a)
            b = np.where(open_ & ~less, middle, b)
        place = np.where(known, a, n)
        equal = inside & known & (a < stop) & (self.low[np.minimum(a, n - 1)] == low) if n else inside & False
        return place, equal


class WordTrie:
    """One part of the model: its words, and for each the words seen before it, by 32 bits of their hashes."""

    def __init__(self, words: np.ndarray, before: np.ndarray, counts: np.ndarray, total: int, kinds: int):
        """``counts[k]``: how often ``words[k]`` followed ``before[k]``, sorted by both.

        ``total`` and ``kinds`` count all words of the whole model, and the different ones."""
        names, begins = np.unique(words, return_index=True)
        self.names = RisingSequence(names)
        self.counts = np.add.reduceat(counts, begins) if len(begins) else np.zeros(0, np.int64)
        self.total, self.kinds = total, kinds
        node = np.repeat(np.arange(len(names), dtype=np.uint64), np.diff(np.append(begins, len(words))))
        self.pairs = RisingSequence(node << np.uint64(32) | before)
        factors = np.log10((self.counts[node] + 1) / (total + kinds + 1) + counts / SMOOTHING)
        self.factors = np.round((factors - LOWEST) * STEPS).clip(0, 65535).astype(np.uint16)

    def look_up(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word after another: whether it is known, its plain log10 probability, its
        factor after that word, and its own factor for any word that follows it."""
        kinds, kind = np.unique(words, return_inverse=True)
        node, known = self.names.successor(kinds)
        node, known = np.where(known, node, 0)[kind], known[kind]
        count = np.where(known, self.counts[node], 0) if len(self.counts) else np.zeros(len(words), np.int64)
        plain = np.log10((count + 1) / (self.total + self.kinds + 1))
        onward = np.log10(SMOOTHING / (count + SMOOTHING))
        if not len(self.factors):
            return known, plain, plain, onward
        pairs, pair = np.unique(node.astype(np.uint64) << np.uint64(32) | before, return_inverse=True)
        at, seen = (x[pair] for x in self.pairs.successor(pairs))
        stored = self.factors[np.minimum(at, len(self.factors) - 1)] / STEPS + LOWEST
        return known, plain, np.where(seen & known, stored, plain), onward


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' words and ends, 32 bits of what stands before each (the end before the first), and the text each is in."""
    words, at = word_hashes(texts)
    n = np.diff(at) + 1
    ends = np.cumsum(n) - 1
    tokens = np.full(len(words) + len(n), END)
    inside = np.ones(len(tokens), bool)
    inside[ends] = False
    tokens[inside] = words
    before = np.roll(tokens, 1).astype(np.uint32)
    before[ends - n + 1] = END.astype(np.uint32)
    return tokens, before, np.repeat(np.arange(len(n)), n)


def _part(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then all second ones and so on: like bytes stand together, which Spark packs well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _merged(words: np.ndarray, before: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    order = np.lexsort((before, words))
    words, before, counts = words[order], before[order], counts[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (before[1:] != before[:-1])
    begins = np.flatnonzero(new)
    sums = np.add.reduceat(counts, begins) if len(begins) else counts[:0]
    return {"words": words[new], "before": before[new], "counts": sums.astype(np.int64)}


def _count_pairs(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                tokens, before, _ = _tokens(rows.column("text"))
                found = _merged(tokens, before, np.ones(len(tokens), np.int64))
                yield _packed(_part(found["words"], parts), found)

    return count


def _merge_part(table: pa.Table) -> pa.Table:
    found = _merged(_unpacked(table, "words", np.uint64), _unpacked(table, "before", np.uint32), _unpacked(table, "counts", np.int64))
    packed = pa.Table.from_batches([_packed(np.full(len(found["words"]), table.column("part")[0].as_py()), found)])
    return packed.append_column("tokens", pa.array([int(found["counts"].sum())])).append_column(
        "kinds", pa.array([len(np.unique(found["words"]))])
    )


def _ask(parts: int, spread: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the texts' words to the parts that know them; a part asked very often has several copies."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch, "text"):
                run += 1
                tokens, before, owner = _tokens(rows.column("text"))
                sizes = np.bincount(owner, minlength=rows.num_rows)
                # Equal words side by side take little room.
                order = np.argsort(tokens, kind="stable")
                tokens, before, owner = tokens[order], before[order], owner[order].astype(np.uint32)
                out = _packed(_part(tokens, parts), {"words": tokens, "before": before, "texts": owner})
                texts = [_planes(np.frombuffer(x, np.uint32)) for x in out.column("texts").to_pylist()]
                own = out.column("part").to_numpy()
                ids = np.zeros(rows.num_rows, np.dtype([("id", np.int64), ("null", np.int64), ("n", np.int64)]))
                column = rows.column("doc_id")
                ids["id"], ids["null"] = column.fill_null(0).to_numpy(), column.is_null().to_numpy(zero_copy_only=False)
                ids["n"] = sizes
                yield pa.RecordBatch.from_pydict(
                    {name: out.column(name) for name in ("part", "words", "before")}
                    | {
                        "texts": pa.array(texts, pa.binary()),
                        "copy": pa.array(run % spread[own]),
                        "run": pa.array(np.full(len(own), run)),
                        "ids": pa.array([ids.tobytes()] + [None] * (len(own) - 1), pa.binary()),
                    }
                )

    return ask


def _answer(total: int, kinds: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
        trie = WordTrie(
            _unpacked(model, "words", np.uint64), _unpacked(model, "before", np.uint32), _unpacked(model, "counts", np.int64), total, kinds
        )
        sums = []
        for words, before, texts in zip(*(asked.column(c).to_pylist() for c in ("words", "before", "texts")), strict=True):
            known, plain, after, onward = trie.look_up(np.frombuffer(words, np.uint64), np.frombuffer(before, np.uint32))
            texts, k = np.unique(_from_planes(texts, np.uint32), return_inverse=True)
            gaps = np.diff(texts, prepend=0).astype(np.uint32)
            sums.append((gaps, np.bincount(k, known).astype(np.uint32), np.bincount(k, plain), np.bincount(k, after + onward)))
        columns = {name: pa.array([_planes(s[k]) for s in sums], pa.binary()) for k, name in enumerate(("texts", "known", "base", "score"))}
        return pa.table({"run": asked.column("run"), "ids": asked.column("ids")} | columns)

    return answer


def _gather(table: pa.Table) -> pa.Table:
    ids = np.frombuffer(b"".join(x for x in table.column("ids").to_pylist() if x), np.int64).reshape(-1, 3)
    found = {
        name: [_from_planes(x, kind) for x in table.column(name).to_pylist()]
        for name, kind in (("texts", np.uint32), ("known", np.uint32), ("base", np.float64), ("score", np.float64))
    }
    texts = np.concatenate([np.cumsum(x, dtype=np.uint32) for x in found.pop("texts")])
    columns = [np.concatenate(x) for x in found.values()]
    order = np.lexsort((columns[1], texts))  # sums in a fixed order, so reruns agree to the last bit
    sums = [np.bincount(texts[order], column[order], len(ids)) for column in columns]
    return pa.table(
        {
            "doc_id": pa.array(ids[:, 0], mask=ids[:, 1] > 0),
            "n_tokens": pa.array(ids[:, 2]),
            "n_known": pa.array(sums[0].astype(np.int64)),
            "base_score": pa.array(sums[1]),
            "score": pa.array(sums[2]),
        }
    )


def score_texts(documents: DataFrame, learned: DataFrame) -> DataFrame:
    """Score every whole text with a model of the ``learned`` texts.

    Both tables have ``text``, ``documents`` also ``doc_id`` (a whole number);
    other columns are ignored. A text is its words (runs of characters other
    than white space, A-Z lower-cased) and one end; a null text is empty, so it
    has the end alone. The result has one row per row of ``documents``:
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in the learned
    texts), ``train_tokens`` (tokens of those), and two sums of log10
    probabilities over the tokens: ``base_score`` from counts of single words
    with one added, and ``score`` from the trie, which also looks at the word
    before. Both leave room for one unknown word, so no text is impossible,
    not even where nothing was learned.
    """

    def texts(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*[F.col(c).cast("long") for c in columns], F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    # Words are about six characters long; the exact number doesn't matter here.
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, round(size / 6 / PART))
    packed = "part long, words binary, before binary, counts binary"
    model = cut_lineage(
        texts(learned).mapInArrow(_count_pairs(parts), packed).groupBy("part").applyInArrow(_merge_part, packed + ", tokens long, kinds long")
    )
    sizes = np.zeros((parts, 2), np.int64)
    for part, tokens, kinds in model.select("part", "tokens", "kinds").collect():
        sizes[part] = tokens, kinds
    total, kinds = (int(x) for x in sizes.sum(axis=0))
    spread = 1 + (sizes[:, 0] * max(1.0, size / 6 / max(1, total)) // (2 * PART)).astype(np.int64)

    copies = F.get(F.array(*[F.lit(int(x)) for x in spread]), F.col("part").cast("int"))
    asked = texts(documents, "doc_id").mapInArrow(
        _ask(parts, spread), "part long, words binary, before binary, texts binary, copy long, run long, ids binary"
    )
    known = model.select("part", "words", "before", "counts", F.explode(F.sequence(F.lit(0).cast("long"), copies.cast("long") - 1)).alias("copy"))
    answers = (
        asked.groupBy("part", "copy")
        .cogroup(known.groupBy("part", "copy"))
        .applyInArrow(_answer(total, kinds), "run long, ids binary, texts binary, known binary, base binary, score binary")
    )
    scored = answers.groupBy("run").applyInArrow(_gather, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_probabilities(spark, sf_dir: str) -> DataFrame:
    """Probability of every document, learned from those outside fold 2 of 7."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_texts(documents, documents.where(fold("doc_id", 7) != 2))
    return scored.withColumn("held_out", fold("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
