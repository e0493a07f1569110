"""Fingerprints of documents that keep a fixed share of all shingle hashes.

A fingerprint keeps every hash below a fixed threshold, so its size follows
the text's. That makes fingerprints comparable and mergeable at any size: the
kept hashes of a union are the union of the kept hashes, and the share of one
fingerprint found in another estimates how much of the text the other holds,
also when one is a thousand times longer.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.words import mix, shingle_hashes, slices, word_hashes

#: Share of shingle hashes that a fingerprint keeps.
KEPT = 0.25

#: Text, in bytes, that one task compares with its neighbours, about; and the most parts, above which they grow instead.
PART_BYTES, MOST_PARTS = 16 << 20, 10_000


class Sketches:
    """Fingerprints of many texts: hashes kept, the number of shingles, and a sum over all of them."""

    def __init__(self, texts: list[str], width: int = 5, kept: float = KEPT):
        shingles, at = shingle_hashes(*word_hashes(pa.array(texts, pa.large_string())), width)
        self.sizes = np.diff(at)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
        self.sums = sums[at[1:]] - sums[at[:-1]]
        low = shingles < np.uint64(int(kept * 2.0**64) - 1)
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)[low]
        self.hashes = shingles[low]
        self.at = np.searchsorted(self.owner, np.arange(len(texts) + 1))

    def encoded(self) -> list[str]:
        """Each as text: number of shingles, sum of all, and the kept hashes in ascending order."""
        return [
            f"{n:x}.{s:016x}.{base64.b64encode(self.hashes[a:b].tobytes()).decode()}"
            for n, s, a, b in zip(self.sizes.tolist(), self.sums.tolist(), self.at[:-1], self.at[1:], strict=True)
        ]


def _hashes(fingerprint: str) -> tuple[str, np.ndarray]:
    head, _, kept = fingerprint.rpartition(".")
    return head, np.frombuffer(base64.b64decode(kept), np.uint64)


def containment(part: str, whole: str) -> float:
    """Estimated share of the first fingerprint's text that the second one's holds."""
    (a, x), (b, y) = _hashes(part), _hashes(whole)
    return 1.0 if a == b else len(np.intersect1d(x, y, assume_unique=True)) / max(1, len(x))


def likeness(a: Sketches, i: np.ndarray, b: Sketches, j: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of text i[k] of the one and j[k] of the other; 1 for equal sets of shingles."""
    n = np.stack([np.diff(a.at)[i], np.diff(b.at)[j]])
    pair = np.concatenate([np.repeat(np.arange(len(i)), n[0]), np.repeat(np.arange(len(j)), n[1])])

    def take(s: Sketches, k: np.ndarray, n: np.ndarray) -> np.ndarray:
        first = np.repeat(s.at[:-1][k] - np.concatenate([[0], np.cumsum(n)[:-1]]).astype(np.int64), n)
        return s.hashes[first + np.arange(len(first))]

    if not len(i):
        return np.empty(0)
    hashes = np.concatenate([take(a, i, n[0]), take(b, j, n[1])])
    order = np.lexsort((hashes, pair))
    hashes, pair = hashes[order], pair[order]
    twice = (hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])
    shared = np.bincount(pair[1:][twice], minlength=len(i))
    same = (a.sizes[i] == b.sizes[j]) & (a.sums[i] == b.sums[j])
    return np.where(same, 1.0, shared / np.maximum(1, n.sum(axis=0) - shared))


def _deal(bounds: np.ndarray, lowest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign documents to parts by id; a part also sees the document that follows its last one."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("at").to_numpy()
            part = np.searchsorted(bounds, ids, side="right")
            follows = np.flatnonzero((part > 0) & (bounds[np.maximum(part, 1) - 1] == ids)) if len(bounds) else part[:0]
            first = np.flatnonzero(ids == lowest)
            rows = np.concatenate([np.arange(len(ids)), follows, first])
            out = batch.take(pa.array(rows))
            at = ids[rows]
            at[len(rows) - len(first) :] = np.iinfo(np.int64).max
            own = np.concatenate([part, part[follows] - 1, np.full(len(first), len(bounds))])
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(own, pa.int64()),
                    "at": pa.array(at),
                    "peek": pa.array(np.arange(len(rows)) >= len(ids)),
                    "doc_id": out.column("doc_id"),
                    "text": out.column("text"),
                }
            )

    return deal


def _compare(width: int, kept: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fingerprint sorted documents, their edited texts, and compare them with the next."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, peeks = [], [], []
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = ids[-1:] + rows.column("doc_id").to_pylist()
                texts = texts[-1:] + rows.column("text").to_pylist()
                peeks = peeks[-1:] + rows.column("peek").to_pylist()
                own = np.flatnonzero(~np.array(peeks[:-1], bool))
                halves = [len(texts[k]) // 2 for k in own]
                edited = [texts[k][: len(texts[k]) - h] + texts[k + 1][:h] for k, h in zip(own, halves, strict=True)]
                plain, changed = Sketches(texts, width, kept), Sketches(edited, width, kept)
                prints = plain.encoded()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([ids[k] for k in own], pa.int64()),
                        "n_chars": pa.array([len(texts[k]) for k in own], pa.int64()),
                        "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                        "fingerprint": pa.array([prints[k] for k in own], pa.string()),
                        "edited_fingerprint": pa.array(changed.encoded(), pa.string()),
                        "near_edited": pa.array(likeness(plain, own, changed, np.arange(len(own)))),
                        "near_next": pa.array(likeness(plain, own, plain, own + 1)),
                    }
                )

    return compare


def fingerprint_documents(documents: DataFrame, width: int = 5, kept: float = KEPT) -> DataFrame:
    """Fingerprint every document and a half-overwritten copy of it.

    ``documents`` has ``doc_id`` (a whole number) and ``text``; other columns
    are ignored. The edited text has its last half (rounded down, in code
    points) replaced by as much of the start of the next document in ascending
    ``doc_id``, or all of it if it is shorter; after the last comes the first.
    A null text is empty. Rows without ``doc_id`` come first, and rows that
    share one follow each other by text.

    The result has one row per row: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    estimated Jaccard similarity of the document's shingles of ``width`` words
    to the edited text's (``near_edited``) and the next document's
    (``near_next``). Texts with equal sets of shingles have equal fingerprints
    and similarity 1. A text so short that no hash is kept is like no other.
    """
    docs = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("at"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    lowest, size = docs.agg(F.min("at"), F.sum(F.octet_length("text") + 64)).first()
    parts = min(MOST_PARTS, 1 + (size or 0) // PART_BYTES)
    bounds = []
    if parts > 1:
        shares = [k / parts for k in range(1, parts)]
        bounds = docs.agg(F.percentile_approx("at", shares, max(10_000, 20 * parts))).first()[0]
    bounds = np.array(sorted({b for b in bounds if b > lowest}), np.int64)
    return (
        docs.mapInArrow(_deal(bounds, lowest), "part long, at long, peek boolean, doc_id long, text string")
        .repartition(len(bounds) + 1, "part")
        .sortWithinPartitions("part", "at", "peek", "text")
        .mapInArrow(
            _compare(width, kept),
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with its edited text and its neighbour."""
    return fingerprint_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
