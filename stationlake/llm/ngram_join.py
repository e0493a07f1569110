"""Near copies of documents by the Jaccard similarity of their word n-grams.

The global order of all n-grams is cut into fragments. One task holds one
fragment of every document at a time, finds which of its n-grams occur in more
than one text and counts them; only those can make two texts alike. Texts
left with too few shared n-grams to reach the threshold drop out, which is
nearly all of them. The rest meet in bundles of texts that share one of their
rarest n-grams, where overlaps are counted fragment by fragment and summed for
each pair. No link between two different texts is lost, and pairs are never
written out: a bundle gives back a tree of its linked texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import components
from stationlake.llm.words import mix, shingle_hashes, slices, word_hashes
from stationlake.session import cut_lineage

#: N-grams that one task counts at a time, about.
FRAGMENT_SIZE = 2_000_000

#: An n-gram in more than this share of documents is counted beforehand, so that no fragment holds it once per document.
#: There are at most (mean n-grams of a document) / share of them.
COMMON_SHARE = 0.05

#: Texts, and n-grams of texts, in one side of an overlap table.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 18

#: N-grams of a fragment when overlaps are counted.
OVERLAP_COLUMNS = 4096


def _contents(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set of shingles; equal sets share it."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
    return mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` between the ends."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    )


def _packed(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part, with the part's values of each column as bytes."""
    order = np.argsort(part, kind="stable")
    parts, begins = np.unique(part[order], return_index=True)
    ends = np.append(begins, len(part))
    return pa.RecordBatch.from_pydict(
        {"part": pa.array(parts, pa.int64())} | {name: _binary(values[order], ends) for name, values in columns.items()}
    )


def _unpacked(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)


def _census(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's set of shingles by name and size, and the shingles that are common where it stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                shingles, at = shingle_hashes(*word_hashes(rows.column("text")), width)
                n = rows.num_rows
                values, copies = np.unique(shingles, return_counts=True)
                often = copies > max(8, n * COMMON_SHARE / 2)
                more = int(often.sum())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.concat_arrays([rows.column("doc_id").cast(pa.int64()), pa.nulls(more, pa.int64())]),
                        "content": pa.concat_arrays([pa.array(_contents(shingles, at)), pa.array(values[often].view(np.int64))]),
                        "n_shingles": pa.concat_arrays([pa.array(np.diff(at)), pa.array(copies[often])]),
                        "shingle": pa.array(np.repeat([False, True], [n, more])),
                    }
                )

    return count


def _cut(width: int, fragments: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut every different text's shingles into fragments of the global order.

    Common shingles are counted already and go on, spread by text, in parts of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                shingles, at = shingle_hashes(*word_hashes(rows.column("text")), width)
                if not len(shingles):
                    continue
                content, size = _contents(shingles, at), np.diff(at)
                first = np.zeros(len(content), bool)
                first[np.unique(content, return_index=True)[1]] = True
                owner = np.repeat(np.arange(len(content)), size)
                keep = first[owner]
                shingles, owner = shingles[keep], owner[keep]
                part = ((shingles >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                if len(common):
                    known = common[np.searchsorted(common, shingles).clip(max=len(common) - 1)] == shingles
                    part[known] = fragments + content[owner[known]] % fragments
                yield _packed(part, {"contents": content[owner], "sizes": size[owner].astype(np.int32), "shingles": shingles.view(np.int64)})

    return cut


def _count(fragments: int, common: np.ndarray, counts: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Keep a fragment's shingles that occur in more than one text, with their counts, by text."""

    def count(table: pa.Table) -> pa.Table:
        content, size = _unpacked(table, "contents", np.int64), _unpacked(table, "sizes", np.int32)
        shingles = _unpacked(table, "shingles", np.int64)
        order = np.lexsort((content, shingles))
        content, size, shingles = content[order], size[order], shingles[order]
        once = np.ones(len(order), bool)
        once[1:] = (shingles[1:] != shingles[:-1]) | (content[1:] != content[:-1])
        content, size, shingles = content[once], size[once], shingles[once]
        if table.column("part")[0].as_py() >= fragments:
            texts = counts[np.searchsorted(common, shingles.view(np.uint64))]
        else:
            _, begins, texts = np.unique(shingles, return_index=True, return_counts=True)
            texts = np.repeat(texts, texts)
        keep = texts > 1
        return pa.Table.from_batches(
            [
                _packed(
                    content[keep] % fragments,
                    {"contents": content[keep], "sizes": size[keep], "shingles": shingles[keep], "texts": texts[keep].astype(np.int64)},
                )
            ]
        )

    return count


def _select(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Texts that share enough shingles with others to reach the threshold, rarest shingles first.

    Two texts over the threshold have one of each other's first ``prefix`` shingles in common."""

    def select(table: pa.Table) -> pa.Table:
        content, size = _unpacked(table, "contents", np.int64), _unpacked(table, "sizes", np.int32).astype(np.int64)
        shingles, texts = _unpacked(table, "shingles", np.int64), _unpacked(table, "texts", np.int64)
        order = np.lexsort((shingles, texts, content))
        content, size, shingles = content[order], size[order], shingles[order]
        names, begins, shared = np.unique(content, return_index=True, return_counts=True)
        size = size[begins]
        least = -(-percent * size // 100)
        keep = shared >= least
        ends = np.append(begins, len(content)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles))
        return pa.table(
            {
                "content": pa.array(names),
                "n_shingles": pa.array(size),
                "prefix": pa.array((shared - least + 1).astype(np.int32)),
                "shingles": lists,
            }
        ).filter(pa.array(keep))

    return select


def overlaps(texts: np.ndarray, columns: np.ndarray, n_texts: int) -> np.ndarray:
    """Shingles in common for each pair of texts: partial counts over fragments of the order, summed.

    Entry k says that text ``texts[k]`` has the shingle ``columns[k]``."""
    total = np.zeros((n_texts, n_texts), np.int64)
    order = np.argsort(columns, kind="stable")
    texts, columns = texts[order], columns[order]
    edges = np.arange(0, (columns[-1] if len(columns) else 0) + OVERLAP_COLUMNS + 1, OVERLAP_COLUMNS)
    cuts = np.searchsorted(columns, edges)
    for k in range(len(edges) - 1):
        own = slice(cuts[k], cuts[k + 1])
        has = np.zeros((n_texts, min(OVERLAP_COLUMNS, columns[-1] + 1 - edges[k]) if len(columns) else 0), np.float32)
        has[texts[own], columns[own] - edges[k]] = 1
        total += (has @ has.T).astype(np.int64)
    return total


def _link(percent: int) -> Callable[[pa.Table], pa.Table]:
    """A tree of edges over the linked texts of one overlap table."""

    def link(table: pa.Table) -> pa.Table:
        content = table.column("content").to_numpy()
        size = table.column("n_shingles").to_numpy()
        lists = table.column("shingles").combine_chunks()
        _, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        both = overlaps(np.repeat(np.arange(len(content)), lists.value_lengths().to_numpy()), columns, len(content))
        linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        np.fill_diagonal(linked, True)
        root = np.arange(len(content))
        while True:
            lower = np.where(linked, root[None, :], len(content)).min(axis=1)
            if (lower == root).all():
                break
            root = lower
        tied = root != np.arange(len(content))
        return pa.table({"a": pa.array(content[tied]), "b": pa.array(content[root[tied]])})

    return link


def link_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams are alike.

    ``documents`` has ``doc_id`` (a whole number) and ``text``; other columns
    are ignored. Words are runs of characters other than white space, with A-Z
    lower-cased; a document's set has each of its different runs of ``width``
    words, or its whole text where that is shorter. Two documents are linked
    when their sets' intersection has at least ``percent`` hundredths of the
    size of their union.

    The result has one row for each row of ``documents``: ``doc_id``,
    ``n_shingles`` (the size of its set) and ``component_id``, the smallest
    ``doc_id`` that links lead to. Texts that are null, empty or blank have an
    empty set, are linked with nothing and are their own component. Repeated
    rows are copies of each other. Sets are told apart by 64-bit hashes.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    census = cut_lineage(docs.mapInArrow(_census(width), "doc_id long, content long, n_shingles long, shingle boolean"))
    members = census.where("not shingle").drop("shingle")
    rows, total = members.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    often = (
        census.where("shingle").groupBy("content").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > COMMON_SHARE * rows).collect()
    )
    often.sort(key=lambda r: r["content"] % (1 << 64))
    common = np.array([r["content"] for r in often], np.int64).view(np.uint64)
    counts = np.array([r["n"] for r in often], np.int64)
    fragments = max(1, round(total / FRAGMENT_SIZE))

    packed = "part long, contents binary, sizes binary, shingles binary"
    texts = cut_lineage(
        docs.mapInArrow(_cut(width, fragments, common), packed)
        .groupBy("part")
        .applyInArrow(_count(fragments, common, counts), packed + ", texts binary")
        .groupBy("part")
        .applyInArrow(_select(percent), "content long, n_shingles long, prefix int, shingles array<long>")
    )
    return _with_components(members, _edges(texts, percent))


def _edges(texts: DataFrame, percent: int) -> DataFrame:
    """Edges between linked texts, enough to connect each component."""
    rare = texts.select("content", F.explode(F.slice("shingles", 1, F.col("prefix"))).alias("shingle"))
    first = rare.groupBy("shingle").agg(F.min("content").alias("first"), F.max("content").alias("last")).where("first < last")
    met = components(rare.join(first, "shingle").select(F.col("content").alias("a"), F.col("first").alias("b")))
    bundled = texts.join(met.select(F.col("node").alias("content"), F.col("root").alias("bundle")), "content")
    blocks = bundled.groupBy("bundle").agg(
        F.ceil(
            F.greatest(F.count("*") / F.lit(BLOCK_TEXTS), F.sum(F.size("shingles")) / F.lit(BLOCK_SHINGLES))
        ).alias("blocks")
    )
    own = F.pmod(F.xxhash64("content"), F.col("blocks"))
    tables = (
        bundled.join(blocks, "bundle")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("bundle", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "content", "n_shingles", "shingles")
    )
    # Dealt by all three, or one task would get every table of a large bundle.
    return tables.repartition("bundle", "i", "j").groupBy("bundle", "i", "j").applyInArrow(_link(percent), "a long, b long")


def _with_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Name each document's component by its smallest document."""
    roots = components(edges)
    smallest = (
        members.where("n_shingles > 0")
        .groupBy("content")
        .agg(F.min("doc_id").alias("first"))
        .join(roots, F.col("content") == F.col("node"), "left")
        .select("content", "first", F.coalesce("root", "content").alias("root"))
    )
    named = smallest.groupBy("root").agg(F.min("first").alias("component_id"))
    by_content = smallest.join(named, "root").select("content", "component_id")
    return members.join(by_content, "content", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_copy_groups(spark, sf_dir: str) -> DataFrame:
    """Near-copy group of every document: five-word shingles, similarity 0.8 or more."""
    return link_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
