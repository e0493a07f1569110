"""Near copies of documents found by small sketches and confirmed on their whole sets.

One hash function orders all word n-grams; a text's sketch is the lowest few of
its own. Inverted lists tell which texts retain a hash. Alike texts share
most of their sketches, so each text needs to stand only in the lists of its
rarest shared hashes. In a list, every text meets the list's first and last one;
who belongs together is mostly settled then. Only lists that still span several
groups go on, and their texts are compared block by block. Sketches estimate
how alike two texts are, and the whole sets decide. Pairs of a list are never
written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import components
from stationlake.llm.ngram_join import _contents
from stationlake.llm.words import shingle_hashes, slices, word_hashes
from stationlake.operators.joins import broadcast_if_small
from stationlake.operators.ranks import with_rank
from stationlake.session import cut_lineage

#: Hashes in a sketch.
SKETCH = 64

#: An estimate may fall short of the similarity asked for by so much: 5.6 standard deviations at 0.85, about 1 pair in 10 million.
SLACK = 0.25

#: Hashes whose bits are compared at a time.
BITS = 1 << 15

#: Texts in a block; one task compares two blocks.
BLOCK = 256

_SIGN = np.uint64(1 << 63)


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's name by content, its sorted hashes, and where they begin."""
    hashes, at = shingle_hashes(*word_hashes(texts), width)
    return _contents(hashes, at), (hashes ^ _SIGN).view(np.int64), at


def _sketch(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                content, hashes, at = _shingles(rows.column("text"), width)
                low = np.arange(len(hashes)) - np.repeat(at[:-1], np.diff(at)) < SKETCH
                ends = np.concatenate([[0], np.cumsum(np.minimum(np.diff(at), SKETCH))]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": rows.column("doc_id"),
                        "text_hash": rows.column("text_hash"),
                        "content": pa.array(content),
                        "n_shingles": pa.array(np.diff(at)),
                        "sketch": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[low])),
                    }
                )

    return sketch


def _whole(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                content, hashes, at = _shingles(rows.column("text"), width)
                yield pa.RecordBatch.from_pydict(
                    {"content": pa.array(content), "shingles": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(hashes))}
                )

    return whole


def _inverted_lists(sketches: DataFrame, least: float) -> DataFrame:
    """``hash, content``: each text under the rarest hashes it shares with others, if it shares enough.

    Of two sketches that have m hashes in common, either one's rarest but m - 1 hold one of these."""
    retained = sketches.select("content", F.ceil(F.size("sketch") * F.lit(least)).alias("least"), F.explode("sketch").alias("hash"))
    texts = retained.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = (
        retained.join(texts, "hash")
        .groupBy("content", "least")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "hash"))).alias("shared"))
        .where(F.size("shared") >= F.col("least"))
    )
    rare = F.slice("shared", F.lit(1), (F.size("shared") - F.col("least") + 1).cast("int"))
    return shared.select("content", F.explode(rare["hash"]).alias("hash"))


def _estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets by the lowest hashes of their union."""
    low = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(low, a), b)) / F.size(low)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` that are alike: by estimate first, then on their whole sets."""
    sides = [sets.select(F.col("content").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    sketches = [F.slice(f"set_{c}", 1, SKETCH) for c in "ab"]
    likely = both.where(_estimate(*sketches) >= percent / 100 - SLACK)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return likely.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _in_common(texts: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """Hashes that each two texts have in common; entry k says that text ``texts[k]`` has ``hashes[k]``.

    Each text is a row of bits, one for each hash that another text has too."""
    total = np.zeros((n_texts, n_texts), np.int64)
    if not len(hashes):
        return total
    order = np.argsort(hashes, kind="stable")
    texts, hashes = texts[order], hashes[order]
    same = hashes[1:] == hashes[:-1]
    shared = np.append(same, False) | np.append(False, same)
    texts, column = texts[shared], np.unique(hashes[shared], return_inverse=True)[1]
    for begin in range(0, int(column.max(initial=-1)) + 1, BITS):
        own = slice(*np.searchsorted(column, [begin, begin + BITS]))
        has = np.zeros((n_texts, min(BITS, -(-(column[-1] + 1 - begin) // 64) * 64)), bool)
        has[texts[own], column[own] - begin] = True
        bits = np.packbits(has, axis=1).view(np.uint64)
        for k in np.flatnonzero(bits.any(axis=1)):
            total[k, k:] += np.bitwise_count(bits[k:] & bits[k]).sum(axis=1, dtype=np.int64)
    return np.maximum(total, total.T)


def _compare(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between different groups of one table, as few as join the same groups.

    Only texts whose sketches have enough in common with another group's go on to the exact count."""

    def compare(table: pa.Table) -> pa.Table:
        content, root = table.column("content").to_numpy(), table.column("root").to_numpy()
        lists = table.column("shingles").combine_chunks()
        size, hashes = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(size)), size)
        retained = np.arange(len(hashes)) - np.repeat(np.cumsum(size) - size, size) < SKETCH
        low, high = np.minimum(size[:, None], size), np.maximum(size[:, None], size)
        likely = (100 * low >= percent * high) & (root[:, None] != root)
        likely &= _in_common(owner[retained], hashes[retained], len(size)) >= (percent / 100 - SLACK) * np.minimum(high, SKETCH)
        met = likely.any(axis=1)[owner]
        common = _in_common(owner[met], hashes[met], len(size))
        first, second = np.nonzero(np.triu(likely & (100 * common >= percent * (size[:, None] + size - common))))
        group = {r: r for r in root.tolist()}

        def find(r: int) -> int:
            while group[r] != r:
                group[r] = r = group[group[r]]
            return r

        links = []
        for i, j in zip(first.tolist(), second.tolist(), strict=True):
            a, b = find(int(root[i])), find(int(root[j]))
            if a != b:
                group[a] = b
                links.append((content[i], content[j]))
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

    return compare


def _across_groups(lists: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups that still share a list.

    Texts are sorted by what they share and cut into blocks; two blocks are
    compared where a list has texts of both. Each list's largest group is settled
    within itself, so one of the two has a text outside it."""
    grouped = cut_lineage(lists.join(groups, "content", "left").withColumn("root", F.coalesce("root", "content")))
    sizes = grouped.groupBy("hash", "root").agg(F.count("*").alias("n"))
    open_ = sizes.groupBy("hash").agg(F.max_by("root", F.struct("n", "root")).alias("inner"), F.count("*").alias("groups")).where("groups > 1")
    members = cut_lineage(grouped.join(broadcast_if_small(cut_lineage(open_.select("hash", "inner"))), "hash"))
    near = components(members.select(F.col("root").alias("a"), F.col("inner").alias("b"))).select(F.col("node").alias("root"), F.col("root").alias("bundle"))
    texts = members.groupBy("content", "root").agg(F.min("hash").alias("hash")).join(near, "root")
    ranked = with_rank(texts, [F.col(c) for c in ("bundle", "root", "hash", "content")], "rank")
    blocks = cut_lineage(ranked.select("content", "root", F.floor(F.col("rank") / BLOCK).alias("block")))
    placed = members.join(blocks.select("content", "block"), "content").groupBy("hash", "block").agg(F.max(F.col("root") != F.col("inner")).alias("outer"))
    placed = cut_lineage(placed)
    pairs = placed.where("outer").select("hash", F.col("block").alias("one")).join(placed.select("hash", F.col("block").alias("other")), "hash")
    pairs = cut_lineage(pairs.select(F.least("one", "other").alias("i"), F.greatest("one", "other").alias("j")).distinct())
    sides = pairs.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    return blocks.join(sides, "block").join(sets, "content").groupBy("i", "j").applyInArrow(_compare(percent), "a long, b long")


def link_by_sketches(documents: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """Group documents whose sets of word n-grams are alike.

    ``documents`` has ``doc_id`` (a whole number) and ``text``; other columns
    are ignored. Words are runs of characters other than white space, with A-Z
    lower-cased; a document's set has each of its different runs of ``width``
    words, or its whole text where that is shorter. Two documents are linked
    when their sets' intersection has at least ``percent`` hundredths of the
    size of their union.

    The result has one row for each row of ``documents``: ``doc_id``,
    ``n_shingles`` (the size of its set), ``component_id``, the smallest
    ``doc_id`` that links lead to, and ``kept``, whether that is the document
    itself. Texts that are null, empty or blank have an empty set, are linked
    with nothing and are kept. Repeated rows are copies of each other; they
    share a ``doc_id``, so they are kept or not together. A row without
    ``doc_id`` takes part, but is kept only where no document of its group has one.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    least = percent / 100 - SLACK
    drawn = cut_lineage(
        docs.mapInArrow(_sketch(width), "doc_id long, text_hash long, content long, n_shingles long, sketch array<long>")
    )
    members = drawn.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first"), F.min("text_hash").alias("text_hash"))
    members = cut_lineage(members)
    sketches = drawn.where("n_shingles > 0").dropDuplicates(["content"]).select("content", "sketch")
    lists = cut_lineage(_inverted_lists(sketches, least))

    ends = lists.groupBy("hash").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    lists = lists.join(broadcast_if_small(cut_lineage(ends)), "hash")
    wanted = cut_lineage(lists.select("content").distinct().join(members, "content").select("text_hash"))
    sets = docs.join(broadcast_if_small(wanted), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    sets = cut_lineage(sets.select("text").mapInArrow(_whole(width), "content long, shingles array<long>"))
    met = lists.select(F.col("content").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b")
    links = cut_lineage(_confirmed(met.distinct(), sets, percent))
    groups = components(links).select(F.col("node").alias("content"), "root")
    more = _across_groups(lists.select("hash", "content"), groups, sets, percent)

    roots = components(links.unionByName(more)).select(F.col("node").alias("content"), "root")
    named = cut_lineage(members.select("content", "first").join(roots, "content", "left").withColumn("root", F.coalesce("root", "content")))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    found = drawn.select("doc_id", "n_shingles", "content").join(named.join(smallest, "root").select("content", "component_id"), "content", "left")
    alone = F.col("n_shingles") == 0
    result = found.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_by_sketch(spark, sf_dir: str) -> DataFrame:
    """Near-copy group of every document: three-word shingles, similarity 0.85 or more."""
    return link_by_sketches(spark.read.parquet(f"{sf_dir}/documents.parquet"))
