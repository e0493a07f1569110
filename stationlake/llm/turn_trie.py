"""Tree of conversation beginnings, for caching and deduplicating shared prefixes.

Conversations that begin with the same turns share the tree's upper nodes. Every
beginning has a 128-bit digest. Shards of conversations enumerate theirs and give
each a slot of a minimal perfect hash table, checked against the whole digest.
What nodes count for is scattered into flat arrays over the slots and added up
from parent slot to parent slot, deepest nodes first. Since a conversation's
whole path lies in its shard, the shards' sums only have to be added for each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.words import mix
from stationlake.session import cut_lineage

#: Turns in one shard, about, and the depth after which longer conversations are cut.
SHARD_TURNS, BAND_DEPTH = 500_000, 1 << 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NO_TURNS = hashlib.sha256().hexdigest()


class NodeSlots:
    """A minimal perfect hash: every known digest has its own slot from 0 to their number less one.

    At each level, digests that fall on a place of their own take it; the rest go on to the next.
    A digest is two 64-bit numbers."""

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        slots, left, base = np.empty(len(digests), np.int64), np.arange(len(digests)), 0
        while len(left):
            place = self._places(digests[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            rank = base - 1 + np.cumsum(alone)
            self.levels.append((alone, rank))
            fits = alone[place]
            slots[left[fits]] = rank[place[fits]]
            left, base = left[~fits], base + int(alone.sum())
        self.digests = np.empty_like(digests)
        self.digests[slots] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] ^ mix(digests[:, 1] + np.uint64((level + 1) * int(_STEP) % (1 << 64)))) % np.uint64(size)).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that isn't known."""
        slots, left = np.full(len(wanted), -1), np.arange(len(wanted))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._places(wanted[left], level, len(alone))
            hit = alone[place]
            slots[left[hit]] = rank[place[hit]]
            left = left[~hit]
        if len(self.digests):
            slots[(self.digests[slots] != wanted).any(axis=1)] = -1
        return slots


class Path(NamedTuple):
    """How far a conversation has been read: its number of turns and their digest."""

    conv_id: int | None = None
    depth: int = 0
    digest: tuple[int, int] = (0, 0)


def _longs(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _read_on(batch: pa.RecordBatch, path: Path) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each turn of sorted conversations: the conversation, its depth there, and the digests up to it and before it.

    A digest is a sum of the turns' own, each times a power that grows with the turns after it."""
    conv, n = _longs(batch.column("conv_id")), batch.num_rows
    own = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint64).reshape(n, 2)
    powers, inverse = (np.full(n + 1, b, np.uint64) for b in (_STEP, np.uint64(pow(int(_STEP), -1, 1 << 64))))
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers)[:, None], np.cumprod(inverse)[:, None]
    new = np.ones(n, bool)
    new[1:] = conv[1:] != conv[:-1]
    begins = np.flatnonzero(new)
    first = begins[np.cumsum(new) - 1]
    sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(own * inverse[:-1], axis=0, dtype=np.uint64)])
    digests = (sums[1:] - sums[first]) * powers[:-1]
    depth = np.arange(n) - first + 1
    before = np.zeros((n, 2), np.uint64)
    if path.conv_id == conv[0]:
        same = first == 0
        digests[same] += np.array(path.digest, np.uint64) * powers[1:][same]
        depth[same] += path.depth
        before[0] = path.digest
    before[1:][~new[1:]] = digests[:-1][~new[1:]]
    return conv, depth, digests, before


def _path_after(conv: np.ndarray, depth: np.ndarray, digests: np.ndarray) -> Path:
    return Path(int(conv[-1]), int(depth[-1]), (int(digests[-1, 0]), int(digests[-1, 1])))


def _edges_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first conversation of a sorted part, and how its last one stands at the end."""
    first, path, part = None, Path(), None
    for batch in batches:
        if batch.num_rows:
            conv, depth, digests, _ = _read_on(batch, path)
            path, part = _path_after(conv, depth, digests), batch.column("part")[0].as_py()
            first = int(conv[0]) if first is None else first
    if part is not None:
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "first": first, "last": path.conv_id, "depth": path.depth, "digest": np.array(path.digest, np.uint64).tobytes()}]
        )


def _join_parts(parts: list) -> dict[int, tuple[Path, int | None]]:
    """How each part's first conversation stands where the part begins, and which conversation comes after the part."""
    joined, path = {}, Path()
    parts = sorted(parts, key=lambda p: p["part"])
    for k, p in enumerate(parts):
        joined[p["part"]] = path, parts[k + 1]["first"] if k + 1 < len(parts) else None
        own = [int(x) for x in np.frombuffer(p["digest"], np.uint64)]
        if p["first"] == p["last"] == path.conv_id:
            grown = pow(int(_STEP), p["depth"], 1 << 64)
            own = [(x + y * grown) % (1 << 64) for x, y in zip(own, path.digest, strict=True)]
            path = Path(p["last"], path.depth + p["depth"], (own[0], own[1]))
        else:
            path = Path(p["last"], p["depth"], (own[0], own[1]))
    return joined


_PATHS = "conv_id long, depth long, a long, b long, up_a long, up_b long, bytes long, ends boolean"


def _trace(parts: dict[int, tuple[Path, int | None]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The nodes that each conversation passes, the root included."""

    def rows(batch: pa.RecordBatch, path: Path, following: int | None) -> tuple[pa.RecordBatch, Path]:
        conv, depth, digests, before = _read_on(batch, path)
        ends = np.append(conv[1:] != conv[:-1], following != conv[-1])
        roots = conv[depth == 1]
        none = np.zeros(len(roots), np.int64)
        columns = {"conv_id": (conv, roots), "depth": (depth, none)}
        for k, name in enumerate("ab"):
            columns |= {name: (digests[:, k].view(np.int64), none), f"up_{name}": (before[:, k].view(np.int64), none)}
        columns |= {"bytes": (_longs(batch.column("bytes")), none), "ends": (ends, none.astype(bool))}
        order = ["conv_id", "depth", "a", "b", "up_a", "up_b", "bytes", "ends"]
        return pa.RecordBatch.from_pydict({c: np.concatenate(columns[c]) for c in order}), _path_after(conv, depth, digests)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, path, after = None, Path(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            if waiting is None:
                path, after = parts[batch.column("part")[0].as_py()]
            else:
                out, path = rows(waiting, path, batch.column("conv_id")[0].as_py())
                yield out
            waiting = batch
        if waiting is not None:
            yield rows(waiting, path, after)[0]

    return trace


_SUMS = "a long, b long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


def _accumulate(top: int) -> Callable[[pa.Table], pa.Table]:
    """Add up a shard's nodes from the deepest to those at depth ``top``.

    A node counts in one shard only, the one with its smallest conversation."""

    def accumulate(nodes: pa.Table) -> pa.Table:
        column = {name: _longs(nodes.column(name).combine_chunks()) for name in nodes.column_names}
        digests, above = (np.stack([column[f"{p}a"], column[f"{p}b"]], axis=1).view(np.uint64) for p in ("", "up_"))
        table = NodeSlots(digests)
        slot = table.find(digests)
        parent = np.full(len(slot), -1)
        parent[slot] = np.where(column["depth"] > top, table.find(above), -1)
        at = {name: np.empty_like(values) for name, values in column.items()}
        for name, values in column.items():
            at[name][slot] = values
        own = (at["conv_id"] == at["local_conv"]) & ((at["depth"] > top) | (top == 0))
        saved = np.where(own, (at["n_convs"] - 1) * at["bytes"] + at["more_saved"], 0)
        leaves = np.where(own, (at["n_convs"] == at["n_ends"]) + at["more_leaves"], 0)
        children = np.where(own, at["more_children"], 0)
        np.add.at(children, parent[own & (parent >= 0)], 1)
        order = np.argsort(-at["depth"], kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(at["depth"][order])) + 1):
            if len(level) and at["depth"][level[0]] > top:
                np.add.at(saved, parent[level], saved[level])
                np.add.at(leaves, parent[level], leaves[level])
        keep = own | (saved > 0) | (leaves > 0) | (children > 0)
        out = {name: pa.array(at[name][keep]) for name in ("a", "b", "depth", "conv_id")}
        known = (own & (parent >= 0))[keep]
        out["parent_conv_id"] = pa.array(at["conv_id"][parent[keep]], mask=~known)
        out |= {"n_convs": pa.array(at["n_convs"][keep]), "n_children": pa.array(children[keep])}
        return pa.table(out | {"n_leaves": pa.array(leaves[keep]), "saved_bytes": pa.array(saved[keep])})

    return accumulate


def _add_up(paths: DataFrame, top: int, below: DataFrame | None, shard_turns: int) -> DataFrame:
    """Nodes of ``paths`` with their sums; ``below`` has what nodes at the lower edge get from deeper ones."""
    shards = 1 + paths.count() // shard_turns
    local = cut_lineage(
        paths.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), "a", "b").agg(
            F.count("*").alias("n"),
            F.count_if("ends").alias("n_ends"),
            F.min("conv_id").alias("local_conv"),
            *[F.min(c).alias(c) for c in ("depth", "up_a", "up_b", "bytes")],
        )
    )
    nodes = local.groupBy("a", "b").agg(F.sum("n").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min("local_conv").alias("conv_id"))
    more = ["n_children", "n_leaves", "saved_bytes"]
    given = ["more_children", "more_leaves", "more_saved"]
    if below is None:
        nodes = nodes.select("*", *[F.lit(0).cast("long").alias(c) for c in given])
    else:
        found = below.select("a", "b", *[F.col(c).alias(g) for c, g in zip(more, given, strict=True)])
        nodes = nodes.join(found, ["a", "b"], "left").fillna(0, given)
    return (
        local.drop("n", "n_ends")
        .join(nodes, ["a", "b"])
        .groupBy("shard")
        .applyInArrow(_accumulate(top), _SUMS)
        .groupBy("a", "b")
        .agg(*[F.max(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs")], *[F.sum(c).alias(c) for c in more])
    )


def _pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined conversations of each node, for sorted rows."""
    for batch in batches:
        a, b, conv = (_longs(batch.column(c)) for c in ("a", "b", "conv_id"))
        begins = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[: batch.num_rows]
        ids = conv.tolist()
        texts = [",".join(map(str, ids[k:stop])) for k, stop in zip(begins, [*begins[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_pydict({"a": a[begins], "b": b[begins], "first": conv[begins], "ids": pa.array(texts, pa.string())})


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversations, read piece by piece."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if node == (a, b):
                digest.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pydict({c: pa.array([d[k] for d in done], t) for k, (c, t) in enumerate(_ENDS.items())})
    if node:
        yield pa.RecordBatch.from_pydict({c: pa.array([v], t) for (c, t), v in zip(_ENDS.items(), (*node, digest.hexdigest()), strict=True)})


_ENDS = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}


def build_turn_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS, band_depth: int = BAND_DEPTH
) -> DataFrame:
    """One row for each different beginning of the conversations.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; other columns are ignored. A conversation's turns are ordered by
    ``turn``, null first; turns that share a number stand in a fixed order that
    depends on what they say, and repeated ones all count. A null role or text
    is empty; rows without ``conv_id`` are left out. ``conversations`` may
    list more ``conv_id``, of conversations without turns.

    The node of depth d is a sequence of d turns, its members the conversations
    that begin with it; the root (depth 0) has all of them. Columns:
    ``conv_id``, the smallest member, which together with ``depth`` names the
    node; ``parent_conv_id`` (null for the root); ``n_convs``, its members;
    ``n_children``; ``n_leaves``, the nodes without children below it or itself;
    ``saved_bytes``, what a cache saves below and at it when each node's last
    text is kept once instead of once per member; and ``ends_sha256``, the hash of
    the comma-joined ``conv_id`` of members that end there, in ascending order.
    No conversation, no row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    named = cut_lineage(
        turns.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.md5(said)).alias("digest"), F.octet_length(text).cast("long").alias("bytes")
        )
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    dealt = cut_lineage(named.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    edges = dealt.mapInArrow(_edges_of_parts, "part long, first long, last long, depth long, digest binary").collect()
    paths = dealt.mapInArrow(_trace(_join_parts(edges)), _PATHS)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = silent.join(named.select("conv_id").distinct(), "conv_id", "left_anti")
        zeros = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "bytes")]
        paths = paths.unionByName(silent.select("conv_id", *zeros, F.lit(True).alias("ends")))
    paths = cut_lineage(paths)

    deepest = paths.agg(F.max("depth")).first()[0] or 0
    done, below = None, None
    for top in reversed(range(0, max(1, deepest), band_depth)):
        band = _add_up(paths.where(F.col("depth").between(top, top + band_depth)), top, below, shard_turns)
        if top:
            band = cut_lineage(band)
            below = band.where(F.col("depth") == top)
            band = band.where(F.col("depth") > top)
        done = band if done is None else done.unionByName(band)

    by_node = ["a", "b", "conv_id"]
    packed = paths.where("ends").select(*by_node).repartitionByRange(*by_node).sortWithinPartitions(*by_node)
    pieces = packed.mapInArrow(_pack_ids, "a long, b long, first long, ids string")
    ends = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_hash_ids, "a long, b long, ends_sha256 string")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return done.join(ends, ["a", "b"], "left").select(*columns, F.coalesce("ends_sha256", F.lit(_NO_TURNS)).alias("ends_sha256"))
