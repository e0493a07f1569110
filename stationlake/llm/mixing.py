"""Mix sources to target weights by copying or leaving out whole documents.

Every document of a source should be taken the same number of times, which is
rarely a whole number. Documents are paired: words move at random from one to
the other until one of them is taken a whole number of times, and the other goes
on to the next pair. A source's words in total stay the same all along. A large
source is cut into pieces; what one piece leaves over meets what others left, level
by level, until one document of the source remains and is settled by a draw. A
source of one piece is finished at once, however many sources there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import broadcast_if_small
from stationlake.operators.ranks import with_rank
from stationlake.session import cut_lineage

WORDS = r"[^\x20\x09-\x0D]+"

#: Documents of a source settled in one piece, about, pieces whose rest is settled together, and documents in a task.
PIECE, FAN, TASK = 2_000, 64, 20_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``size``. Sources in the order of their code
    points, null last, weigh ``weights`` in turn and divide ``share`` times all
    words; none gets more than ``most`` times its own, and what it leaves is
    divided among the others by weight. The result also has each source's
    ``source_size`` and number of ``documents``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ranked = with_rank(totals, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    table = cut_lineage(ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most))
    level = -1.0
    while True:
        # Sources whose cap is below their part at this level are full; the others divide what is left.
        full = F.col("cap") <= F.col("weight") * level
        total, capped, open_weight = table.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        new = (share * total - capped) / open_weight if open_weight else level
        if new <= level:
            break
        level = new
    return table.select("source", "source_size", "documents", F.least("cap", F.col("weight") * level).cast("double").alias("target"))


def settle(size: np.ndarray, part: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Make all parts 0 or 1 but for one at the most, keeping the sum of size times part."""
    part = part.astype(float).copy()
    rest = -1
    draws = random.random(len(part)).tolist()
    for k in np.flatnonzero((part > 0) & (part < 1)).tolist():
        if rest < 0:
            rest = k
            continue
        a, b, p, q = float(size[rest]), float(size[k]), part[rest], part[k]
        gain, loss = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
        if draws[k] * (gain + loss) < loss:
            p, q, filled = p + gain / a, q - gain / b, a * (1 - p) <= b * q
            part[rest], part[k] = (1.0, q) if filled else (p, 0.0)
        else:
            p, q, filled = p - loss / a, q + loss / b, a * p > b * (1 - q)
            part[rest], part[k] = (p, 1.0) if filled else (0.0, q)
        rest = k if part[rest] in (0.0, 1.0) else rest
        if part[rest] in (0.0, 1.0):
            rest = -1
    return part


def _settle_pieces(level: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Settle each piece of a source on its own, to the last document where the source has no other piece."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["source_no", "piece", "doc_id", "size"], kind="stable", ignore_index=True)
        random = np.random.default_rng([seed, level, int(rows["task"].iloc[0])])
        source, piece, size, part = (rows[c].to_numpy() for c in ("source_no", "piece", "size", "part"))
        begins = np.flatnonzero(np.append(True, (source[1:] != source[:-1]) | (piece[1:] != piece[:-1])))
        part = np.concatenate([settle(s, p, random) for s, p in zip(np.split(size, begins[1:]), np.split(part, begins[1:]), strict=True)])
        last = (rows["pieces"].to_numpy() == 1) & (part > 0) & (part < 1)
        part[last] = random.random(last.sum()) < part[last]
        return rows.assign(part=part)

    return run


def mix_sources(documents: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Decide how many times the mix takes each document.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored. A document's size is its number of words, 0 for a null text. The
    result has one row per row: ``doc_id``, ``size``, ``source_size`` and
    ``target`` (words of its source, and words wanted of it, see
    ``source_targets``), ``copies`` and ``taken`` (size times copies). Each
    source's words taken differ from its target by less than its largest
    document; no document is taken more than ``most`` times, rounded up, and one
    without words isn't taken. The same documents give the same mix again.
    """
    sizes = cut_lineage(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        )
    )
    targets = cut_lineage(source_targets(sizes, weights, share, most).withColumn("source_no", F.xxhash64(F.col("source").isNull(), "source")))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(broadcast_if_small(targets.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("whole", F.floor(times))
        .withColumn("part", F.when(F.col("size") > 0, times - F.col("whole")).otherwise(0.0))
        .withColumn("pieces", F.ceil(F.col("documents") / PIECE))
        .withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces"))
        .select("doc_id", "size", "source_size", "target", "source_no", "whole", "part", "pieces", "piece")
    )
    kind, done, level, left = rows.withColumn("task", F.lit(0).cast("long")).schema, None, 0, sizes.count()
    while done is None or left:
        # Pieces share tasks, so that small sources don't make many; a source's own are dealt in turn.
        tasks = F.lit(-(-left // TASK) or 1)
        dealt = rows.withColumn("task", (F.pmod(F.xxhash64("source_no"), tasks) + F.col("piece")) % tasks)
        settled = cut_lineage(dealt.groupBy("task").applyInPandas(_settle_pieces(level, seed), kind))
        open_ = (F.col("pieces") > 1) & ~F.col("part").isin(0, 1)
        done = settled.where(~open_) if done is None else done.unionByName(settled.where(~open_))
        pieces = F.ceil(F.col("pieces") / FAN)
        rows = settled.where(open_).withColumn("piece", F.pmod("piece", pieces)).withColumn("pieces", pieces)
        level, left = level + 1, rows.count()
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("part")).otherwise(0).cast("long")
    return done.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """How often the mix takes each document."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
