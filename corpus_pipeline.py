"""The steps from raw documents to a training mix.

Each step takes the documents that the one before it kept, and the folder of
tables it may look things up in. Documents without text pass all steps but the last,
which takes texts by their words. ``run`` applies them in order; each result is
written as Parquet in the shared checkpoint folder and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.leaks import find_leaks
from stationlake.llm.mixing import mix_sources
from stationlake.llm.ngram_join import link_near_copies
from stationlake.llm.site_lines import drop_repeated_lines
from stationlake.llm.toxicity import learn_toxicity, score_toxicity
from stationlake.operators.joins import broadcast_if_small
from stationlake.session import checkpoint_dir, cut_lineage


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't listed."""
    return docs.join(broadcast_if_small(cut_lineage(ids.select("doc_id").distinct())), "doc_id", "left_anti")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents more likely toxic than not."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, "toxicity").where("toxicity < 0.5").drop("toxicity")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that a source repeats out of its documents."""
    return drop_repeated_lines(docs).drop("dropped_lines")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share a ``doc_id`` are one document; they stay or go together."""
    return _without(docs, link_near_copies(docs).where("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark questions."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weigh the sources: the documents taken, with the number of their ``copies``.

    A column of that name is replaced. Rows that share a ``doc_id`` are taken as
    often as the one taken most; rows without one can't be told apart and go."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return docs.drop("copies").join(broadcast_if_small(cut_lineage(copies)), "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, step) in enumerate(STAGES):
        step(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
