"""Remove boilerplate lines by how common they are on their own site."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.session import cut_lineage

WORDS = r"[^\x20\x09-\x0D]+"


def _passages(lines: Column, words: int) -> Column:
    """The shortest run of neighbouring lines with so many words from each line on, as their hashes.

    ``lines`` has structs of ``at``, ``line`` and ``words`` in the order of ``at``, up or down."""

    def run(first: Column, k: Column) -> Column:
        # Each line has a word at least, so no run has more lines than words.
        size = F.aggregate(
            F.slice(lines, k + 1, words),
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")),
            lambda s, x: F.when(
                (s["words"] < words) & (F.abs(x["at"] - first["at"]) == s["lines"]),
                F.struct((s["words"] + x["words"]).alias("words"), (s["lines"] + 1).alias("lines")),
            ).otherwise(s),
        )
        return F.transform(F.array(size), lambda s: F.when(s["words"] >= words, F.slice(lines, k + 1, s["lines"])["line"]))[0]

    return F.filter(F.transform(lines, run), lambda x: x.isNotNull())


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value made once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _without(lines: Column, taken: Column) -> Column:
    """The lines whose hash isn't in ``taken``, which ascends and has one entry at least.

    Each line is looked up by halving, so the time grows little faster than the number of lines."""

    def run(hashes: Column) -> Column:
        halves = F.transform(F.sequence(F.floor(F.log2(F.size(hashes))).cast("int"), F.lit(0)), lambda k: F.call_function("shiftleft", F.lit(1), k))

        def last_up_to(line: Column, steps: Column) -> Column:
            return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(hashes, at + step - 1) <= line, at + step).otherwise(at))

        def is_taken(line: Column, steps: Column) -> Column:
            return F.coalesce(_bound(F.xxhash64(line), lambda x: F.get(hashes, last_up_to(x, steps) - 1) == x), F.lit(False))

        return _bound(halves, lambda steps: F.filter(lines, lambda line: ~is_taken(line, steps)))

    return _bound(taken, run)


def drop_repeated_lines(
    documents: DataFrame,
    site: str = "source",
    ratio: float = 0.01,
    least_pages: int = 5,
    passage_words: int = 50,
    passage_pages: int = 3,
) -> DataFrame:
    """Drop lines that a site repeats over its pages, and long passages copied around.

    ``documents`` has ``doc_id``, ``text`` and the page's ``site``. A line goes
    when it stands on ``least_pages`` pages of the site or more and on at least
    the share ``ratio`` of all its pages. Passages spread thinly over many
    sites never reach such a share, so neighbouring lines with at least
    ``passage_words`` words in total go as well when they stand together on
    ``passage_pages`` pages anywhere; blank lines between them don't count. One
    copy of a dropped line stays: that of the document with the smallest
    ``doc_id`` of all that have the line, or the passage. So nothing is lost
    from the corpus.

    All rows and columns stay, with the remaining lines in order in ``text``,
    ``n_chars`` (where there is one) adjusted to it, and the number of lines
    taken out in ``dropped_lines``, in place of a column of that name. Blank
    lines stay; a null text stays null. A null site counts as one site with the
    empty name. Rows without ``doc_id`` count as pages but keep their text.
    """
    host = F.coalesce(F.col(site).cast("string"), F.lit("")).alias("host")
    pages = documents.groupBy(host).agg(F.count("*").alias("pages"))
    hashed = F.transform(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
        lambda line: F.struct(F.xxhash64(line).alias("line"), F.regexp_count(line, F.lit(WORDS)).alias("words")),
    )
    texts = cut_lineage(documents.select(F.monotonically_increasing_id().alias("page"), host, "doc_id", hashed.alias("lines")))
    uses = (
        texts.select("host", "doc_id", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("here"), F.min("doc_id").alias("first"))
    )
    everywhere = (
        uses.groupBy("line")
        .agg(F.sum("here").alias("all"), F.min("first").alias("keeper"))
        .where(F.col("all") >= min(least_pages, passage_pages))
    )
    repeated = (
        uses.join(everywhere, "line")
        .join(pages, "host")
        .select("host", "line", "keeper", ((F.col("here") >= least_pages) & (F.col("here") >= ratio * F.col("pages"))).alias("on_site"))
    )
    found = cut_lineage(
        texts.select("page", "host", "doc_id", F.posexplode("lines").alias("at", "own"))
        .select("page", "host", "doc_id", "at", "own.*")
        .join(repeated, ["host", "line"])
        .groupBy("page", "doc_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("at", "line", "words"))).alias("lines"),
            F.collect_set(F.when(F.col("on_site") & (F.col("doc_id") != F.col("keeper")), F.col("line"))).alias("on_site"),
        )
    )
    # The last lines of a passage may have too few words from there on; runs that end with them are found backwards.
    backwards = F.transform(_bound(F.reverse("lines"), lambda lines: _passages(lines, passage_words)), F.reverse)
    passages = found.select(
        "doc_id", F.explode(F.array_distinct(F.concat(_passages(F.col("lines"), passage_words), backwards))).alias("lines")
    ).withColumn("passage", F.xxhash64("lines"))
    copied = passages.groupBy("passage").agg(F.count("*").alias("all"), F.min("doc_id").alias("keeper")).where(F.col("all") >= passage_pages)
    taken = (
        passages.join(copied.select("passage", "keeper"), "passage")
        .where("doc_id <> keeper")
        .select("doc_id", "lines")
        .unionByName(found.where("doc_id is not null and size(on_site) > 0").select("doc_id", F.col("on_site").alias("lines")))
        .select(F.col("doc_id").alias("__doc_id"), F.explode("lines").alias("line"))
        .groupBy("__doc_id")
        .agg(F.array_sort(F.collect_set("line")).alias("__taken"))
    )
    joined = documents.drop("dropped_lines").join(taken, F.col("doc_id") == F.col("__doc_id"), "left")
    old = F.split("text", "\n")
    kept = _without(old, F.col("__taken"))
    changed = F.col("__taken").isNotNull() & F.col("text").isNotNull()
    columns = []
    for name in documents.drop("dropped_lines").columns:
        if name == "text":
            columns.append(F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"))
        elif name == "n_chars":
            columns.append(F.when(changed, F.length(F.array_join(kept, "\n"))).otherwise(F.col("n_chars")).cast(documents.schema[name].dataType).alias(name))
        else:
            columns.append(F.col(f"`{name}`"))
    return joined.select(*columns, F.when(changed, F.size(old) - F.size(kept)).otherwise(0).alias("dropped_lines"))


def documents_without_repeated_lines(spark, sf_dir: str) -> DataFrame:
    """Every document without the lines its source repeats."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
