"""Benchmark questions in documents, also with other numbers, names or units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import broadcast_if_small
from stationlake.session import cut_lineage

#: Placeholders, as they stand in templates: a number, a name, a unit after a number.
NUMBER, NAME, UNIT = "0", "A", "U"

UNITS = (
    "mm|cm|dm|m|km|in|ft|yd|mi|mg|g|kg|t|lb|oz|ml|cl|l|ms|s|sec|min|h|hr|hrs|d|days?|weeks?|months?|years?|hours?|minutes?|seconds?|"
    "meters?|metres?|miles?|feet|inch|inches|grams?|pounds?|liters?|litres?|km2|m2|m3|kmh|mph|hz|khz|mhz|ghz|w|kw|kwh|v|kb|mb|gb|tb|"
    "usd|eur|gbp|dollars?|euros?|cents?|percent|degrees?"
)


def _plain(text: Column) -> Column:
    """Letters and digits of the text, words one blank apart."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\s]+", ""), r"\s+", " "))


def _template(plain: Column) -> Column:
    """The words with numbers, names and units replaced by their placeholders, one word for one."""
    named = F.regexp_replace(plain, r"(?<![^ ])\p{Lu}\p{Ll}+(?![^ ])", NAME)
    numbered = F.regexp_replace(named, r"(?<![^ ])\p{N}+(?![^ ])", NUMBER)
    return F.regexp_replace(numbered, rf"(?<={NUMBER} )(?:{UNITS})(?![^ ])", UNIT)


def _run_hashes(words: Column, width: int) -> Column:
    """At each word hash, one for it and those after it, ``width`` together; near the end, of fewer.

    Runs of two words make runs of four, and so on, so each place costs a few steps whatever the width."""

    def joined(first: Column, second: Column, shift: int) -> Column:
        return F.zip_with(first, F.slice(second, shift + 1, F.size(second)), lambda x, y: F.xxhash64(x, y))

    def grow(done: Column | None, have: int, power: Column, size: int) -> Column:
        if width & size:
            done, have = (power if done is None else joined(done, power, have)), have + size
        if have == width:
            return done
        both = F.struct(power.alias("power"), *([] if done is None else [done.alias("done")]))
        # Bound to a name by the outer transform, so that it is made once.
        return F.flatten(
            F.transform(F.array(both), lambda b: F.flatten(F.transform(
                F.array(joined(b["power"], b["power"], size)), lambda twice: grow(None if done is None else b["done"], have, twice, 2 * size)
            )))
        )

    return grow(None, 0, words, 1)


def _windows(texts: DataFrame, width: int, run: int) -> DataFrame:
    """Hashes of ``width`` words of the template (``by_run`` 0) and of ``run`` of the words themselves (1), from each ``place`` on.

    ``plain`` gives way to them; the other columns stay."""
    others = [c for c in texts.columns if c != "plain"]
    template = F.transform(F.split(_template(F.col("plain")), " "), lambda w: F.xxhash64(F.lower(w)))
    own = F.transform(F.split(F.lower("plain"), " "), lambda w: F.xxhash64(w, F.lit(run)))
    return (
        texts.select(*others, F.posexplode(F.array(_run_hashes(template, width), _run_hashes(own, run))).alias("by_run", "hashes"))
        .withColumn("hashes", F.slice("hashes", 1, F.greatest(F.lit(0), F.size("hashes") + 1 - F.when(F.col("by_run") == 1, run).otherwise(width))))
        .select(*others, "by_run", F.posexplode("hashes").alias("place", "window"))
        .withColumn("place", F.col("place") + 1)
    )


def _slices(text: Column, places: Column, width: int) -> Column:
    """``width`` words of the text from each of the places on, with their template."""
    words = F.struct(F.split(_plain(text), " ").alias("own"), F.split(_template(_plain(text)), " ").alias("template"))

    def cut(w: Column) -> Column:
        return F.transform(
            places, lambda k: F.struct(k.alias("place"), F.slice(w["own"], k, width).alias("doc_words"), F.slice(w["template"], k, width).alias("doc_template"))
        )

    return F.flatten(F.transform(F.array(words), cut))


def find_leaks(documents: DataFrame, benchmark: DataFrame, width: int = 8, least_plain: int = 4, run: int = 10) -> DataFrame:
    """Find benchmark items in documents by runs of words of their templates.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. In both, numbers, capitalised words and
    units after numbers become typed placeholders; punctuation and case don't
    count. An item is found where ``width`` of its template's words in a row
    stand in the document, at least ``least_plain`` of them no placeholder. Along
    one place of the document, each value of the item's slots must stand for one
    value throughout: then it is the question itself or the question with other
    values, else a chance likeness that doesn't count. ``run`` of the item's own
    words in a row, in any case and at least ``least_plain`` of them no number,
    are enough whatever the slots around them say. That finds copies with one
    value changed, and copies in small letters, whose names can't be told.

    The result has one row for each document and item found: ``doc_id``,
    ``item_id``, ``words`` (the item's words covered, of the best place) and
    ``verbatim`` (those are the item's own words). Repeated rows are found once.
    Texts that are null or shorter than ``width`` words are never found, and
    rows without ``doc_id`` aren't searched.
    """
    slots = F.array(F.lit(NUMBER), F.lit(NAME), F.lit(UNIT))
    item = benchmark.select("item_id", _plain(F.col("text")).alias("plain")).distinct()
    by_run = F.col("by_run") == 1
    items = cut_lineage(
        _windows(item.withColumn("words", F.col("plain")), width, run)
        .select(
            "item_id",
            "window",
            F.col("place").alias("item_place"),
            by_run.alias("of_run"),
            F.slice(F.split(_template(F.col("words")), " "), F.col("place"), F.when(by_run, run).otherwise(width)).alias("template"),
            F.slice(F.split("words", " "), F.col("place"), width).alias("item_words"),
        )
        .where(F.size(F.filter("template", lambda w: F.when(F.col("of_run"), w != NUMBER).otherwise(~F.array_contains(slots, w)))) >= least_plain)
    )
    known = documents.where("doc_id is not null")
    found = cut_lineage(
        _windows(known.select("doc_id", _plain(F.col("text")).alias("plain")), width, run)
        .join(broadcast_if_small(items), "window")
        .where(by_run == F.col("of_run"))
        .select("doc_id", "place", (F.col("place") - F.col("item_place")).alias("shift"), *[c for c in items.columns if c != "window"])
    )
    wanted = found.where("not of_run").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    texts = known.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id")
    words = texts.select("doc_id", F.inline(_slices(F.col("text"), F.col("places"), width))).distinct()
    filled = F.filter(F.arrays_zip("template", "item_words", "doc_words"), lambda w: F.array_contains(slots, w["template"]))
    by_template = (
        found.where("not of_run")
        .join(words, ["doc_id", "place"])
        .where(F.transform("template", F.lower) == F.transform("doc_template", F.lower))
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set("item_place").alias("at"), F.array_distinct(F.flatten(F.collect_set(filled))).alias("filled"))
        .where(F.size("filled") == F.size(F.array_distinct(F.transform("filled", lambda w: F.struct(w["template"], w["item_words"])))))
        .select("doc_id", "item_id", _covered(width), F.forall("filled", lambda w: w["item_words"] == w["doc_words"]).alias("verbatim"))
    )
    by_words = (
        found.where("of_run")
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set("item_place").alias("at"))
        .select("doc_id", "item_id", _covered(run), F.lit(True).alias("verbatim"))
    )
    best = F.max(F.struct("words", "verbatim"))
    return by_template.unionByName(by_words).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _covered(width: int) -> Column:
    """Number of words in the windows that begin at the places ``at``."""
    return F.size(F.array_distinct(F.flatten(F.transform("at", lambda k: F.sequence(k, k + width - 1))))).alias("words")


def leaked_items(spark, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
