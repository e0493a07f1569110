"""Language of documents by character language models.

Each language has an interpolated Kneser-Ney model over the letters of its
words, up to four at a time. A document gets the language whose model needs
the fewest bits per letter. Counts cover all labelled texts; each model is
sorted arrays of packed letter groups with their probabilities.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.toxicity import fold
from stationlake.llm.words import mix, run_hashes, slices
from stationlake.session import cut_lineage

#: Letters in a group; a group is packed into 64 bits, 16 for each.
ORDER = 4

#: Part of each count that goes to groups not seen.
DISCOUNT = 0.75

#: Letter groups of the languages that are learned and compared together, about; they take some 40 bytes each.
PART_GROUPS = 4_000_000

#: Share of a language's different learned texts that its rejection limit accepts.
ACCEPTED = 0.995

#: Different letter groups a task gathers before it sends them on.
HELD_GROUPS = 2_000_000


@functools.cache
def _letters() -> np.ndarray:
    """Code of each character: 0 for one that is no letter, else 1 to 65535."""
    codes = np.zeros(0x110000, np.uint16)
    for k in range(0x110000):
        if chr(k).isalpha():
            codes[k] = k % 0xFFFF + 1
    return codes


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different words of letters in lower case, as used in many texts.

    Gives all words' letters with a 0 after each, where each different word
    begins in them, the number of the word at each place, and where each
    text's places begin."""
    values = [x.lower() if x else "" for x in texts.to_pylist()]
    data = np.frombuffer("\n".join([*values, ""]).encode("utf-32-le", "replace"), np.uint32)
    at = np.concatenate([[0], np.cumsum([len(x) + 1 for x in values])]).astype(np.int64)
    codes = _letters()[data]
    begins = codes > 0
    begins[1:] &= codes[:-1] == 0
    starts = np.flatnonzero(begins)
    hashes = run_hashes(codes, starts, lambda c: mix(c.astype(np.uint64)) * (c > 0))
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    return codes, starts[first], word, np.searchsorted(starts, at)


def letter_groups(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's groups: every letter, and the 0 at its end, after the three before it; and the group's word."""
    blank = np.flatnonzero(codes == 0)
    lengths = blank[np.searchsorted(blank, starts)] - starts + 1
    word = np.repeat(np.arange(len(starts)), lengths)
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = starts[word] + place
    groups = codes[at].astype(np.uint64)
    for k in range(1, ORDER):
        groups |= np.where(place >= k, codes[np.maximum(at - k, 0)], 0).astype(np.uint64) << np.uint64(16 * k)
    return groups, word


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter groups of each language with their counts."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def merged() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            groups, k = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            counts = np.bincount(k, np.concatenate([n for _, n in parts])).astype(np.int64)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(groups), pa.string()), "letters": pa.array(groups.view(np.int64)), "n": pa.array(counts)}
            )
        held.clear()

    for batch in batches:
        for rows in slices(batch, "text"):
            codes, starts, word, at = letter_words(rows.column("text"))
            langs = np.array(rows.column("lang").to_pylist(), object)
            owner = np.repeat(langs, np.diff(at))
            groups, own = letter_groups(codes, starts)
            for lang in set(langs.tolist()):
                uses = np.bincount(word[owner == lang], minlength=len(starts))[own]
                seen, k = np.unique(groups[uses > 0], return_inverse=True)
                held.setdefault(lang, []).append((seen, np.bincount(k, uses[uses > 0], len(seen))))
                size += len(seen)
            if size > HELD_GROUPS:
                yield from merged()
                size = 0
    yield from merged()


class LetterModel:
    """Kneser-Ney model of one language: for each length of group a sorted array with its probabilities."""

    def __init__(self, groups: np.ndarray, counts: np.ndarray, floor: float):
        """``groups``, each different, were seen ``counts`` times; ``floor`` is the chance of a letter never seen."""
        self.floor = floor
        #: By length, 1 letter first: groups, their chances, contexts, and what a context leaves to the next shorter one.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        seen = [(groups, counts)]
        for n in range(ORDER - 1, 0, -1):
            seen.append(np.unique(seen[-1][0] & np.uint64((1 << 16 * n) - 1), return_counts=True))
        for own, count in reversed(seen):
            order = np.argsort(own)
            own, count = own[order], count[order]
            contexts, c = np.unique(own >> np.uint64(16), return_inverse=True)
            total = np.bincount(c, count)
            left = DISCOUNT * np.bincount(c) / total
            chances = self.chance(own) * left[c] + (count - DISCOUNT) / total[c]
            self.levels.append((own, chances.astype(np.float32), contexts, left.astype(np.float32)))

    def chance(self, groups: np.ndarray) -> np.ndarray:
        """Probability of each group's last letter after those before it."""
        out = np.full(len(groups), self.floor)
        for n, (keys, chances, contexts, left) in enumerate(self.levels, 1):
            group = groups & np.uint64((1 << 16 * n) - 1)
            k = np.searchsorted(keys, group).clip(max=len(keys) - 1)
            known = keys[k] == group
            other = np.flatnonzero(~known)
            before = group[other] >> np.uint64(16)
            c = np.searchsorted(contexts, before).clip(max=len(contexts) - 1)
            out[other] *= np.where(contexts[c] == before, left[c], 1)
            out[known] = chances[k[known]]
        return out


class LetterModels:
    """Models of several languages, and the bits per letter above which a text is unlike its language."""

    def __init__(self, models: dict[str, LetterModel]):
        self.langs = list(models)
        self.models = list(models.values())
        self.limits = np.full(len(models), np.inf)

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text in each language, and its number of letters and word ends."""
        codes, starts, word, at = letter_words(texts)
        groups, own = letter_groups(codes, starts)
        total = np.zeros((len(texts), len(self.langs)))
        if not len(starts):
            return total, np.zeros(len(texts), np.int64)
        keys, k = np.unique(groups, return_inverse=True)
        begins = np.searchsorted(own, np.arange(len(starts)))
        size = np.diff(np.append(begins, len(own)))
        place = np.repeat(np.arange(len(texts)), np.diff(at))
        letters = np.bincount(place, size[word], len(texts)).astype(np.int64)
        for j, model in enumerate(self.models):
            cost = np.add.reduceat(-np.log2(model.chance(keys))[k], begins)
            total[:, j] = np.bincount(place, cost[word], len(texts))
        return total / np.maximum(letters, 1)[:, None], letters

    def judge(self, texts: pa.Array, earlier: pa.StructArray | None = None) -> pa.StructArray:
        """Best language of each text and its bits per letter, among these and those that gave ``earlier``.

        ``others`` sums the belief in all languages, that in the best being 1."""
        bits, letters = self.bits(texts)
        langs, limits = np.array([*self.langs, None], object), np.append(self.limits, -np.inf)
        best = np.where(letters > 0, bits.argmin(axis=1), -1) if self.langs else np.full(len(texts), -1)
        least = bits.min(axis=1, initial=np.inf)
        weight = np.minimum(letters, 50)
        others = np.exp2((np.where(letters > 0, least, 0)[:, None] - bits) * weight[:, None]).sum(axis=1)
        found, rejected = langs[best], ~(least <= limits[best])
        if earlier is not None:
            lang, bound, sums, unlike = (earlier.field(k).to_numpy(zero_copy_only=False) for k in range(4))
            new = np.minimum(least, bound)
            with np.errstate(invalid="ignore"):
                others = others * np.exp2((new - least) * weight) + sums * np.exp2((new - bound) * weight)
            found, rejected, least = np.where(least < bound, found, lang), np.where(least < bound, rejected, unlike).astype(bool), new
        return pa.StructArray.from_arrays(
            [pa.array(found.tolist(), pa.string()), pa.array(least), pa.array(others), pa.array(rejected)], ["lang", "bits", "others", "rejected"]
        )


def learn_languages(documents: DataFrame, part_groups: int = PART_GROUPS) -> list[LetterModels]:
    """Learn a model for each ``lang`` of the documents from their ``text``; rows with a null in either are left out.

    Every letter group counts, however rare. Languages are learned in parts of
    about ``part_groups`` groups together, one language at least, so that neither
    the driver nor a task holds more than a part at a time. A language without
    letters has no model."""
    known = documents.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = cut_lineage(known.mapInArrow(_count_groups, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n")))
    floor = 1 / (2 + counts.select(F.col("letters").bitwiseAND(0xFFFF)).distinct().count())
    parts, size = [[]], 0
    for lang, n in sorted(counts.groupBy("lang").count().collect()):
        if parts[-1] and size + n > part_groups:
            parts.append([])
            size = 0
        parts[-1].append(lang)
        size += n
    learned = []
    for langs in parts:
        table = counts.where(F.col("lang").isin(langs)).toArrow()
        own = table.column("lang").to_numpy()
        groups, n = table.column("letters").to_numpy().view(np.uint64), table.column("n").to_numpy()
        models = LetterModels({lang: LetterModel(groups[own == lang], n[own == lang], floor) for lang in langs})
        if langs:
            _calibrate(models, known.where(F.col("lang").isin(langs)))
        learned.append(models)
    return learned


def _calibrate(models: LetterModels, learned: DataFrame) -> None:
    """Reject what needs more bits per letter than nearly all learned texts of its language; copies count once."""
    held = learned.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: k for k, lang in enumerate(held.value.langs)}
        for batch in batches:
            for rows in slices(batch, "text"):
                own = np.array([number[x] for x in rows.column("lang").to_pylist()], np.int64)
                bits, letters = np.empty(len(own)), np.empty(len(own), np.int64)
                for k in np.unique(own):
                    at = np.flatnonzero(own == k)
                    alone = LetterModels({held.value.langs[k]: held.value.models[k]})
                    found, letters[at] = alone.bits(rows.column("text").take(pa.array(at)))
                    bits[at] = found[:, 0]
                yield pa.RecordBatch.from_pydict({"lang": pa.array(own), "id": rows.column("id"), "bits": pa.array(bits), "letters": pa.array(letters)})

    found = learned.withColumn("id", F.xxhash64("text")).mapInArrow(measure, "lang long, id long, bits double, letters long").where("letters > 0")
    texts = found.groupBy("lang", "id").agg(F.max("bits").alias("bits"))
    for lang, limit in texts.groupBy("lang").agg(F.percentile_approx("bits", ACCEPTED)).collect():
        models.limits[lang] = limit
    held.unpersist()


def _judge(documents: DataFrame, models: LetterModels) -> DataFrame:
    """Bring ``__judged`` up to date with the languages of one part."""
    held = documents.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang string, bits double, others double, rejected boolean>")
    def judged(texts: pa.Array, *earlier: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, *earlier], ["text", "earlier"][: 1 + len(earlier)])
        parts = [held.value.judge(*rows.columns) for rows in slices(batch, "text")]
        return pa.concat_arrays(parts) if parts else held.value.judge(texts)

    earlier = ["__judged"] if "__judged" in documents.columns else []
    return documents.withColumn("__judged", judged(F.col("text").cast("string"), *earlier))


def identify_languages(documents: DataFrame, models: list[LetterModels]) -> DataFrame:
    """The documents with the language of each whole text.

    All rows and columns stay. ``lang_pred``, ``score`` (the language's share
    of belief among those learned, 0 to 1) and ``rejected`` (the text is unlike
    any language learned) are added at the end, in place of columns of the same
    name. A text that is null or has no letter gets ``und``, 0 and true. With
    models in several parts, the documents pass once for each.
    """
    found = documents.drop("lang_pred", "score", "rejected")
    for k, part in enumerate(models):
        found = _judge(cut_lineage(found) if k else found, part)
    return found.select(
        *[c for c in found.columns if c != "__judged"],
        F.coalesce("__judged.lang", F.lit("und")).alias("lang_pred"),
        F.when(F.col("__judged.lang").isNull(), 0.0).otherwise(1 / F.col("__judged.others")).alias("score"),
        F.col("__judged.rejected").alias("rejected"),
    )


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Language of every document, learned from those outside fold 2 of 4."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    models = learn_languages(documents.where(fold("doc_id", 4) != 2))
    judged = identify_languages(documents.select("doc_id", "text"), models)
    return judged.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
