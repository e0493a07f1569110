"""Allow and block web addresses by wildcard rules, all rules at once.

All patterns are packed end to end into the bits of a few 64-bit words. Bit j
is set while some way of reading the address so far has matched its pattern up
to place j; one shift, one mask look-up and two ORs per character move every
pattern on together, for a whole batch of addresses at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.words import utf8

#: Addresses matched together.
ROWS = 1 << 14


class Wildcards:
    """Patterns of plain characters and ``*`` (any run of characters, also none), matched against whole texts."""

    def __init__(self, patterns: Sequence[str]):
        places: list[tuple[int, bool]] = []  # the byte read at each place, and whether a star stands before it
        firsts, lasts, open_ended = [], [], []
        for pattern in patterns:
            firsts.append(len(places))
            star = False
            places.append((-1, False))  # holds a match of nothing, which the next place follows
            for byte in pattern.encode():
                if byte == ord("*"):
                    star = True
                    places[-1] = (places[-1][0], True)
                else:
                    places.append((byte, False))
                    star = False
            lasts.append(len(places) - 1)
            open_ended.append(star)
        self.words = -(-len(places) // 64) if places else 0
        self.masks = np.zeros((257, self.words), np.uint64)
        self.stay = np.zeros(self.words, np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for j, (byte, star) in enumerate(places):
            bit = np.uint64(1 << (j % 64))
            if byte >= 0:
                self.masks[byte, j // 64] |= bit
            if star:
                self.stay[j // 64] |= bit
        for j in firsts:
            self.start[j // 64] |= np.uint64(1 << (j % 64))
        self.lasts = np.array(lasts, np.int64)

    def match(self, texts: pa.Array) -> np.ndarray:
        """A row for each text and a column for each pattern: whether it fits the whole text."""
        data, at = utf8(texts)
        lengths = np.diff(at)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = at[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        for k in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -k, side="left"))  # texts that have a character k
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.masks[data[begins[:n] + k]]) | (now & self.stay)
        found = np.empty((len(order), len(self.lasts)), bool)
        found[order] = (state[:, self.lasts // 64] >> (self.lasts % 64).astype(np.uint64)) & np.uint64(1) == 1
        return found


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """Judge every page's address by the longest rule that fits it.

    A rule is (``allow`` or ``block``, host and path such as ``example.com/en/``).
    It fits its host and all subdomains where the address's path starts with
    the rule's; of equally long rules the first listed wins. The host is what
    stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; the path follows up to ``?``, ``#`` or the end. Both are
    empty where the address is null or has no ``://``.

    All rows and columns stay. The columns ``host``, ``path``, ``rule`` (null
    when none fits) and ``verdict`` are added at the end, in place of any of
    the same name.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    # Neither host nor path can hold a '?', so it marks where the path begins.
    wildcards = Wildcards([f"*.{host}?/{path}*" for host, _, path in (rule.partition("/") for _, rule in ranked)])

    @F.arrow_udf("int")
    def longest(addresses: pa.Array) -> pa.Array:
        found = [np.empty(0, np.int32)]
        for k in range(0, len(addresses), ROWS):
            fits = wildcards.match(addresses.slice(k, ROWS))
            found.append(np.where(fits.any(axis=1), fits.argmax(axis=1) + 1, 0).astype(np.int32) if len(ranked) else np.zeros(len(fits), np.int32))
        return pa.array(np.concatenate(found))

    def pick(values: list[str]) -> F.Column:
        return F.get(F.array(*map(F.lit, values)).cast("array<string>"), F.col("__rule") - 1)

    rest = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("__rule", longest(F.concat(F.lit("."), "host", F.lit("?"), "path")))
        .withColumns({"rule": pick([rule for _, rule in ranked]), "verdict": F.coalesce(pick([v for v, _ in ranked]), F.lit(default))})
        .drop("__rule")
    )


#: Rules for the crawl: whole domains, and language folders of some.
CRAWL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def judge_pages(spark, sf_dir: str) -> DataFrame:
    """Verdict of the crawl rules on every page's address."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
