"""Operators on extraction requests.

A request names a station (as typed), a parameter family and a period given
as date and time texts. Requests are rows, so any number of them is planned,
validated, resolved and keyed in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions import families, naming, periods
from stationlake.functions.text import compare_form
from stationlake.operators.joins import broadcast_if_small
from stationlake.operators.ranks import with_rank
from stationlake.session import cut_lineage

def normalize_requests(requests: DataFrame) -> DataFrame:
    """Typed request fields as a family name, dates, times, a period and an error.

    ``family`` is upper-cased (spaces kept); null times default to ``00:00`` and
    ``23:59``; dates parse from ``yyyy-M-d`` text. ``start_ts`` is the start
    date at its time and ``end_ts`` the end date at its time plus one minute
    (exclusive). ``error`` is the first of ``missing_family``, ``bad_family``
    (contains ``/``), ``bad_date``, ``bad_time``; with an error the period is
    null. A reversed period is not an error. Other columns pass through.
    """
    family = F.upper(F.col("family"))
    time_from = F.coalesce(F.col("time_from"), F.lit(periods.DEFAULT_TIME_FROM))
    time_to = F.coalesce(F.col("time_to"), F.lit(periods.DEFAULT_TIME_TO))
    date_from = periods.parse_date(F.col("date_from"))
    date_to = periods.parse_date(F.col("date_to"))
    staged = requests.withColumns(
        {
            "family_text": F.col("family"),
            "family": family,
            "date_from": date_from,
            "date_to": date_to,
            "time_from": time_from,
            "time_to": time_to,
        }
    )
    error = (
        F.when(F.col("family_text").isNull(), F.lit("missing_family"))
        .when(F.col("family").contains("/"), F.lit("bad_family"))
        .when(F.col("date_from").isNull() | F.col("date_to").isNull(), F.lit("bad_date"))
        .when(
            ~periods.valid_time(F.col("time_from")) | ~periods.valid_time(F.col("time_to")),
            F.lit("bad_time"),
        )
    )
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return staged.withColumns(
        {
            "start_ts": F.when(ok, periods.period_start(F.col("date_from"), F.col("time_from"))),
            "end_ts": F.when(ok, periods.period_end(F.col("date_to"), F.col("time_to"))),
        }
    ).drop("family_text")


def typed_lengths(forms: DataFrame) -> list[int]:
    """The different lengths of compared texts ``sub``, a short list whatever their number."""
    return [r[0] for r in forms.select(F.length("sub")).distinct().collect()]


def substring_index(catalog: DataFrame, lengths: list[int]) -> DataFrame:
    """Distinct substrings of each station's compared name that have one of ``lengths``.

    ``sub, station``; length 0 gives each station the empty text. A typed text
    names the stations whose index holds it, so resolving is an equi-join that
    emits only true matches.
    """
    named = catalog.select("station", compare_form(F.col("station")).alias("form"))
    wanted = F.explode(F.array(*[F.lit(k) for k in sorted(lengths)]).cast("array<int>"))
    sized = named.select("station", "form", wanted.alias("k")).where(F.col("k") <= F.length("form"))
    last = F.when(F.col("k") == 0, 1).otherwise(F.length("form") - F.col("k") + 1)
    starts = sized.select("station", "form", "k", F.explode(F.sequence(F.lit(1), last)).alias("i"))
    return starts.select("station", F.substring(F.col("form"), F.col("i"), F.col("k")).alias("sub")).distinct()


def match_station_texts(texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog names that contain each distinct typed text: ``text, station`` pairs.

    ``texts`` has one column ``text`` (distinct, non-null). Texts are compared
    as :func:`compare_form`. The texts side is broadcast only when its row
    count is checked small; the index side streams.
    """
    keyed = texts.select("text", compare_form(F.col("text")).alias("sub"))
    index = substring_index(catalog, typed_lengths(keyed))
    return broadcast_if_small(keyed).join(index, "sub").select("text", "station")


def resolve_stations(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace each request's typed ``station`` with the one catalog name containing it.

    Adds ``station_text`` (as typed), ``n_matches`` (null for a null text),
    ``station`` (the match when exactly one, else null) and ``station_error``:
    ``missing_station``, ``unknown_station`` (no match), ``ambiguous_station``
    (several), else null. An empty text matches every station.

    Each part of a name is counted over the catalog first, so a text that
    matches many stations meets one row.
    """
    texts = requests.select(F.col("station").alias("text")).where(F.col("text").isNotNull()).distinct()
    forms = texts.withColumn("sub", compare_form(F.col("text")))
    named = substring_index(catalog, typed_lengths(forms)).groupBy("sub").agg(
        F.count(F.lit(1)).alias("n_matches"), F.min("station").alias("only_station")
    )
    resolved = (
        forms.join(named, "sub", "left")
        .select(
            "text",
            F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
            F.when(F.col("n_matches") == 1, F.col("only_station")).alias("resolved"),
        )
    )
    out = requests.withColumnRenamed("station", "station_text").join(
        resolved, F.col("station_text") == F.col("text"), "left"
    )
    error = (
        F.when(F.col("station_text").isNull(), F.lit("missing_station"))
        .when(F.col("n_matches") == 0, F.lit("unknown_station"))
        .when(F.col("n_matches") > 1, F.lit("ambiguous_station"))
    )
    return out.withColumn("station_error", error).withColumnRenamed("resolved", "station").drop("text")


def station_slugs(catalog: DataFrame) -> DataFrame:
    """``station_id, station, station_slug`` for every catalog station."""
    return catalog.select("station_id", "station", naming.station_slug(F.col("station")).alias("station_slug"))


def kept_stations(catalog: DataFrame) -> DataFrame:
    """Stations a backfill lands: slug non-empty and shared with no other station.

    Returns ``station_id, station, station_slug``.
    """
    slugs = station_slugs(catalog)
    shared = Window.partitionBy("station_slug")
    return (
        slugs.withColumn("n_same", F.count(F.lit(1)).over(shared))
        .where((F.col("station_slug") != F.lit("")) & (F.col("n_same") == 1))
        .drop("n_same")
    )


def expand_parameters(requests: DataFrame) -> DataFrame:
    """One row per request and parameter of its family's list, with ``position``.

    ``family`` must be upper-cased; requests with a null family are dropped.
    """
    return requests.where(F.col("family").isNotNull()).select(
        "*", F.posexplode(families.family_parameter_list(F.col("family"))).alias("position", "parameter")
    )


def landing_keys(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid requests with their landing key.

    Normalizes and resolves ``requests``; keeps those with no error and a
    non-empty slug of the resolved name. Adds ``year, month, family,
    station_slug, key`` (year and month of ``date_from`` only) beside the
    normalized columns, ``station`` (resolved) and ``station_text``. The
    result is request-sized and reused by every later step, so it is
    materialized once in the checkpoint folder.
    """
    checked = resolve_stations(normalize_requests(requests), catalog)
    slugs = broadcast_if_small(station_slugs(catalog).select("station", "station_slug"))
    valid = checked.where(F.col("error").isNull() & F.col("station_error").isNull())
    keyed = valid.join(slugs, "station").where(F.col("station_slug") != F.lit(""))
    keyed = keyed.withColumns({"year": F.year("date_from"), "month": F.month("date_from")})
    return cut_lineage(keyed.withColumn("key", naming.key_string()))


def request_errors(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every request that cannot be run, with the first reason it fails.

    ``seq, station, family, error`` with the typed station and family.
    """
    checked = resolve_stations(normalize_requests(requests.withColumn("typed_family", F.col("family"))), catalog)
    slugs = broadcast_if_small(station_slugs(catalog).select("station", "station_slug"))
    with_slug = checked.join(slugs, "station", "left")
    error = F.coalesce(
        F.col("error"),
        F.col("station_error"),
        F.when(F.col("station_slug") == F.lit(""), F.lit("empty_slug")),
    )
    return with_slug.select(
        "seq",
        F.col("station_text").alias("station"),
        F.col("typed_family").alias("family"),
        error.alias("error"),
    ).where(F.col("error").isNotNull())


def station_ranks(catalog: DataFrame) -> DataFrame:
    """``station_id, station, station_rank``: 0-based rank of each station by id."""
    return with_rank(catalog.select("station_id", "station"), [F.col("station_id")], "station_rank")


def plan_monthly_requests(
    spark: SparkSession,
    catalog: DataFrame,
    start: dt.date = periods.SCHEDULE_START,
    end: dt.date = periods.SCHEDULE_END,
    family_order: tuple[str, ...] = (families.WEATHER, families.POLLUTANT),
) -> DataFrame:
    """One whole-month request per month start, catalog station and family.

    ``seq, station, station_id, family, date_from, date_to, time_from,
    time_to``; ``seq`` numbers rows from 1 by month, station_id, then family
    order (weather before pollutant), the order the schedule runs them in.
    Each station row expands into its months and families with generators,
    so planning is a map over the catalog with no join.
    """
    first = start.replace(day=1)
    ranked = station_ranks(catalog)
    n_stations = ranked.count()
    n_fam = len(family_order)
    months = F.sequence(F.lit(first), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    if first > end:
        months = F.array().cast("array<date>")
    fams = F.array(*[F.lit(f) for f in family_order])
    plan = ranked.select(
        "station_id", "station", "station_rank", F.posexplode(months).alias("month_pos", "month_start")
    ).select("*", F.posexplode(fams).alias("family_pos", "family"))
    seq = (F.col("month_pos") * F.lit(n_stations) + F.col("station_rank")) * F.lit(n_fam) + F.col(
        "family_pos"
    ) + F.lit(1)
    return plan.select(
        seq.cast("long").alias("seq"),
        "station",
        "station_id",
        "family",
        F.col("month_start").alias("date_from"),
        F.last_day("month_start").alias("date_to"),
        F.lit(periods.DEFAULT_TIME_FROM).alias("time_from"),
        F.lit(periods.DEFAULT_TIME_TO).alias("time_to"),
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Last write wins: per key, the row greatest by ``order`` (first column first).

    A ``max`` over a struct of the order columns and the payload: partial
    aggregation keeps one candidate per key and map task, so a key with very
    many rows never gathers them in one place.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload]
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(
        *keys,
        *[F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_best.{c}").alias(c) for c in payload],
    )


def overlapping_periods(keyed: DataFrame) -> DataFrame:
    """Pairs of keyed requests for one station and family whose periods overlap under different keys.

    ``keyed`` holds ``seq, station, family, key, start_ts, end_ts`` (valid
    requests, see :func:`landing_keys`). Output: ``seq_a < seq_b``, both keys,
    and the overlap ``[overlap_start, overlap_end)``.

    Requests are first collapsed into distinct (station, family, key, period)
    groups, so reruns that repeat a request count once. Groups are bucketed by
    the calendar months their periods touch and paired only within a bucket,
    and only with groups of another key; a pair is kept in the month where
    its overlap starts, so it appears once. Only overlapping group pairs are
    expanded back to their requests, so the work follows the output, not the
    number of reruns.
    """
    keyed = keyed.where(F.col("start_ts") < F.col("end_ts"))
    group_cols = ["station", "family", "key", "start_ts", "end_ts"]
    groups = keyed.select(*group_cols).distinct()
    buckets = groups.select(
        *group_cols, F.explode(periods.month_starts_between(F.col("start_ts"), F.col("end_ts"))).alias("bucket")
    )
    a = buckets.select([F.col(c).alias(f"{c}_a") for c in buckets.columns])
    b = buckets.select([F.col(c).alias(f"{c}_b") for c in buckets.columns])
    overlap_start = F.greatest("start_ts_a", "start_ts_b")
    overlap_end = F.least("end_ts_a", "end_ts_b")
    group_pairs = a.join(
        b,
        (F.col("station_a") == F.col("station_b"))
        & (F.col("family_a") == F.col("family_b"))
        & (F.col("bucket_a") == F.col("bucket_b"))
        & (F.col("key_a") != F.col("key_b")),
    ).where((overlap_start < overlap_end) & (F.col("bucket_a") == periods.month_start(overlap_start)))
    members = keyed.select("seq", *group_cols)
    side_a = members.select([F.col(c).alias(f"{c}_a") for c in members.columns])
    side_b = members.select([F.col(c).alias(f"{c}_b") for c in members.columns])
    on_a = [f"{c}_a" for c in group_cols]
    on_b = [f"{c}_b" for c in group_cols]
    pairs = group_pairs.join(side_a, on_a).join(side_b, on_b).where(F.col("seq_a") < F.col("seq_b"))
    return pairs.select(
        "seq_a",
        "seq_b",
        "key_a",
        "key_b",
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
    )
