"""Approximate profiles against exact answers, downloads, run history and request reports."""

import datetime as dt
import math

from tablecheck import duck_for
from pyspark.sql import functions as F
from stationlake.jobs import readings as reading_jobs
from stationlake.jobs import requests as request_jobs
from stationlake.operators import downloads as dl


def test_approx_distinct_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    exact = {
        (r.year, r.month, r.family, r.station_slug): r.n_ts
        for r in reading_jobs.key_coverage_report(spark, root).where("n_rows > 0").collect()
    }
    approx = {
        (r.year, r.month, r.family, r.station_slug): r.approx_ts
        for r in reading_jobs.approx_distinct_timestamps_per_key(spark, root).collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k


def test_quantiles_rank_within_one_percent(spark, data_dir):
    root = data_dir / "sf0.01"
    got = {(r.parameter, r.month_start): r for r in reading_jobs.approx_value_quantiles(spark, str(root)).collect()}
    con = duck_for(root)
    values = con.execute(
        f"""WITH {reading_jobs.LATEST_CTE}
        SELECT parameter, CAST(date_trunc('month', ts) AS DATE) AS m, list(value ORDER BY value) AS v
        FROM latest WHERE value IS NOT NULL
          AND station IN (SELECT station FROM station_catalog)
          AND parameter IN (SELECT parameter FROM parameter_codes)
        GROUP BY 1, 2"""
    ).fetchall()
    assert len(values) == len(got)
    for parameter, month, v in values:
        row = got[(parameter, month)]
        n = len(v)
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.95, row.p95)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, (parameter, month, q)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


LATEST_DOWNLOAD_SQL = """
WITH keyed AS (SELECT seq, key FROM keys),
d AS (SELECT d.*, k.key FROM downloads d JOIN keyed k USING (seq) WHERE d.content IS NOT NULL)
SELECT key, arg_max(seq, (seq, downloaded_at, download_id)) AS seq,
       arg_max(download_id, (seq, downloaded_at, download_id)) AS download_id,
       count(*) AS n_downloads, count(DISTINCT seq) AS n_requests
FROM d GROUP BY key"""


def test_download_order_breaks_ties(spark):
    t = dt.datetime(2025, 1, 1)
    downloads = spark.createDataFrame(
        [(1, 10, t, b"a"), (2, 10, t + dt.timedelta(seconds=1), b"b"), (3, 10, t + dt.timedelta(seconds=1), b"c"), (4, 11, t, None), (5, 99, t, b"x")],
        "download_id long, seq long, downloaded_at timestamp_ntz, content binary",
    )
    keyed = spark.createDataFrame([(10, "k"), (11, "k")], "seq long, key string")
    best = dl.latest_downloads(downloads, keyed).collect()
    assert [(r.key, r.seq, r.download_id, r.n_downloads, r.n_requests) for r in best] == [("k", 10, 3, 3, 1)]
    reasons = {r.download_id: r.reason for r in dl.unusable_downloads(downloads, keyed).collect()}
    assert reasons == {1: "superseded", 2: "superseded", 4: "null_content", 5: "invalid_request"}


def test_request_reports_are_consistent(spark, data_dir):
    root = str(data_dir / "sf0.1")
    n_requests = spark.read.parquet(f"{root}/scrape_requests.parquet").count()
    keyed = request_jobs.request_landing_keys(spark, root)
    errors = request_jobs.request_error_report(spark, root)
    assert keyed.count() + errors.count() == n_requests
    assert keyed.join(errors, "seq").count() == 0
    resolved = request_jobs.resolve_station_text(spark, root)
    ambiguous = request_jobs.ambiguous_station_texts(spark, root).collect()
    assert all(r.n_matches != 1 and len(r.matches) == r.n_matches for r in ambiguous)
    assert resolved.where("n_matches = 1 AND station IS NULL").count() == 0
    pending = request_jobs.pending_requests(spark, root)
    assert pending.select("key").distinct().count() == pending.count()
    windows = request_jobs.month_windows(spark, root).collect()
    assert all(w.date_to > w.date_from for w in windows)


def test_catalog_validation_flags_collisions(spark, data_dir):
    out = {r.station: r for r in request_jobs.catalog_load_validation(spark, str(data_dir / "sf0.01")).collect()}
    assert out["Paseo Fuente-Nueva"].n_same_slug == 2 and not out["Paseo Fuente-Nueva"].usable
    assert out["Plaza Mirasol"].n_containing == 2
    assert out["Plaza Mirasol Alta (Ermita de San Telmo)"].n_containing == 1
    assert out["Avda. de la Alameda Baja (El Cañaveral)"].usable


def test_extraction_keeps_start_month_key(spark, data_dir):
    root = str(data_dir / "sf0.1")
    multi = reading_jobs.multi_month_request_keys(spark, root).collect()
    assert multi and all(r.months_covered >= 2 for r in multi)
    assert all(r.n_rows_other_month <= r.n_rows for r in multi)
    rows = reading_jobs.extract_requested_readings(spark, root)
    seqs = [r.seq for r in multi]
    by_month = rows.where(F.col("seq").isin(seqs)).select("seq", "year", "month").distinct().groupBy("seq").count()
    assert all(r["count"] == 1 for r in by_month.collect())
