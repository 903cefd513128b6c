"""File-producing and streaming jobs: restarts, reruns and exports."""

from __future__ import annotations

import glob
import json
import os

import pytest
from helpers import assert_matches_sql, assert_rows_match, duckdb_rows

from kestrel.plans import hockey, ingest, reviews, transit
from kestrel.operators import text
from kestrel.plans.ingest import read_clean_boardings, read_quarantine, start_ingest
from kestrel.streaming import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _write_parts(spark, tables, table, folder, parts):
    """Split a table into ``parts`` files by id so a stream sees several arrivals."""
    df = spark.read.parquet(os.path.join(tables, f"{table}.parquet"))
    key = df.columns[0]
    for i in range(parts):
        df.where(f"pmod(hash({key}), {parts}) = {i}").write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _copy_into(spark, source_dir, target_dir, ddl):
    spark.read.schema(ddl).parquet(source_dir).write.mode("append").parquet(target_dir)


def test_product_stream_restart_counts_each_review_once(spark, tables, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream")
    staged = _write_parts(spark, tables, "reviews", str(base / "staged"), 3)
    inbox, out, ckpt = str(base / "inbox"), str(base / "table"), str(base / "ckpt")
    lexicon = reviews.lexicon_words(spark, tables)
    from kestrel.sources.schemas import TABLE_DDL
    _copy_into(spark, staged[0], inbox, TABLE_DDL["reviews"])
    jobs.start_product_sentiment(spark, inbox, lexicon, out, ckpt).awaitTermination()
    for part in staged[1:]:
        _copy_into(spark, part, inbox, TABLE_DDL["reviews"])
    _copy_into(spark, staged[0], inbox, TABLE_DDL["reviews"])  # re-sent reviews must not count again
    jobs.start_product_sentiment(spark, inbox, lexicon, out, ckpt).awaitTermination()
    got = jobs.product_verdicts_table(spark, out)
    assert_matches_sql(got, reviews.PRODUCT_SENTIMENT_SQL, tables)


def test_route_hour_stream_matches_sql(spark, tables):
    assert_matches_sql(jobs.route_hour_stream(spark, tables), transit.ROUTE_HOUR_STREAM_SQL, tables)


def test_ingest_rerun_adds_nothing_twice(spark, tables, tmp_path_factory):
    base = tmp_path_factory.mktemp("ingest")
    staged = _write_parts(spark, tables, "boardings", str(base / "staged"), 2)
    inbox, table, quarantine = str(base / "inbox"), str(base / "clean"), str(base / "quarantine")
    from kestrel.sources.schemas import TABLE_DDL
    _copy_into(spark, staged[0], inbox, TABLE_DDL["boardings"])
    start_ingest(spark, inbox, table, quarantine, str(base / "ckpt")).awaitTermination()
    _copy_into(spark, staged[1], inbox, TABLE_DDL["boardings"])
    _copy_into(spark, staged[0], inbox, TABLE_DDL["boardings"])  # a re-delivered file
    start_ingest(spark, inbox, table, quarantine, str(base / "ckpt")).awaitTermination()
    # A second job with a fresh checkpoint re-reads every file; the merge by tap_id keeps the table whole.
    start_ingest(spark, inbox, table, quarantine, str(base / "ckpt2")).awaitTermination()
    assert_matches_sql(read_clean_boardings(spark, table), ingest.BOARDINGS_INGEST_SQL, tables)
    rules = {r["rule"] for r in read_quarantine(spark, quarantine).collect()}
    assert rules <= {"missing_coordinates", "zero_coordinates", "outside_city"}
    _, bad = duckdb_rows("SELECT count(DISTINCT tap_id) FROM boardings WHERE NOT coalesce(latitude > 44 AND "
                         "latitude < 45 AND longitude > -77 AND longitude < -76, false)", tables)
    assert read_quarantine(spark, quarantine).count() == bad[0][0]


def test_ingest_into_a_uri_merges_too(spark, tables, tmp_path_factory):
    base = tmp_path_factory.mktemp("ingest-uri")
    source, table = os.path.join(tables, "boardings.parquet"), f"file://{base}/clean"
    for run in ("first", "second"):
        start_ingest(spark, source, table, f"file://{base}/bad", f"{base}/{run}").awaitTermination()
    assert_matches_sql(read_clean_boardings(spark, table), ingest.BOARDINGS_INGEST_SQL, tables)


def test_tap_fourteen_days_late_counts(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("late")
    inbox, out, ckpt = str(base / "inbox"), str(base / "out"), str(base / "ckpt")
    for tap, day in ((1, "2025-03-15"), (2, "2025-03-16"), (3, "2025-03-02"), (4, "2025-02-20")):
        spark.sql(f"select {tap}L tap_id, date'{day}' service_date, '08:00:00' tap_time, 5 route, 'b' bus, 44.5D latitude, "
                  "-76.5D longitude, timestamp_ntz'2025-03-16 09:00:00' received_at").write.mode("append").parquet(inbox)
        jobs.start_route_hours(spark, inbox, out, ckpt).awaitTermination()
    days = {str(r.service_date) for r in jobs.route_hour_table(spark, out).collect()}
    assert days == {"2025-03-15", "2025-03-16", "2025-03-02"}


def test_long_word_lists_on_a_stream(spark, tables, monkeypatch):
    monkeypatch.setattr(text, "INLINE_LEXICON_LIMIT", 5)
    assert_matches_sql(jobs.product_sentiment_stream(spark, tables), reviews.PRODUCT_SENTIMENT_SQL, tables)


def test_ingest_query_matches_sql(spark, tables):
    assert_matches_sql(ingest.boardings_ingest(spark, tables), ingest.BOARDINGS_INGEST_SQL, tables)


def test_geojson_export(spark, tables, tmp_path_factory):
    got = {r["tap_id"]: json.loads(r["feature"]) for r in transit.boardings_geojson_export(spark, tables).collect()}
    _, expected = duckdb_rows(transit.BOARDINGS_GEOJSON_EXPORT_SQL, tables)
    assert {k: json.loads(v) for k, v in expected} == got
    out = str(tmp_path_factory.mktemp("geojson"))
    transit.write_tap_geojson(spark, tables, out)
    total = 0
    for path in glob.glob(os.path.join(out, "by_route", "route=*", "part-*")):
        with open(path) as fh:
            text = fh.read()
        if text:
            doc = json.loads(text)
            assert doc["type"] == "FeatureCollection"
            total += len(doc["features"])
    assert total == len(got)


def test_game_extracts(spark, tables, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("extracts"))
    first = hockey.extract_games(spark, tables, out)
    again = hockey.extract_games(spark, tables, out)
    _, expected = duckdb_rows(hockey.GAME_EXTRACTS_SQL, tables)
    assert_rows_match([tuple(r) for r in first.collect()], expected)
    assert_rows_match([tuple(r) for r in again.collect()], expected)
