"""Tables replaced as a whole, and the review ingest and game extracts that use them."""

import os

import pytest
from helpers import assert_matches_sql

from kestrel.plans import geography, hockey, reviews
from kestrel.sources.snapshots import read_snapshot, snapshot_path, write_snapshot

DELIVERED = ("review_id long, member_id string, product_id string, review_date string, num_helpful_feedback string, "
             "num_feedback string, rating string, title string, body string")


def test_readers_see_whole_tables(spark, tmp_path):
    path = str(tmp_path / "table")
    assert snapshot_path(spark, path) is None and read_snapshot(spark, path, "id long").count() == 0
    write_snapshot(spark.range(5), path)
    before = read_snapshot(spark, path, "id long")
    write_snapshot(before.unionAll(spark.range(5, 8)), path)  # reads the table that it replaces
    assert before.count() == 5
    assert sorted(r.id for r in read_snapshot(spark, path, "id long").collect()) == list(range(8))

    def fails(batches):
        raise ValueError("a task that fails on purpose")

    with pytest.raises(Exception):
        write_snapshot(spark.range(3).mapInArrow(fails, "id long"), path)
    assert read_snapshot(spark, path, "id long").count() == 8


def test_second_extract_replaces_the_first(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    sizes = [{r.table_name: r.rows for r in hockey.extract_games(spark, tables, str(tmp_path)).collect()} for _ in range(2)]
    assert sizes[0] == sizes[1]
    assert spark.read.parquet(snapshot_path(spark, str(tmp_path / "plays_after_2016999999"))).count() == sizes[0]["plays"]


def test_loading_reviews_again_changes_nothing(spark, tmp_path):
    rows = [(5, "m", "p", "2024-02-30", "12", "x", "4.0", "t", "same"), (3, "m", "p", "02/28/2024", "9" * 30, "7", "4.", "t", "same"),
            (4, "m", "p", None, None, None, None, "t", "Same"), (6, "m", None, None, None, None, None, "t", "b"),
            (7, "m", "p", None, None, None, None, "t", None), (8, "m", "p", "2024-2-1", "", "١", "-1", "t", "")]
    paths = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    first = reviews.merge_reviews(spark, spark.createDataFrame(rows[:1], DELIVERED), *paths)
    assert [(r.review_id, r.review_date, r.num_helpful_feedback, r.num_feedback, r.rating) for r in first.collect()] == [(5, None, 12, None, 4.0)]
    for _ in range(2):
        table = sorted(reviews.merge_reviews(spark, spark.createDataFrame(rows, DELIVERED), *paths).collect())
        assert [r.review_id for r in table] == [3, 4, 8]
        assert (str(table[0].review_date), table[0].num_helpful_feedback, table[0].num_feedback, table[0].rating) == ("2024-02-28", None, 7, None)
        bad = read_snapshot(spark, paths[1], f"{reviews.REVIEW_DDL}, rule STRING").collect()
        assert sorted((r.review_id, r.rule) for r in bad) == [(6, "missing_product"), (7, "missing_body")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(reviews.reviews_ingest, reviews.REVIEWS_INGEST_SQL), (reviews.sentiment_by_rating, reviews.SENTIMENT_BY_RATING_SQL),
                                        (geography.zone_ridership, geography.ZONE_RIDERSHIP_SQL)])
def test_against_sql(spark, data_root, scale, query, sql):
    tables = os.path.join(data_root, scale)
    assert_matches_sql(query(spark, tables), sql, tables)
