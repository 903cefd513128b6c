"""Lexicon sentiment, word counts and the file-based sentiment report."""

from __future__ import annotations

import glob
import os

import pytest
from helpers import assert_matches_sql, assert_rows_match, duckdb_rows

from kestrel.operators import text
from kestrel.plans import reviews
from kestrel.sources.files import write_delimited


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name, sql", [
    ("lexicon_words", reviews.LEXICON_WORDS_SQL),
    ("lexicon_overlap", reviews.LEXICON_OVERLAP_SQL),
    ("review_sentiment", reviews.REVIEW_SENTIMENT_SQL),
    ("product_sentiment", reviews.PRODUCT_SENTIMENT_SQL),
    ("word_counts", reviews.WORD_COUNTS_SQL),
    ("lexicon_word_counts", reviews.LEXICON_WORD_COUNTS_SQL),
])
def test_review_queries_match_sql(spark, tables, name, sql):
    assert_matches_sql(getattr(reviews, name)(spark, tables), sql, tables)


def test_sentiment_golden_case(spark):
    lexicon = spark.createDataFrame([("positive", "good"), ("negative", "bad")], "polarity string, word string")
    rows = spark.createDataFrame([(1, "p", "good good bad"), (2, "p", "good bad"), (3, "q", "Good good,"),
                                  (4, "q", "  good  ")], "review_id long, product_id string, body string")
    scored = {r["review_id"]: r for r in text.score_reviews(rows, lexicon).collect()}
    assert [scored[i]["classification"] for i in (1, 2, 3, 4)] == [1, 0, 0, 1]
    verdict = {r["product_id"]: r for r in text.product_verdicts(text.score_reviews(rows, lexicon)).collect()}
    assert verdict["p"]["sentiment"] == "negative" and verdict["p"]["percentage_positive"] == 50.0


def test_large_lexicon_join_path_agrees(spark, tables, monkeypatch):
    inline = reviews.review_sentiment(spark, tables).collect()
    monkeypatch.setattr(text, "INLINE_LEXICON_LIMIT", 1)
    joined = reviews.review_sentiment(spark, tables).collect()
    assert_rows_match([tuple(r) for r in joined], [tuple(r) for r in inline])


def test_merge_counts_rules(spark):
    # Made-up key/count records, several deliberately malformed, to exercise the parsing rules.
    records = spark.createDataFrame(
        [("a\t3",), ("a\t-1",), ("b\t+2",), ("b\t 2",), ("c\tNA",), ("c\t1.5",), ("d\t99999999999999999999",),
         ("e",), ("f\t4\t5",), ("\t7",)], "value string")
    got = {r["key"]: r["total"] for r in text.merge_counts(records).collect()}
    assert got == {"a": 2, "b": 2, "": 7}


def test_sentiment_report_files(spark, tables, scratch, tmp_path_factory):
    base = tmp_path_factory.mktemp("report")
    _, lines = duckdb_rows("SELECT polarity, line FROM lexicon_lines ORDER BY line_no", tables)
    for polarity in ("positive", "negative"):
        with open(base / f"{polarity}.txt", "w") as fh:
            fh.write("\n".join(line for p, line in lines if p == polarity and "\n" not in line) + "\n")
    table = spark.read.parquet(os.path.join(tables, "reviews.parquet"))
    write_delimited(table.selectExpr("CAST(review_id AS STRING)", "member_id", "product_id", "review_date",
                                     "num_helpful_feedback", "num_feedback", "rating", "title", "body"),
                    str(base / "reviews"), sep="\t", null_value="\\N")
    out = str(base / "out")
    verdicts = reviews.sentiment_report(spark, str(base / "positive.txt"), str(base / "negative.txt"),
                                        str(base / "reviews"), out, multi_line=True,
                                        null_value="\\N")
    expected = reviews.product_sentiment(spark, tables).collect()
    assert_rows_match([tuple(r) for r in verdicts.collect()], [tuple(r) for r in expected])
    results = spark.read.csv(os.path.join(out, "Results"), schema="product_id string, sentiment string")
    bonus = spark.read.csv(os.path.join(out, "Bonus"),
                           schema="product_id string, num_reviews long, percentage_positive double")
    assert_rows_match([tuple(r) for r in results.collect()], [(r[0], r[4]) for r in expected])
    assert_rows_match([tuple(r) for r in bonus.collect()], [(r[0], r[1], r[3]) for r in expected])
    assert glob.glob(os.path.join(out, "Results", "part-*"))
