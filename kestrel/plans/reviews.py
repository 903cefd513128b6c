"""Product reviews: lexicon sentiment per review and per product, word counts and word-list checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import text
from kestrel.session import materialize, work_dir
from kestrel.sources.files import read_lexicon_file, read_review_tsv, write_delimited
from kestrel.sources.snapshots import read_snapshot, write_snapshot
from kestrel.sources.tables import read_table


def lexicon_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (polarity, word) of the positive and negative word lists."""
    return text.lexicon_from_lines(read_table(spark, tables_dir, "lexicon_lines"))


def lexicon_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words present in both lists, compared case-sensitively."""
    words = lexicon_words(spark, tables_dir)
    positive = words.where(F.col("polarity") == "positive").select("word")
    negative = words.where(F.col("polarity") == "negative").select("word")
    return positive.intersect(negative)


def _scorable_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, "reviews").select("review_id", "product_id", "body")
            .where(F.col("product_id").isNotNull() & F.col("body").isNotNull()))


def review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review: positive hits, negative hits and the 0/1 class."""
    return text.score_reviews(_scorable_reviews(spark, tables_dir), lexicon_words(spark, tables_dir))


def product_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: review count, positive reviews, percent positive and the majority verdict."""
    return text.product_verdicts(review_sentiment(spark, tables_dir))


def sentiment_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating as delivered: reviews, those the word lists class positive, and their percentage."""
    reviews = (read_table(spark, tables_dir, "reviews").select("review_id", "product_id", "rating", "body")
               .where(F.col("product_id").isNotNull() & F.col("body").isNotNull()))
    scored = text.score_reviews(reviews, lexicon_words(spark, tables_dir), keep=("rating",))
    positive = F.sum(F.col("classification").cast("long"))
    return scored.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"), positive.alias("positive_reviews"),
                                        (F.lit(100.0) * positive / F.count(F.lit(1))).alias("percentage_positive"))


REVIEW_DDL = ("review_id BIGINT, member_id STRING, product_id STRING, review_date DATE, num_helpful_feedback BIGINT, "
              "num_feedback BIGINT, rating DOUBLE, title STRING, body STRING")


def typed_reviews(delivered: DataFrame) -> DataFrame:
    """Reviews with dates and numbers read from their text, and ``rule``: why a review is unusable, or null.

    A field that cannot be read is null and does not make its review unusable.
    """
    date = F.coalesce(*[F.when(F.col("review_date").rlike(pattern), F.try_to_timestamp("review_date", F.lit(form))).cast("date")
                        for pattern, form in ((r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"), (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"))])
    whole = {name: F.when(F.col(name).rlike(r"^[0-9]+\z"), F.col(name).try_cast("long")) for name in ("num_helpful_feedback", "num_feedback")}
    rating = F.when(F.col("rating").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("rating").try_cast("double"))
    rule = F.when(F.col("product_id").isNull(), "missing_product").when(F.col("body").isNull(), "missing_body")
    return delivered.withColumns({"review_id": F.col("review_id").cast("long"), "review_date": date, "rating": rating, **whole, "rule": rule})


def merge_reviews(spark: SparkSession, delivered: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Add delivered reviews to the clean table and return it; unusable ones go to the quarantine with the reason.

    Of reviews equal in member, product, title and body, the one with the smallest id stays, whenever they arrive. So
    loading the same reviews again changes nothing. Both tables are replaced when their new snapshot is complete.
    """
    checked = typed_reviews(delivered)
    columns = [field.split()[0] for field in REVIEW_DDL.split(", ")]
    usable = checked.where(F.col("rule").isNull()).select(*columns).unionByName(read_snapshot(spark, clean_path, REVIEW_DDL))
    same = [F.md5(F.coalesce(name, F.lit(""))) for name in ("member_id", "title", "body")]
    first = usable.groupBy("product_id", *[key.alias(f"key_{i}") for i, key in enumerate(same)]).agg(
        F.min_by(F.struct(*columns), "review_id").alias("review"))
    unusable = (checked.where(F.col("rule").isNotNull()).select(*columns, "rule")
                .unionByName(read_snapshot(spark, quarantine_path, f"{REVIEW_DDL}, rule STRING")).dropDuplicates(["review_id"]))
    write_snapshot(unusable, quarantine_path)
    return write_snapshot(first.select("review.*"), clean_path)


def reviews_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered reviews into a new clean table and return it."""
    base = work_dir(spark, "reviews")
    return merge_reviews(spark, read_table(spark, tables_dir, "reviews"), f"{base}/clean", f"{base}/quarantine")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word frequencies over every review body."""
    return text.word_counts(read_table(spark, tables_dir, "reviews").select("body"), "body")


def lexicon_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each lexicon word in the review corpus, zero included."""
    bodies = read_table(spark, tables_dir, "reviews").select("body")
    return text.lexicon_word_counts(bodies, "body", lexicon_words(spark, tables_dir))


def sentiment_report(spark: SparkSession, positive_path: str, negative_path: str, reviews_path: str,
                     output_dir: str, multi_line: bool = False, null_value: str = "") -> DataFrame:
    """Files in, verdicts out.

    Reads the two word-list files and the tab-separated reviews (declared all-string schema), scores
    every review, and writes ``Results`` (product_id, sentiment) and ``Bonus`` (product_id, num_reviews,
    percentage_positive) as headerless delimited files under ``output_dir``. The per-product table is
    computed once and reused by both writes; it is returned, read back from ``Bonus`` and ``Results``.
    """
    lexicon = read_lexicon_file(spark, positive_path, "positive").unionByName(
        read_lexicon_file(spark, negative_path, "negative")).distinct()
    reviews = (read_review_tsv(spark, reviews_path, multi_line=multi_line, null_value=null_value)
               .where(F.col("product_id").isNotNull() & F.col("body").isNotNull())
               .select(F.col("review_id").cast("bigint").alias("review_id"), "product_id", "body"))
    verdicts = materialize(text.product_verdicts(text.score_reviews(reviews, lexicon)))
    write_delimited(verdicts.select("product_id", "sentiment"), os.path.join(output_dir, "Results"))
    write_delimited(verdicts.select("product_id", "num_reviews", "percentage_positive"),
                    os.path.join(output_dir, "Bonus"))
    return verdicts


_LEXICON_SQL = """
lex AS (
  SELECT DISTINCT polarity, regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS word
  FROM lexicon_lines WHERE NOT starts_with(line, ';')
), words AS (SELECT * FROM lex WHERE word <> '')
"""

LEXICON_WORDS_SQL = f"WITH {_LEXICON_SQL} SELECT polarity, word FROM words"

LEXICON_OVERLAP_SQL = f"""WITH {_LEXICON_SQL}
SELECT word FROM words WHERE polarity = 'positive'
INTERSECT SELECT word FROM words WHERE polarity = 'negative'"""

REVIEW_SENTIMENT_SQL = f"""WITH {_LEXICON_SQL},
r AS (SELECT review_id, product_id, string_split(trim(body, ' '), ' ') AS tokens
      FROM reviews WHERE product_id IS NOT NULL AND body IS NOT NULL),
t AS (SELECT review_id, unnest(tokens) AS tok FROM r),
h AS (SELECT t.review_id, count(*) FILTER (WHERE w.polarity = 'positive') AS p,
             count(*) FILTER (WHERE w.polarity = 'negative') AS n
      FROM t JOIN words w ON t.tok = w.word GROUP BY t.review_id)
SELECT r.review_id, r.product_id, coalesce(h.p, 0)::INT AS positive_hits, coalesce(h.n, 0)::INT AS negative_hits,
       CASE WHEN coalesce(h.p, 0) > coalesce(h.n, 0) THEN 1 ELSE 0 END AS classification
FROM r LEFT JOIN h USING (review_id)"""

PRODUCT_SENTIMENT_SQL = f"""WITH s AS ({REVIEW_SENTIMENT_SQL})
SELECT product_id, count(*)::BIGINT AS num_reviews, sum(classification)::BIGINT AS review_score,
       100.0 * sum(classification) / count(*) AS percentage_positive,
       CASE WHEN sum(classification) > count(*) / 2 THEN 'positive' ELSE 'negative' END AS sentiment
FROM s GROUP BY product_id"""

WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(regexp_split_to_array(body, '[ \\t\\r\\n\\f\\v]+')) AS word FROM reviews WHERE body IS NOT NULL)
WHERE word <> '' GROUP BY word"""

LEXICON_WORD_COUNTS_SQL = f"""WITH {_LEXICON_SQL}, wc AS ({WORD_COUNTS_SQL})
SELECT polarity, words.word, coalesce(wc.count, 0)::BIGINT AS count FROM words LEFT JOIN wc USING (word)"""


SENTIMENT_BY_RATING_SQL = f"""WITH s AS ({REVIEW_SENTIMENT_SQL})
SELECT rating, count(*)::BIGINT AS reviews, sum(classification)::BIGINT AS positive_reviews,
       100.0 * sum(classification) / count(*) AS percentage_positive
FROM s JOIN (SELECT review_id, rating FROM reviews) USING (review_id) GROUP BY rating"""

REVIEWS_INGEST_SQL = r"""
SELECT DISTINCT ON (member_id, product_id, title, body) review_id, member_id, product_id,
  CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(review_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(review_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(review_date, '%m/%d/%Y')::DATE END AS review_date,
  CASE WHEN regexp_full_match(num_helpful_feedback, '[0-9]+') THEN TRY_CAST(num_helpful_feedback AS BIGINT) END AS num_helpful_feedback,
  CASE WHEN regexp_full_match(num_feedback, '[0-9]+') THEN TRY_CAST(num_feedback AS BIGINT) END AS num_feedback,
  CASE WHEN regexp_full_match(rating, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(rating AS DOUBLE) END AS rating, title, body
FROM reviews WHERE product_id IS NOT NULL AND body IS NOT NULL ORDER BY review_id"""
