"""Text operators: word lists, tokenising, word counts and lexicon sentiment.

Two tokenisers exist because the jobs differ: sentiment splits at every single space (so empty tokens
can occur and count for nothing), while word counts split at runs of white space with no empty words.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space for word splitting: space, tab, CR, LF, form feed, vertical tab.
WHITESPACE_RUN = "[ \\t\\r\\n\\f\\u000B]+"
# White space stripped from word-list lines: space, tab, CR, LF.
LINE_EDGES = "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$"

# Largest word list matched inside the projection; larger lists are matched by a join.
INLINE_LEXICON_LIMIT = 50_000


def lexicon_from_lines(lines: DataFrame, line_col: str = "line", polarity_col: str = "polarity") -> DataFrame:
    """Distinct (polarity, word) from word-list text lines.

    Lines whose first character is ';' are comments; a line that is empty once its edges are stripped
    is skipped; the word is the stripped line with its case kept.
    """
    word = F.regexp_replace(F.col(line_col), LINE_EDGES, "")
    return (lines.where(~F.col(line_col).startswith(";"))
            .select(F.col(polarity_col).alias("polarity"), word.alias("word"))
            .where(F.col("word") != "")
            .distinct())


def space_tokens(text: Column) -> Column:
    """Split at every single space after stripping leading and trailing spaces (U+0020 only)."""
    return F.split(F.trim(text), " ", -1)


def whitespace_words(text: Column) -> Column:
    """Words separated by runs of white space; no empty words."""
    return F.filter(F.split(text, WHITESPACE_RUN, -1), lambda w: w != "")


def _word_set(lexicon: DataFrame, polarity: str, limit: int) -> list[str] | None:
    words = [r["word"] for r in lexicon.where(F.col("polarity") == polarity).select("word").limit(limit + 1).collect()]
    return words if len(words) <= limit else None


def _hits(tokens: Column, words: list[str]) -> Column:
    return F.size(F.filter(tokens, lambda t: t.isin(words))).cast("int") if words else F.lit(0)


def _hits_of_many(lexicon: DataFrame, polarity: str):
    """Function counting tokens found in a word list too long for a literal."""
    words = frozenset(r["word"] for r in lexicon.where(F.col("polarity") == polarity).select("word").collect())
    shared = lexicon.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("int")
    def count(tokens: pd.Series) -> pd.Series:
        known = shared.value
        return tokens.map(lambda row: 0 if row is None else sum(t in known for t in row)).astype("int32")

    return count


def score_reviews(reviews: DataFrame, lexicon: DataFrame, text_col: str = "body",
                  id_col: str = "review_id", keep: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Positive and negative hits per review and class 1 when positive hits outnumber negative ones.

    Repeated tokens count each time and a word on both lists counts for both. Lists are looked up row by row,
    without a shuffle or an aggregation, so this also works on a stream: ordinary ones as a literal set, very
    long ones as a set that is sent to each executor once.
    """
    positive = _word_set(lexicon, "positive", INLINE_LEXICON_LIMIT)
    negative = _word_set(lexicon, "negative", INLINE_LEXICON_LIMIT)
    tokens = space_tokens(F.col(text_col))
    hits = [_hits(tokens, words) if words is not None else _hits_of_many(lexicon, polarity)(tokens)
            for polarity, words in (("positive", positive), ("negative", negative))]
    scored = reviews.select(id_col, *keep, hits[0].alias("positive_hits"), hits[1].alias("negative_hits"))
    return scored.withColumn(
        "classification", F.when(F.col("positive_hits") > F.col("negative_hits"), 1).otherwise(0))


def product_verdicts(scored: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Per product: reviews, positive reviews, percent positive and a strict-majority verdict."""
    totals = scored.groupBy(product_col).agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.sum("classification").cast("bigint").alias("review_score"))
    return totals.select(
        product_col, "num_reviews", "review_score",
        (F.col("review_score") * F.lit(100.0) / F.col("num_reviews")).alias("percentage_positive"),
        F.when(F.col("review_score") > F.col("num_reviews") / 2, "positive").otherwise("negative")
        .alias("sentiment"))


def word_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """Case-sensitive occurrences of each white-space-separated word (map-side partial counts)."""
    return (texts.where(F.col(text_col).isNotNull())
            .select(F.explode(whitespace_words(F.col(text_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def lexicon_word_counts(texts: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Corpus occurrences of every lexicon word, zero for words that never occur.

    Words are filtered to the lexicon before the shuffle, so only lexicon hits are counted remotely.
    """
    vocabulary = lexicon.select("word").distinct()
    words = (texts.where(F.col(text_col).isNotNull())
             .select(F.explode(whitespace_words(F.col(text_col))).alias("word")))
    if vocabulary.limit(INLINE_LEXICON_LIMIT + 1).count() <= INLINE_LEXICON_LIMIT:
        vocabulary = F.broadcast(vocabulary)
    counts = words.join(vocabulary, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return (lexicon.select("polarity", "word").join(counts, "word", "left")
            .select("polarity", "word", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def merge_counts(records: DataFrame, record_col: str = "value") -> DataFrame:
    """Sum ``key<TAB>count`` records by key; records whose count is not a 64-bit integer are dropped.

    The count must be an optional sign and ASCII digits with nothing else around them.
    """
    key = F.substring_index(F.col(record_col), "\t", 1)
    rest = F.expr(f"substring({record_col}, instr({record_col}, '\t') + 1)")
    parsed = records.select(
        key.alias("key"),
        F.when(F.col(record_col).contains("\t") & rest.rlike(r"^[+-]?[0-9]+\z"),
               F.expr(f"try_cast(substring({record_col}, instr({record_col}, '\t') + 1) AS BIGINT)"))
        .alias("count"))
    return (parsed.where(F.col("count").isNotNull())
            .groupBy("key").agg(F.sum("count").cast("bigint").alias("total")))
