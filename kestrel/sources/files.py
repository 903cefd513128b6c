"""Delimited-text, plain-text and GeoJSON sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.text import lexicon_from_lines

# Tab-separated review files carry these fields, all delivered as text.
REVIEW_TSV_DDL = ("review_id STRING, member_id STRING, product_id STRING, review_date STRING, "
                  "num_helpful_feedback STRING, num_feedback STRING, rating STRING, title STRING, body STRING")


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True,
                   multi_line: bool = False, null_value: str = "") -> DataFrame:
    """Delimited text with a declared schema; double quotes may wrap fields holding the separator.

    ``null_value`` is the text that stands for null; with a marker other than the empty string, a
    quoted empty field reads back as an empty string.
    """
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", multi_line).option("mode", "PERMISSIVE")
            .option("nullValue", null_value).option("emptyValue", "")
            .csv(path))


def write_delimited(df: DataFrame, path: str, header: bool = False, sep: str = ",",
                    single_file: bool = False, null_value: str = "") -> None:
    """Write delimited text, overwriting ``path``; one part file only when asked for."""
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite").option("header", header).option("sep", sep)
     .option("quote", '"').option("escape", '"').option("nullValue", null_value).csv(path))


def read_review_tsv(spark: SparkSession, path: str, multi_line: bool = False, null_value: str = "") -> DataFrame:
    """Headerless tab-separated reviews with the declared all-string schema."""
    return read_delimited(spark, path, REVIEW_TSV_DDL, sep="\t", header=False, multi_line=multi_line,
                          null_value=null_value)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in column ``value``."""
    return spark.read.option("lineSep", "\n").text(path)


def read_lexicon_file(spark: SparkSession, path: str, polarity: str) -> DataFrame:
    """A word-list file to distinct (polarity, word) rows, comments and blank lines skipped."""
    lines = read_lines(spark, path).select(F.lit(polarity).alias("polarity"), F.col("value").alias("line"))
    return lexicon_from_lines(lines)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from a string column, overwriting ``path``."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
