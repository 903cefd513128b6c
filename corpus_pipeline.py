"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes the session, the documents that the stage before it kept, and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import decontaminate
from kestrel.llm.encoding import tokenizer_path
from kestrel.llm.line_dedup import drop_repeated_lines
from kestrel.llm.ngram_join import link_documents
from kestrel.llm.packing import pack_documents
from kestrel.llm.quality import THRESHOLD, quality_model, score_quality
from kestrel.llm.tables import read_table, staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return score_quality(docs, quality_model(spark, tables_dir)).where(F.col("score") >= THRESHOLD).select(*COLUMNS)


def documents_of_new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines much like an earlier one; those of which nothing is left go."""
    left = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def one_document_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group that five-word sequences link with a similarity of 0.8 or more."""
    groups = link_documents(docs, size=5, percent=80)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    items = read_table(spark, tables_dir, "benchmark", "item_id", "text")
    return decontaminate(docs, items).where(~F.col("contaminated")).select(*COLUMNS)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1,024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2)


STAGES = [("quality", good_documents), ("lines", documents_of_new_lines), ("near duplicates", one_document_per_group),
          ("decontamination", uncontaminated_documents), ("packing", training_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents", *COLUMNS)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
