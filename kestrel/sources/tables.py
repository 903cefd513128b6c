"""Read the raw tables of a data folder as Parquet with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.schemas import TABLE_DDL


def table_path(tables_dir: str, table: str) -> str:
    """Location of ``table`` inside a folder of ``<table>.parquet`` datasets."""
    return os.path.join(tables_dir, f"{table}.parquet")


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema; column pruning and filters push into the scan."""
    return spark.read.schema(TABLE_DDL[table]).parquet(table_path(tables_dir, table))


def read_parquet(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Scan any Parquet dataset, with a declared schema when one is given."""
    reader = spark.read
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(path)
