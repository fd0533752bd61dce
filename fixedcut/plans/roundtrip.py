"""Delimited write-and-read-back jobs: the CSV format the conversion job
writes, and pipe-delimited text whose values span lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.io import load_table, read_delimited, scratch_dir, write_csv


def csv_roundtrip(df: DataFrame, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` with the job's CSV settings and read it back with the
    same schema. The writer trims leading and trailing spaces of text, and
    an empty text comes back null."""
    write_csv(df, folder, mode)
    return read_delimited(df.sparkSession, folder, multi_line=True, delimiter=",", schema=df.schema, line_end="\n")


def csv_roundtrip_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders written as the conversion job writes CSV, then read back."""
    orders = load_table(spark, tables_dir, "orders")
    return csv_roundtrip(orders, scratch_dir(spark, "orders-csv") + "/orders")


# Settings for text whose values must survive unchanged: quotes are doubled
# rather than escaped, so backslashes are plain characters, and no value is
# trimmed.
EXACT_PIPE = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def pipe_roundtrip(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` pipe-delimited with a header and read it back with the
    multi-line reader; line ends, quotes, pipes and backslashes inside values
    come back as they were."""
    write_csv(df, folder, "overwrite", **EXACT_PIPE)
    return read_delimited(
        df.sparkSession, folder, multi_line=True, delimiter="|", schema=df.schema, escape='"', line_end="\n"
    )


def documents_delimited_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written as pipe-delimited text and read back intact."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    return pipe_roundtrip(docs, scratch_dir(spark, "documents-pipe") + "/documents")


# What each round trip returns, in plain SQL (DuckDB dialect) over the source
# tables registered under their names; the tests compare the jobs with them.
CSV_ROUNDTRIP_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, nullif(trim(o_orderstatus), '') AS o_orderstatus, o_totalprice, o_orderdate,
       nullif(trim(o_orderpriority), '') AS o_orderpriority
FROM orders
"""

DOCUMENTS_DELIMITED_ROUNDTRIP_SQL = """
SELECT doc_id, nullif(text, '') AS text, nullif(lang, '') AS lang, nullif(source, '') AS source, n_chars
FROM documents
"""
