"""Single-field jobs: one fixed character range of every line or document,
sliced, trimmed, or converted by a type rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from ..functions import fields as rules
from ..operators.tables import read_current, replace_keys, snapshot_path, write_snapshot
from ..sources.feeds import FeedTables, distinct_lines
from ..sources.io import load_table, scratch_dir
from . import layout as layouts


def slice_lines(lines: DataFrame, begin: int, end: int) -> DataFrame:
    """file_id, line_no and the untrimmed characters ``[begin, end)``."""
    return lines.select("file_id", "line_no", rules.slice_field("data", begin, end).alias("slice"))


def string_lines(lines: DataFrame, begin: int, end: int) -> DataFrame:
    """file_id, line_no and the trimmed text of ``[begin, end)``."""
    return lines.select("file_id", "line_no", rules.string_field("data", begin, end).value.alias("value"))


def numeric_lines(lines: DataFrame, begin: int, end: int, name: str) -> DataFrame:
    """file_id, line_no, text, the double value and the field error."""
    r = rules.numeric_field("data", begin, end, name)
    return lines.select("file_id", "line_no", r.text.alias("text"), r.value.alias("value"), r.error.alias("error"))


def date_lines(lines: DataFrame, begin: int, end: int, name: str) -> DataFrame:
    """file_id, line_no, text, the ``dd/MM/yyyy`` value and the field error."""
    r = rules.date_field("data", begin, end, name)
    return lines.select("file_id", "line_no", r.text.alias("text"), r.value.alias("value"), r.error.alias("error"))


# The ranges the single-field reports read: the card_txn version 1 date
# (16 to 26), merchant (26 to 50) and amount (54 to 66) positions.
DATE_RANGE = (16, 26)
TEXT_RANGE = (26, 50)
AMOUNT_RANGE = (54, 66)
PREFIX_CHARS = 40


def slice_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters 16 to 26 of every feed line, clamped, untrimmed."""
    return slice_lines(FeedTables(spark, tables_dir).lines, *DATE_RANGE)


def string_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed text of characters 26 to 50 of every feed line."""
    return string_lines(FeedTables(spark, tables_dir).lines, *TEXT_RANGE)


def numeric_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters 54 to 66 of every feed line read as the amount."""
    return numeric_lines(FeedTables(spark, tables_dir).lines, *AMOUNT_RANGE, "amount")


def date_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters 16 to 26 of every feed line read as the transaction date."""
    return date_lines(FeedTables(spark, tables_dir).lines, *DATE_RANGE, "txn_date")


def document_prefix_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 40 characters of every document, trimmed like a string field."""
    docs = load_table(spark, tables_dir, "documents")
    return docs.select("doc_id", rules.string_field("text", 0, PREFIX_CHARS).value.alias("prefix"))


def read_layout_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every layout body parsed into rows, cells as written."""
    return layouts.read_layout(FeedTables(spark, tables_dir).layout_files)


def validate_layout_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each layout can drive a conversion, and its first problem."""
    return layouts.validate_layouts(FeedTables(spark, tables_dir).layout_files)


def layout_offsets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character ranges of every field of every valid layout."""
    return layouts.layout_offsets(FeedTables(spark, tables_dir).layout_files)


def dedupe_lines_into(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Write each (file_id, line_no) once into the table at ``table_path``,
    replacing earlier rows of the same files; return the new snapshot."""
    schema = "file_id bigint, line_no bigint, data string"
    merged = replace_keys(read_current(spark, table_path, schema), distinct_lines(lines), ["file_id"])
    version = write_snapshot(merged, table_path)
    return spark.read.schema(schema).parquet(snapshot_path(table_path, version))


def dedupe_reingested_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file exactly once, written as a table."""
    return dedupe_lines_into(spark, FeedTables(spark, tables_dir).lines, scratch_dir(spark, "deduped-lines"))




# Plain SQL (DuckDB dialect) statements of the slicing reports, for tests.
SLICE_FIELD_SQL = "SELECT file_id, line_no, substring(data, 17, 10) AS slice FROM feed_lines"
DEDUPE_REINGESTED_LINES_SQL = "SELECT DISTINCT file_id, line_no, data FROM feed_lines"
STRING_FIELD_SQL = r"""
SELECT file_id, line_no,
       nullif(regexp_replace(substring(data, 27, 24), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS value
FROM feed_lines
"""
DATE_FIELD_SQL = r"""
WITH sliced AS (
  SELECT file_id, line_no,
         nullif(regexp_replace(substring(data, 17, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS text
  FROM feed_lines),
parts AS (
  SELECT *, regexp_full_match(coalesce(text, ''), '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}') AS shaped,
         try_cast(split_part(text, '-', 1) AS INTEGER) AS y,
         try_cast(split_part(text, '-', 2) AS INTEGER) AS m,
         try_cast(split_part(text, '-', 3) AS INTEGER) AS d
  FROM sliced),
checked AS (
  SELECT *, shaped AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND
         CASE WHEN m = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END
              WHEN m IN (4, 6, 9, 11) THEN 30 ELSE 31 END AS real_day
  FROM parts)
SELECT file_id, line_no, text,
       CASE WHEN real_day THEN lpad(CAST(d AS VARCHAR), 2, '0') || '/' || lpad(CAST(m AS VARCHAR), 2, '0') || '/'
                               || lpad(CAST(y AS VARCHAR), 4, '0') END AS value,
       CASE WHEN text IS NOT NULL AND NOT real_day
            THEN 'txn_date ' || text || ' not an String Date with pattern: yyyy-MM-dd' END AS error
FROM checked
"""
DOCUMENT_PREFIX_SLICE_SQL = r"""
SELECT doc_id,
       nullif(regexp_replace(substring(text, 1, 40), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS prefix
FROM documents
"""
