"""Checks on received files before conversion: counts, copies, trailers.

Every job here aggregates per file or per line. All aggregations are
partial (map-side) first, so a file holding a large share of all lines costs
no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import PAD
from ..sources.feeds import FeedTables, distinct_lines


def is_blank(data) -> F.Column:
    """Empty or only characters U+0000..U+0020."""
    return F.btrim(data, F.lit(PAD)) == F.lit("")


def line_inventory_of(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, widest line, BOM and CR lines, copies.

    Line features are computed before the first aggregation so only small
    integers are shuffled, never the text.
    """
    per_line = lines.select(
        "file_id",
        "line_no",
        is_blank(F.col("data")).cast("int").alias("blank"),
        F.length("data").alias("chars"),
        F.startswith(F.col("data"), F.lit("\ufeff")).cast("int").alias("bom"),
        F.endswith(F.col("data"), F.lit("\r")).cast("int").alias("cr"),
    )
    once = per_line.groupBy("file_id", "line_no").agg(
        F.max("blank").alias("blank"),
        F.max("chars").alias("chars"),
        F.max("bom").alias("bom"),
        F.max("cr").alias("cr"),
        F.count(F.lit(1)).alias("rows"),
    )
    return once.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("blank").cast("bigint").alias("blank_lines"),
        F.max("chars").cast("int").alias("max_chars"),
        F.sum("bom").cast("bigint").alias("bom_lines"),
        F.sum("cr").cast("bigint").alias("cr_lines"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("copies"),
    )


def line_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received file, its lines and the features that upset slicing."""
    return line_inventory_of(FeedTables(spark, tables_dir).lines)


def manifest_reconciliation_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each file's manifest line count against the distinct lines received."""
    actual = lines.groupBy("file_id").agg(F.count_distinct("line_no").alias("actual_lines"))
    joined = files.select("file_id", "declared_lines").join(actual, "file_id", "left")
    actual_c = F.coalesce(F.col("actual_lines"), F.lit(0)).cast("bigint")
    status = manifest_status(F.col("declared_lines"), actual_c)
    return joined.select("file_id", "declared_lines", actual_c.alias("actual_lines"), status.alias("status"))


def manifest_status(declared: Column, actual: Column) -> Column:
    """What a manifest's line count says about the lines received."""
    return (
        F.when(declared.isNull(), F.lit("missing_manifest"))
        .when(actual == declared, F.lit("match"))
        .when(actual < declared, F.lit("short"))
        .otherwise(F.lit("excess"))
    )


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each file's manifest line count with the lines received."""
    t = FeedTables(spark, tables_dir)
    return manifest_reconciliation_of(t.files, t.lines)


def file_ends(lines: DataFrame) -> DataFrame:
    """Per file, its lines without copies (n_lines), the greatest line number
    (last_no) and how line 1 and the last line start."""
    # Headers and trailers show in the first 13 characters, behind one mark.
    starts = lines.withColumn("data", F.substring("data", 1, 14))
    return distinct_lines(starts).groupBy("file_id").agg(
        F.max("line_no").alias("last_no"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("data"))).alias("first"),
        F.max_by("data", "line_no").alias("last"),
    )


def trailer_count_check_of(lines: DataFrame) -> DataFrame:
    """Trailer record counts against the records between header and trailer.

    A header is line 1 starting with ``HDR`` (after one leading U+FEFF); a
    trailer is the last line starting with ``TRL``, followed by a nine-digit
    count. Only files with both give a row.
    """
    return trailer_counts(file_ends(lines))


def trailer_counts(per_file: DataFrame) -> DataFrame:
    """:func:`trailer_count_check_of` from the :func:`file_ends`."""
    first = F.regexp_replace(F.col("first"), "\\A\ufeff", "")
    digits = F.substring(F.col("last"), 4, 9)
    count = F.when(digits.rlike(r"\A[0-9]{9}\z"), digits.cast("bigint"))
    has_both = F.startswith(first, F.lit("HDR")) & F.startswith(F.col("last"), F.lit("TRL"))
    # Lines strictly between header (line 1) and trailer (the last line).
    between = F.greatest(F.col("n_lines") - 2, F.lit(0)).cast("bigint")
    return per_file.where(has_both & (F.col("last_no") > 1)).select(
        "file_id",
        count.alias("trailer_count"),
        between.alias("actual_count"),
        F.coalesce(count == between, F.lit(False)).alias("ok"),
    )


def trailer_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each file's trailer count against its records."""
    return trailer_count_check_of(FeedTables(spark, tables_dir).lines)


def duplicate_line_report_of(lines: DataFrame) -> DataFrame:
    """Identical non-blank text on two or more line numbers of one file.

    Copies of one (file_id, line_no) carry the same text, so counting
    distinct line numbers per (file_id, data) never counts a copy twice.
    """
    kept = lines.where(~is_blank(F.col("data")))
    return (
        kept.groupBy("file_id", "data")
        .agg(
            F.count_distinct("line_no").alias("occurrences"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("occurrences") >= 2)
    )


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records posted twice: the same text on different lines of one file."""
    return duplicate_line_report_of(FeedTables(spark, tables_dir).lines)


def latest_delivery_of(files: DataFrame) -> DataFrame:
    """Per file name, the delivery standing after resends.

    The latest ``received_at`` wins, then the greater ``file_id``.
    """
    return files.groupBy("file_name").agg(
        F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id"),
        (F.count(F.lit(1)) - 1).alias("superseded"),
    )


def latest_delivery_per_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each delivered file name, the delivery that stands."""
    return latest_delivery_of(FeedTables(spark, tables_dir).files)


# The same reports in plain SQL (DuckDB dialect) over tables registered under
# their names; the tests compare the Spark jobs with them.
LINE_INVENTORY_SQL = r"""
WITH per_line AS (
  SELECT file_id, line_no, count(*) AS n_rows, any_value(data) AS data
  FROM feed_lines GROUP BY file_id, line_no)
SELECT file_id,
       count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(data, '[\x00-\x20]*')) AS blank_lines,
       CAST(max(length(data)) AS INTEGER) AS max_chars,
       count(*) FILTER (WHERE starts_with(data, chr(65279))) AS bom_lines,
       count(*) FILTER (WHERE ends_with(data, chr(13))) AS cr_lines,
       CAST(sum(n_rows - 1) AS BIGINT) AS copies
FROM per_line GROUP BY file_id
"""

MANIFEST_RECONCILIATION_SQL = """
SELECT f.file_id, f.declared_lines, coalesce(a.n, 0) AS actual_lines,
       CASE WHEN f.declared_lines IS NULL THEN 'missing_manifest'
            WHEN coalesce(a.n, 0) = f.declared_lines THEN 'match'
            WHEN coalesce(a.n, 0) < f.declared_lines THEN 'short'
            ELSE 'excess' END AS status
FROM feed_files f
LEFT JOIN (SELECT file_id, count(DISTINCT line_no) AS n FROM feed_lines GROUP BY file_id) a
  ON f.file_id = a.file_id
"""

TRAILER_COUNT_CHECK_SQL = """
WITH d AS (SELECT DISTINCT file_id, line_no, data FROM feed_lines),
f AS (SELECT file_id, max(line_no) AS last_no, count(*) AS n,
             max(CASE WHEN line_no = 1 THEN data END) AS first_data,
             arg_max(data, line_no) AS last_data
      FROM d GROUP BY file_id),
c AS (SELECT *, CASE WHEN regexp_full_match(substring(last_data, 4, 9), '[0-9]{9}')
                     THEN CAST(substring(last_data, 4, 9) AS BIGINT) END AS trailer_count
      FROM f)
SELECT file_id, trailer_count, CAST(n - 2 AS BIGINT) AS actual_count,
       coalesce(trailer_count = n - 2, false) AS ok
FROM c
WHERE starts_with(CASE WHEN starts_with(first_data, chr(65279)) THEN substring(first_data, 2)
                       ELSE first_data END, 'HDR')
  AND starts_with(last_data, 'TRL') AND last_no > 1
"""

DUPLICATE_LINE_REPORT_SQL = r"""
SELECT file_id, data, count(DISTINCT line_no) AS occurrences,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM feed_lines
WHERE NOT regexp_full_match(data, '[\x00-\x20]*')
GROUP BY file_id, data
HAVING count(DISTINCT line_no) >= 2
"""

LATEST_DELIVERY_SQL = """
SELECT file_name, file_id, superseded FROM (
  SELECT file_name, file_id, count(*) OVER (PARTITION BY file_name) - 1 AS superseded,
         row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) AS rn
  FROM feed_files) WHERE rn = 1
"""


def resend_line_diff_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per resend, how its lines differ from the delivery it replaces.

    Lines of both deliveries are matched by line number (copies count once):
    unchanged and changed lines exist in both, added lines only in the
    resend, removed lines only in the replaced delivery. Only the lines of
    files taking part in a resend are read into the join, and the join is
    keyed on (file, line number), so no single file's lines meet in one task.
    """
    pairs = files.where(F.col("resend_of").isNotNull()).select(
        F.col("file_id").alias("resend_id"), F.col("resend_of").alias("original_id")
    )
    once = distinct_lines(lines)
    new = once.join(pairs, once["file_id"] == pairs["resend_id"]).select(
        "resend_id", "original_id", "line_no", F.col("data").alias("new_data")
    )
    old = once.join(pairs, once["file_id"] == pairs["original_id"]).select(
        "resend_id", "original_id", "line_no", F.col("data").alias("old_data")
    )
    both = new.join(old, ["resend_id", "original_id", "line_no"], "full_outer")
    per_pair = both.groupBy("resend_id", "original_id").agg(
        F.count_if(F.col("new_data") == F.col("old_data")).alias("unchanged_lines"),
        F.count_if(F.col("new_data") != F.col("old_data")).alias("changed_lines"),
        F.count_if(F.col("old_data").isNull()).alias("added_lines"),
        F.count_if(F.col("new_data").isNull()).alias("removed_lines"),
    )
    return pairs.join(per_pair, ["resend_id", "original_id"], "left").select(
        F.col("resend_id").alias("file_id"),
        F.col("original_id").alias("resend_of"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("unchanged_lines", "changed_lines", "added_lines", "removed_lines")],
    )


def resend_line_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines unchanged, changed, added and removed by each resend."""
    t = FeedTables(spark, tables_dir)
    return resend_line_diff_of(t.files, t.lines)


RESEND_LINE_DIFF_SQL = """
WITH once AS (SELECT DISTINCT file_id, line_no, data FROM feed_lines),
pairs AS (SELECT file_id AS resend_id, resend_of AS original_id FROM feed_files WHERE resend_of IS NOT NULL),
n AS (SELECT p.resend_id, p.original_id, o.line_no, o.data FROM pairs p JOIN once o ON o.file_id = p.resend_id),
d AS (SELECT p.resend_id, p.original_id, o.line_no, o.data FROM pairs p JOIN once o ON o.file_id = p.original_id),
b AS (SELECT coalesce(n.resend_id, d.resend_id) AS resend_id, coalesce(n.original_id, d.original_id) AS original_id,
             n.data AS new_data, d.data AS old_data
      FROM n FULL OUTER JOIN d ON n.resend_id = d.resend_id AND n.original_id = d.original_id AND n.line_no = d.line_no)
SELECT p.resend_id AS file_id, p.original_id AS resend_of,
       CAST(count(*) FILTER (WHERE new_data = old_data) AS BIGINT) AS unchanged_lines,
       CAST(count(*) FILTER (WHERE new_data <> old_data) AS BIGINT) AS changed_lines,
       CAST(count(*) FILTER (WHERE b.resend_id IS NOT NULL AND old_data IS NULL) AS BIGINT) AS added_lines,
       CAST(count(*) FILTER (WHERE b.resend_id IS NOT NULL AND new_data IS NULL) AS BIGINT) AS removed_lines
FROM pairs p LEFT JOIN b ON p.resend_id = b.resend_id AND p.original_id = b.original_id
GROUP BY p.resend_id, p.original_id
"""
