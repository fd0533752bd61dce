"""Branch directory extracts: pipe-delimited files with quoted multi-line values.

Each extract arrives as one text body. Bodies are cut into records and cells
by column expressions, so parsing runs where the rows are, whatever mix of line
ends a sender uses. A kept branch table takes in extracts as they arrive and
reports what each of them changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fields import PAD
from ..operators.tables import read_current, read_version, snapshot_versions, write_snapshot
from ..sources.feeds import FeedTables
from ..sources.io import read_delimited, scratch_dir, write_csv

BRANCH_COLUMNS = ("branch_code", "branch_name", "city", "opened_on", "manager_note")
BRANCH_SCHEMA = ", ".join(f"{c} string" for c in BRANCH_COLUMNS)

# A quoted value up to its closing quote (or the end of the text); a backslash
# makes the quote after it part of the value. Then what an unquoted value may
# hold: anything but a separator, a line feed and the CR of a CRLF. All repeats
# are possessive, so long values cost neither backtracking nor stack.
QUOTED = r'"((?:[^"\\]|\\"?+)*+)"?+'
PLAIN = r"(?:[^|\r\n]|\r(?!\n))*+"
CELL = rf"(?:{QUOTED})?+{PLAIN}"
RECORD = rf"({CELL}(?:\|{CELL})*+)(?:\r?\n|\z)"


def body_records(body: Column) -> Column:
    """The records of a delimited body, header first, without blank lines."""
    return F.filter(F.regexp_extract_all(body, F.lit(RECORD), F.lit(1)), lambda r: r != F.lit(""))


def record_cells(record: Column) -> Column:
    """The cells of one record, quotes removed and empty cells null."""
    raw = F.regexp_extract_all(F.concat(F.lit("|"), record), F.lit(rf"\|({CELL})"), F.lit(1))

    def value(cell: Column) -> Column:
        inner = F.replace(F.regexp_extract(cell, f"^{QUOTED}", 1), F.lit('\\"'), F.lit('"'))
        text = F.when(cell.startswith('"'), F.concat(inner, F.regexp_replace(cell, f"^{QUOTED}", ""))).otherwise(cell)
        return F.nullif(text, F.lit(""))

    return F.transform(raw, value)


def read_branch_extracts_of(spark: SparkSession, extracts: DataFrame) -> DataFrame:
    """Every extract parsed: file_id, the five columns, and ``seq``, the place
    of the record in its body."""
    records = extracts.select("file_id", F.posexplode(body_records(F.col("body"))).alias("seq", "record"))
    cells = records.where(F.col("seq") > 0).select("file_id", "seq", record_cells(F.col("record")).alias("cells"))
    return cells.select(
        "file_id", *[F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(BRANCH_COLUMNS)], "seq"
    )


def read_branch_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every branch directory extract as pipe-delimited text."""
    rows = read_branch_extracts_of(spark, FeedTables(spark, tables_dir).extracts)
    return rows.select("file_id", *BRANCH_COLUMNS)


def branch_entries(spark: SparkSession, extracts: DataFrame) -> DataFrame:
    """Extract rows that name a branch, with the stripped ``code`` and the
    extract's ``received_at``."""
    rows = read_branch_extracts_of(spark, extracts)
    stamped = rows.join(extracts.select("file_id", "received_at"), "file_id")
    code = F.btrim(F.col("branch_code"), F.lit(PAD))
    return stamped.withColumn("code", code).where(F.col("code") != F.lit(""))


def branch_directory_latest_of(spark: SparkSession, extracts: DataFrame) -> DataFrame:
    """Current entry per branch code: the latest extract wins, then the
    greater file_id, then the record later in the body."""
    latest = branch_entries(spark, extracts).groupBy("code").agg(
        F.max_by(
            F.struct("branch_name", "city", "opened_on", "manager_note", "file_id"),
            F.struct("received_at", "file_id", "seq"),
        ).alias("w")
    )
    return latest.select(
        F.col("code").alias("branch_code"),
        *[F.col(f"w.{c}").alias(c) for c in ("branch_name", "city", "opened_on", "manager_note", "file_id")],
    )


def branch_directory_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current directory entry of every branch code, from the kept branch
    table that all extracts are merged into."""
    folder = scratch_dir(spark, "branch-directory-table")
    load_extracts(spark, FeedTables(spark, tables_dir).extracts, folder)
    return read_current(spark, f"{folder}/branches", BRANCH_TABLE_SCHEMA).drop("received_at")


# Writer settings for the branch directory: values are written exactly, so
# leading and trailing spaces are kept rather than trimmed.
EXACT_VALUES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def convert_extracts_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite all branch extracts as one comma-separated folder and return
    it read back."""
    rows = read_branch_extracts(spark, tables_dir).select(*BRANCH_COLUMNS)
    folder = scratch_dir(spark, "branch-directory") + "/branch_directory"
    write_csv(rows, folder, "overwrite", **EXACT_VALUES)
    return read_delimited(
        spark, folder, multi_line=True, header=True, delimiter=",", schema=BRANCH_SCHEMA, line_end="\n"
    )


ENTRY_VALUES = ("branch_name", "city", "opened_on", "manager_note")
BRANCH_TABLE_SCHEMA = (
    "branch_code string, " + ", ".join(f"{c} string" for c in ENTRY_VALUES) + ", file_id bigint, received_at timestamp"
)
LOAD_COUNTS = ("entries", "inserted", "changed", "unchanged", "branches")
LOADS_SCHEMA = "file_id bigint, received_at timestamp, " + ", ".join(f"{c} bigint" for c in LOAD_COUNTS)


def running_total(loads: DataFrame, value: str, start: int) -> DataFrame:
    """``loads`` with ``branches``: ``start`` plus the sum of ``value`` up to each
    load. Days are totalled first, so that no task orders all loads."""
    day = F.to_date("received_at")
    days = loads.groupBy(day.alias("day")).agg(F.sum(value).alias("of_day"))
    before = F.sum("of_day").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("day", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum(value).over(
        Window.partitionBy("day").orderBy("received_at", "file_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    dated = loads.withColumn("day", day).join(days, "day")
    return dated.withColumn("branches", F.lit(start) + F.col("before") + within).drop("day", "before")


def load_extracts(spark: SparkSession, extracts: DataFrame, folder: str) -> DataFrame:
    """Take the extracts not loaded before into the branch table kept under
    ``folder``, in order of arrival, and return what every load so far changed.

    The list of loads is written after the table and names the snapshot that
    counts, so a run that stops in between can simply be repeated. An extract
    that arrives after younger ones were loaded never replaces their entries.
    """
    table_path, loads_path = f"{folder}/branches", f"{folder}/loads"
    version = max(snapshot_versions(spark, loads_path), default=0)
    table = read_version(spark, table_path, version, BRANCH_TABLE_SCHEMA)
    loads = read_version(spark, loads_path, version, LOADS_SCHEMA)
    fresh = extracts.join(loads.select("file_id"), "file_id", "left_anti")
    if fresh.isEmpty():
        return loads

    entry = F.struct(*ENTRY_VALUES)
    entries = branch_entries(spark, fresh).groupBy("code", "file_id", "received_at").agg(
        F.max_by(entry, "seq").alias("entry")
    )
    kept = table.select(F.col("branch_code").alias("code"), "file_id", "received_at", entry.alias("entry"))
    both = kept.withColumn("is_new", F.lit(False)).unionByName(entries.withColumn("is_new", F.lit(True)))
    previous = F.lag("entry").over(Window.partitionBy("code").orderBy("is_new", "received_at", "file_id"))
    compared = both.withColumn("previous", previous).where("is_new")
    inserted = F.col("previous").isNull()
    same = F.col("entry").eqNullSafe(F.col("previous"))
    counts = compared.groupBy("file_id").agg(
        F.count("*").alias("entries"),
        F.count_if(inserted).alias("inserted"),
        F.count_if(~inserted & ~same).alias("changed"),
        F.count_if(~inserted & same).alias("unchanged"),
    )
    report = fresh.select("file_id", "received_at").join(counts, "file_id", "left").fillna(0, list(LOAD_COUNTS[:-1]))
    report = running_total(report, "inserted", table.count())

    latest = both.groupBy("code").agg(
        F.max_by(F.struct("entry", "file_id", "received_at"), F.struct("received_at", "file_id")).alias("w")
    )
    merged = latest.select(F.col("code").alias("branch_code"), "w.entry.*", "w.file_id", "w.received_at")
    write_snapshot(merged, table_path, version + 1)
    write_snapshot(loads.unionByName(report), loads_path, version + 1)
    return read_version(spark, loads_path, version + 1, LOADS_SCHEMA)


def maintain_branch_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all branch extracts into a kept branch table; per extract, how many
    of its entries were new, changed and unchanged, and the branches after it."""
    loads = load_extracts(spark, FeedTables(spark, tables_dir).extracts, scratch_dir(spark, "branch-table"))
    return loads.select("file_id", *LOAD_COUNTS)
