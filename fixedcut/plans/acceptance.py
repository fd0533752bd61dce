"""Which files to trust: whole files are checked before their records load.

Senders switch layouts without saying so, cut files short and resend corrected
ones. These jobs compare files with what they declare, convert those that hold
up, and keep track of rejected lines until a resend corrects them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import trim_text
from ..operators.records import VALID, field_failures
from ..operators.tables import read_version, replace_keys, snapshot_versions, write_snapshot
from ..sources.feeds import FeedTables, distinct_lines, lines_declaring
from ..sources.io import scratch_dir
from .hygiene import file_ends, is_blank, latest_delivery_of, manifest_status, trailer_counts
from .layout import layout_offsets, read_layout, validate_layouts
from .multi import convert_every_feed_to, line_status, valid_layouts

FAILURES = "array<struct<position:int,name:string,type:string,text:string,message:string>>"


def starts_as(data: Column, mark: str) -> Column:
    """Whether a line starts with ``mark``, behind at most one U+FEFF."""
    return F.startswith(data, F.lit(mark)) | F.startswith(data, F.lit("\ufeff" + mark))


def is_record(data: Column) -> Column:
    """Neither blank nor a header or trailer."""
    return ~is_blank(data) & ~starts_as(data, "HDR") & ~starts_as(data, "TRL")


def file_profile(lines: DataFrame, failures: Column | None = None) -> DataFrame:
    """Per file: records, observed_width (the most frequent length, the greatest
    on a tie) and misfit_fields (fields that fail in over half of the records).

    ``lines`` holds each line once. Widths and failed fields are counted
    together, so only small numbers are shuffled.
    """
    marks = F.array(F.struct(F.lit(-1).alias("position"), F.length("data").alias("chars")))
    if failures is not None:
        failed = F.transform(
            failures.cast(FAILURES), lambda f: F.struct(f["position"].alias("position"), F.lit(0).alias("chars"))
        )
        marks = F.concat(marks, F.coalesce(failed, F.slice(marks, 1, 0)))
    seen = lines.where(is_record(F.col("data"))).select("file_id", F.inline(marks))
    counts = seen.groupBy("file_id", "position", "chars").agg(F.count("*").alias("n"))
    is_width = F.col("position") == -1
    per_file = counts.groupBy("file_id").agg(
        F.sum(F.when(is_width, F.col("n"))).alias("records"),
        F.max_by("chars", F.when(is_width, F.struct("n", "chars"))).alias("observed_width"),
        F.collect_list(F.when(~is_width, F.col("n"))).alias("failed"),
    )
    often = F.filter("failed", lambda n: n * 2 > F.col("records"))
    return per_file.select("file_id", "records", "observed_width", F.size(often).alias("misfit_fields"))


def declared_widths(layout_files: DataFrame) -> DataFrame:
    """layout_id and declared_width of every valid layout."""
    widths = layout_offsets(layout_files).groupBy("layout_id").agg(F.sum("width").alias("declared_width"))
    return widths.select("layout_id", F.col("declared_width").cast("int").alias("declared_width"))


def layout_drift_of(tables: FeedTables) -> DataFrame:
    """Each file with records against its declared layout, if that is valid."""
    layouts = valid_layouts(tables)
    lines = lines_declaring(tables.lines, tables.files, layouts, distinct=True)
    profile = file_profile(lines, field_failures(F.col("data"), F.col("layout_id"), layouts))
    declared = tables.files.select("file_id", "layout_id").join(declared_widths(tables.layout_files), "layout_id")
    drifted = (F.col("observed_width") != F.col("declared_width")) | (F.col("misfit_fields") > 0)
    return profile.join(declared, "file_id").select(
        F.lit(tables.area).alias("area"), "file_id", "layout_id", "records", "declared_width",
        "observed_width", "misfit_fields", drifted.alias("drifted"),
    )


def file_layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose width or field contents depart from their declared layout,
    among those received directly and those relayed."""
    areas = [layout_drift_of(FeedTables(spark, tables_dir, area)) for area in ("feed", "relay")]
    return reduce(DataFrame.unionByName, areas)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back: decisions made once."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_accepted_to(tables: FeedTables, output_path: str) -> DataFrame:
    """Convert the files without a problem, leaving out headers and trailers.

    Every file is judged first, and the verdicts stay in ``file_checks`` beside
    the outputs; the records of held files reach none of them.
    """
    files, lines = tables.files, distinct_lines(tables.lines)
    valid = validate_layouts(tables.layout_files).where("valid").select("layout_id", F.lit(True).alias("valid"))
    # All checks of a file's lines start from one small row, counted once.
    ends = written(file_ends(tables.lines), f"{output_path}/file_ends")
    received = F.coalesce(F.col("n_lines"), F.lit(0))
    problems = F.array_compact(
        F.array(
            F.when(F.col("valid").isNull(), F.lit("layout")),
            F.when(manifest_status(F.col("declared_lines"), received).isin("short", "excess"), F.lit("manifest")),
            F.when(~F.col("ok"), F.lit("trailer")),
        )
    )
    joined = files.join(valid, "layout_id", "left")
    for check in (ends.select("file_id", "n_lines", "last_no"), trailer_counts(ends).select("file_id", "ok")):
        joined = joined.join(check, "file_id", "left")
    checks = joined.select("file_id", "layout_id", "last_no", problems.alias("problems"))
    checks = written(checks.withColumn("accepted", F.size("problems") == 0), f"{output_path}/file_checks")

    accepted = checks.where("accepted")
    header = (F.col("line_no") == 1) & starts_as(F.col("data"), "HDR")
    trailing = (F.col("line_no") == F.col("last_no")) & F.startswith(F.col("data"), F.lit("TRL"))
    records = lines.join(accepted.select("file_id", "last_no"), "file_id").where(~header & ~trailing).drop("last_no")
    counts = convert_every_feed_to(
        tables.spark, tables.holding(accepted.select("file_id", "layout_id"), records), output_path
    )
    return checks.join(counts.select("file_id", "valid_lines", "rejected_lines"), "file_id", "left").select(
        "file_id", "accepted", "problems", "valid_lines", "rejected_lines"
    )


def load_accepted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or hold each received file as a whole; convert the accepted."""
    return load_accepted_to(FeedTables(spark, tables_dir), scratch_dir(spark, "accepted-files"))


def mended_layouts(layout_files: DataFrame) -> DataFrame:
    """``layout_files`` with slips of form mended in every body: padding around
    cells goes, types are put in lower case, and a header row is dropped. Widths,
    names and the order of fields stay as they are."""
    name, width, kind = trim_text(F.col("name")), trim_text(F.col("width")), F.lower(trim_text(F.col("type")))
    header = (F.col("position") == 1) & (F.lower(name) == "name") & (F.lower(width) == "width") & (kind == "type")
    rows = read_layout(layout_files).where(~F.coalesce(header, F.lit(False))).select(
        "layout_id", F.struct("position", F.to_csv(F.struct(name.alias("name"), width.alias("width"), kind.alias("type"))).alias("row")).alias("row")
    )
    bodies = rows.groupBy("layout_id").agg(F.array_join(F.sort_array(F.collect_list("row"))["row"], "\n").alias("body"))
    return layout_files.drop("body").join(bodies, "layout_id", "left").withColumn("body", F.coalesce("body", F.lit("")))


def convert_mended_to(tables: FeedTables, output_path: str) -> DataFrame:
    """Convert the files whose declared layout is invalid only in form, one
    folder pair per mended layout; the others keep the problem that remains."""
    spark = tables.spark
    invalid = validate_layouts(tables.layout_files).where("not valid").select("layout_id")
    files = tables.files.join(invalid, "layout_id", "left_semi")
    held = tables.holding(files.select("file_id", "layout_id"), tables.lines)
    held.layout_files = written(
        mended_layouts(tables.layout_files.join(invalid, "layout_id", "left_semi")), scratch_dir(spark, "mended-layouts")
    )
    counts = convert_every_feed_to(spark, held, output_path).select("file_id", "layout_id", "valid_lines", "rejected_lines")
    problems = validate_layouts(held.layout_files).select("layout_id", "problem")
    return counts.join(problems, "layout_id").select("file_id", "layout_id", "problem", "valid_lines", "rejected_lines")


def convert_with_mended_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert files held back by slips of form in their layout."""
    return convert_mended_to(FeedTables(spark, tables_dir), scratch_dir(spark, "mended"))


def convert_relayed_to(tables: FeedTables, output_path: str) -> DataFrame:
    """Convert the deliveries that stand by the valid layout as wide as their
    records: the declared one if it fits, else the one with the least id."""
    standing = latest_delivery_of(tables.files).select("file_id", F.lit(True).alias("stands"))
    lines = distinct_lines(tables.lines)
    widths = declared_widths(tables.layout_files)
    by_width = widths.groupBy(F.col("declared_width").alias("observed_width")).agg(F.min("layout_id").alias("fitting_id"))
    fits = F.when(F.col("declared_width") == F.col("observed_width"), F.col("layout_id")).otherwise(F.col("fitting_id"))
    status = (
        F.when(F.col("stands").isNull(), F.lit("superseded"))
        .when(F.col("used").isNull(), F.lit("held"))
        .otherwise(F.lit("converted"))
    )
    judged = (
        tables.files.select("file_id", "layout_id")
        .join(standing, "file_id", "left")
        .join(file_profile(lines), "file_id", "left")
        .join(widths, "layout_id", "left")
        .join(by_width, "observed_width", "left")
        .withColumn("used", fits)
        .withColumn("status", status)
        .select("file_id", "layout_id", "status", F.when(F.col("status") == "converted", F.col("used")).alias("used_layout_id"))
    )
    judged = written(judged, f"{output_path}/file_checks")
    chosen = judged.where(F.col("status") == "converted").select("file_id", F.col("used_layout_id").alias("layout_id"))
    counts = convert_every_feed_to(tables.spark, tables.holding(chosen, lines), output_path)
    return judged.join(counts.select("file_id", "valid_lines", "rejected_lines"), "file_id", "left")


def convert_relayed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert relayed files by the layout their lines really follow."""
    return convert_relayed_to(FeedTables(spark, tables_dir, "relay"), scratch_dir(spark, "relayed-files"))


OPEN_REJECTS_SCHEMA = (
    "file_name string, line_no bigint, rejections bigint, standing_file_id bigint, status string, Error string"
)


def rejects_by_name(tables: FeedTables) -> DataFrame:
    """Each line that some delivery of a file rejects, and what the standing
    delivery makes of it."""
    layouts = valid_layouts(tables)
    files = layouts.file_filter(tables.files).select("file_id", "file_name", "received_at")
    standing = latest_delivery_of(files).select("file_name", F.col("file_id").alias("standing_file_id"))
    named = files.select("file_id", "file_name").join(standing, "file_name")
    lines = line_status(tables, layouts, distinct=True).select("file_id", "line_no", "Error").join(named, "file_id")
    now = F.max(F.when(F.col("file_id") == F.col("standing_file_id"), F.col("Error")))
    rows = lines.groupBy("file_name", "line_no", "standing_file_id").agg(
        F.count_if(F.col("Error") != VALID).alias("rejections"), now.alias("now")
    )
    status = F.when(F.col("now").isNull(), "withdrawn").when(F.col("now") == VALID, "corrected").otherwise("open")
    return rows.where("rejections > 0").select(
        "file_name", "line_no", "rejections", "standing_file_id", status.alias("status"),
        F.when(F.col("now") != VALID, F.col("now")).alias("Error"),
    )


def update_rejects(tables: FeedTables, folder: str) -> DataFrame:
    """Bring the table of rejects kept under ``folder`` up to date.

    Files with a delivery not seen before are judged anew over all their
    deliveries, whatever order those came in; rows of other files stay. The list
    of deliveries is written last and names the snapshot that counts.
    """
    spark, table_path, seen_path = tables.spark, f"{folder}/rejects", f"{folder}/deliveries"
    version = max(snapshot_versions(spark, seen_path), default=0)
    table = read_version(spark, table_path, version, OPEN_REJECTS_SCHEMA)
    seen = read_version(spark, seen_path, version, "file_id bigint")
    fresh = tables.files.join(seen, "file_id", "left_anti").select("file_id", "file_name")
    if fresh.isEmpty():
        return table
    touched = fresh.select("file_name").distinct()
    rows = rejects_by_name(tables.holding(tables.files.join(touched, "file_name", "left_semi"), tables.lines))
    write_snapshot(replace_keys(table, rows, ["file_name"], touched), table_path, version + 1)
    write_snapshot(seen.unionByName(fresh.select("file_id")), seen_path, version + 1)
    return read_version(spark, table_path, version + 1, OPEN_REJECTS_SCHEMA)


def resolve_rejects_by_resend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of relayed files: corrected by a resend, withdrawn or open."""
    return update_rejects(FeedTables(spark, tables_dir, "relay"), scratch_dir(spark, "relay-rejects"))
