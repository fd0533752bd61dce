"""Jobs over every file at once, each line read by its own file's layout.

The valid layouts are collected once (metadata only) and compiled into CASE
expressions keyed on ``layout_id``, so lines of all layouts are converted in a
single scan with no per-layout pass and no shuffle on the line path. Reports
aggregate per file or per field with partial aggregation first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import PAD, slice_field, text_value, trim_text
from ..operators.records import (
    VALID,
    apply_layout,
    declared_fields,
    errors_of,
    evaluated_once,
    field_failures,
    held_as_data,
    layout_results,
    or_when,
)
from ..operators.tables import read_current, replace_keys, write_snapshot
from ..sources.feeds import FeedTables, lines_declaring
from ..sources.io import path_exists, remove_own_folder, scratch_dir
from .convert import write_conversion
from .layout import LAYOUT_FIELDS, Layout, Layouts, collect_layouts, every_layout, layout_portions, validate_layouts


def valid_layouts(tables: FeedTables) -> Layouts:
    """Every valid layout. A bounded part of them is compiled on the driver;
    the others meet their lines as data."""
    return every_layout(tables.layout_files)


def line_status(
    tables: FeedTables,
    layouts: dict[int, Layout] | None = None,
    distinct: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Lines of files with a valid declared layout plus ``Error`` and
    ``error_count``: file_id, line_no, data, layout_id, extra..., Error,
    error_count. Copies stay unless ``distinct``."""
    layouts = valid_layouts(tables) if layouts is None else layouts
    lines = lines_declaring(tables.lines, tables.files, layouts, extra=extra, distinct=distinct)
    kept = ["file_id", "line_no", "data", "layout_id", *extra]
    results = layout_results(F.col("data"), F.col("layout_id"), layouts, checked=True)
    errors = F.transform(errors_of(results), lambda r: r["error"])
    read = evaluated_once(lines, [*map(F.col, kept), errors.alias("errors")])
    return read.select(*kept, F.concat_ws(", ", F.lit(VALID), "errors").alias("Error"), F.size("errors").alias("error_count"))


def field_error_details_of(tables: FeedTables, layouts: dict[int, Layout] | None = None) -> DataFrame:
    """One row per failed field of every line (copies included)."""
    layouts = valid_layouts(tables) if layouts is None else layouts
    lines = lines_declaring(tables.lines, tables.files, layouts)
    fails = field_failures(F.col("data"), F.col("layout_id"), layouts)
    return lines.select("file_id", "line_no", "layout_id", F.inline_outer(fails)).where(
        F.col("position").isNotNull()
    ).select(
        "file_id",
        "line_no",
        "layout_id",
        F.col("position").cast("int").alias("position"),
        "name",
        "type",
        "text",
        "message",
    )


def field_error_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed field of every line converted by its file's layout."""
    return field_error_details_of(FeedTables(spark, tables_dir))


def reject_summary_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion failures per layout field: rows, lines and distinct texts."""
    details = field_error_details_of(FeedTables(spark, tables_dir))
    return details.groupBy("layout_id", "position", "name", "type").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("file_id", "line_no").alias("lines_failed"),
        F.count_distinct("text").alias("distinct_texts"),
    )


def field_observations(tables: FeedTables, layouts: dict[int, Layout] | None = None, distinct: bool = True) -> DataFrame:
    """One row per line and field of its layout: layout_id, position, name,
    type, text (trimmed), value (as text) and failed. Copies of a line are
    dropped unless ``distinct`` is false."""
    layouts = valid_layouts(tables) if layouts is None else layouts
    lines = lines_declaring(tables.lines, tables.files, layouts, distinct=distinct)
    declared = F.inline(declared_fields(F.col("layout_id"), layouts))
    fields = lines.select("file_id", "line_no", "layout_id", "data", declared)
    given = ["file_id", "line_no", "layout_id", "position", "name", "type"]
    # Each step is evaluated once per field, however often the next refers to it.
    cut = fields.select(*given, slice_field("data", F.col("begin"), F.col("end")).alias("text"))
    texts = cut.select(*given, trim_text(F.col("text")).alias("text"))
    number, day = (F.when(F.col("type") == t, text_value(t, F.col("text"))) for t in ("numeric", "date"))
    value = F.when(F.col("type") == "numeric", number.cast("string")).when(F.col("type") == "date", day).otherwise(F.col("text"))
    return texts.select(*given, "text", value.alias("value")).select(
        "*", (F.col("text").isNotNull() & F.col("value").isNull()).alias("failed")
    )


def with_field_names(per_field: DataFrame, layouts: dict[int, Layout]) -> DataFrame:
    """``per_field`` with the name and type of the field that its layout_id and
    position mean, so that reports need not group by them."""
    named = layouts.with_fields(per_field) if isinstance(layouts, Layouts) else per_field
    field = F.filter(declared_fields(F.col("layout_id"), layouts), lambda f: f["position"] == F.col("position"))[0]
    return named.select(*per_field.columns, field["name"].alias("name"), field["type"].alias("type"))


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field of every valid layout: lines, nulls, failures, distinct
    values and text lengths over the distinct lines of its files.

    Equal values of a field are counted first, then summed up per field.
    """
    tables = FeedTables(spark, tables_dir)
    layouts = valid_layouts(tables)
    chars, n = F.length("text"), F.col("n")
    values = field_observations(tables, layouts).groupBy("layout_id", "position", "value", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.min(chars).alias("least"), F.max(chars).alias("most")
    )
    per_field = values.groupBy("layout_id", "position").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("value").isNull() & ~F.col("failed"), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("failed"), n).otherwise(0)).alias("errors"),
        F.count("value").alias("distinct_values"),
        F.min("least").alias("min_chars"),
        F.max("most").alias("max_chars"),
    )
    return with_field_names(per_field, layouts).select(
        "layout_id", "position", "name", "type", "lines", "nulls", "errors", "distinct_values", "min_chars", "max_chars"
    )


def approx_distinct_per_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct converted values per field.

    Each task keeps a fixed-size sketch per field, so the cost does not grow
    with the number of distinct values. Copies of a line add nothing to a
    sketch, so they need not be found, and no line is shuffled.
    """
    tables = FeedTables(spark, tables_dir)
    layouts = valid_layouts(tables)
    per_field = field_observations(tables, layouts, distinct=False).groupBy("layout_id", "position").agg(
        F.approx_count_distinct("value", rsd=0.01).alias("approx_distinct")
    )
    return with_field_names(per_field, layouts).select("layout_id", "position", "name", "approx_distinct")


QUARANTINE_SCHEMA = (
    "file_id bigint, line_no bigint, layout_id bigint, data string, Error string, error_count int"
)


def rejected_lines(tables: FeedTables, layouts: dict[int, Layout] | None = None) -> DataFrame:
    """Each distinct rejected line with its file, layout, raw text and errors."""
    status = line_status(tables, layouts, distinct=True)
    return status.where(F.col("Error") != F.lit(VALID)).select(
        "file_id", "line_no", "layout_id", "data", "Error", "error_count"
    )


def quarantine_rejects(spark: SparkSession, tables: FeedTables, table_path: str) -> DataFrame:
    """Merge this run's rejected lines into the quarantine table.

    Rows of the files converted in this run are replaced, never duplicated;
    rows of other files stay. Returns the new snapshot.
    """
    layouts = valid_layouts(tables)
    new_rows = rejected_lines(tables, layouts)
    converted = layouts.file_filter(tables.files).select("file_id").distinct()
    current = read_current(spark, table_path, QUARANTINE_SCHEMA)
    merged = replace_keys(current, new_rows, ["file_id"], converted)
    version = write_snapshot(merged, table_path)
    from ..operators.tables import snapshot_path

    return spark.read.schema(QUARANTINE_SCHEMA).parquet(snapshot_path(table_path, version))


def quarantine_rejects_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line kept with its source for correction."""
    tables = FeedTables(spark, tables_dir)
    return quarantine_rejects(spark, tables, scratch_dir(spark, "quarantine"))


def per_file_counts(status: DataFrame) -> DataFrame:
    """Rows and rejected rows per file, aggregated map-side first."""
    return status.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("Error") != F.lit(VALID)).alias("rejected"),
    )


def reject_rate_by_sender_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, rejected lines and reject share per sender and day."""
    tables = FeedTables(spark, tables_dir)
    layouts = valid_layouts(tables)
    counts = per_file_counts(line_status(tables, layouts))
    files = layouts.file_filter(tables.files).select(
        "file_id", "sender", "business_date"
    )
    per_file = files.join(counts, "file_id", "left")
    agg = per_file.groupBy("sender", "business_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )
    return agg.withColumn("reject_rate", F.try_divide(F.col("rejected").cast("double"), F.col("lines")))


def sender_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: files, late files, resends, missing or invalid layouts,
    lines and reject share."""
    tables = FeedTables(spark, tables_dir)
    layouts = valid_layouts(tables)
    counts = per_file_counts(line_status(tables, layouts))
    checked = validate_layouts(tables.layout_files).select("layout_id", "valid")
    files = tables.files.join(checked, "layout_id", "left").join(counts, "file_id", "left")
    late = F.unix_seconds(F.col("received_at")) >= F.unix_date(F.date_add("business_date", 3)).cast("bigint") * 86400
    agg = files.groupBy("sender").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(late).alias("late_files"),
        F.count_if(F.col("resend_of").isNotNull()).alias("resends"),
        F.count_if(F.col("layout_id").isNull()).alias("no_layout"),
        F.count_if(F.col("valid") == F.lit(False)).alias("invalid_layout"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("lines"))), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("rejected"))), F.lit(0)).cast("bigint").alias("rejected"),
    )
    return agg.withColumn(
        "reject_rate",
        F.when(F.col("lines") > 0, F.col("rejected").cast("double") / F.col("lines")),
    )


def _width_of(layout_id: Column, layouts: dict[int, Layout]) -> Column:
    case = None
    for lid, layout in sorted(layouts.items()):
        case = or_when(case, layout_id == F.lit(lid), F.lit(layout.record_width))
    if (held := held_as_data(layouts)) is not None:
        case = or_when(case, held.isNotNull(), F.array_max(F.transform(held, lambda f: f["end"])))
    return case if case is not None else F.lit(None).cast("int")


def misaligned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines shorter or longer than the record width, and lines
    whose text beyond the width the conversion silently drops."""
    tables = FeedTables(spark, tables_dir)
    layouts = valid_layouts(tables)
    lines = lines_declaring(tables.lines, tables.files, layouts, distinct=True)
    width = _width_of(F.col("layout_id"), layouts)
    n = F.length("data")
    beyond = F.substr(F.col("data"), F.col("record_width") + 1)
    per_line = lines.select(
        "file_id", "layout_id", "data", width.cast("int").alias("record_width")
    ).select(
        "file_id",
        "layout_id",
        "record_width",
        (n < F.col("record_width")).alias("short"),
        (n > F.col("record_width")).alias("long"),
        (F.btrim(beyond, F.lit(PAD)) != F.lit("")).alias("dropped"),
    )
    return per_line.groupBy("file_id", "layout_id", "record_width").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("short").alias("short_lines"),
        F.count_if("long").alias("long_lines"),
        F.count_if("dropped").alias("dropped_text_lines"),
    ).select("file_id", "layout_id", "record_width", "lines", "short_lines", "long_lines", "dropped_text_lines")


# Layout conversions of one every-feed run that may run at the same time.
CONCURRENT_LAYOUTS = 4


def convert_every_feed_to(spark: SparkSession, tables: FeedTables, output_path: str) -> DataFrame:
    """Convert every file by its declared layout, one folder pair per valid
    layout version, and report per file whether and how it converted.

    Every layout is validated before anything is written. The lines of
    convertible files are staged once, partitioned by layout_id, so each
    layout's conversion reads only its own partition instead of rescanning
    all lines; the per-file counts come from the same conversion.
    """
    layouts = valid_layouts(tables)
    staging = scratch_dir(spark, "every-feed-staging")
    counts_path = scratch_dir(spark, "every-feed-counts")
    lines = lines_declaring(tables.lines, tables.files, layouts).drop(LAYOUT_FIELDS)
    lines.write.mode("overwrite").partitionBy("layout_id").parquet(staging)
    try:
        staged = spark.read.schema(lines.schema).parquet(staging)

        def convert_one(item):
            lid, layout = item
            part = staged.where(F.col("layout_id") == F.lit(lid))
            typed = apply_layout(part, layout, keep=("file_id",))
            write_conversion(
                typed, output_path, layout.folder, keep=("file_id",),
                counts_path=f"{counts_path}/layout_id={lid}",
            ).release()

        # Layouts are independent jobs; running a few at once keeps the
        # cluster busy while small layouts finish.
        # Layouts that do not fit on the driver together come in portions.
        with ThreadPoolExecutor(max_workers=CONCURRENT_LAYOUTS) as pool:
            if layouts.rest is None:
                list(pool.map(convert_one, sorted(layouts.items())))
            else:
                for ids in layout_portions(tables.layout_files):
                    list(pool.map(convert_one, sorted(collect_layouts(tables.layout_files, ids).items())))
    finally:
        remove_own_folder(spark, staging)
    counts_schema = "key bigint, valid_lines bigint, rejected_lines bigint, layout_id bigint"
    counts = (
        spark.read.schema(counts_schema).parquet(counts_path)
        if path_exists(spark, counts_path)
        else spark.createDataFrame([], counts_schema)
    )
    converted = layouts.file_filter(tables.files).select(F.col("file_id").alias("converted_id")).distinct()
    files = tables.files.select("file_id", "layout_id").join(converted, F.col("file_id") == F.col("converted_id"), "left")
    files = files.select("file_id", "layout_id", F.col("converted_id").isNotNull().alias("converted"))
    out = files.join(counts.drop("layout_id"), files["file_id"] == counts["key"], "left")
    return out.select(
        "file_id",
        "layout_id",
        "converted",
        F.when(F.col("converted"), F.coalesce(F.col("valid_lines"), F.lit(0))).cast("bigint").alias("valid_lines"),
        F.when(F.col("converted"), F.coalesce(F.col("rejected_lines"), F.lit(0))).cast("bigint").alias("rejected_lines"),
    )


def convert_every_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every received file by its declared layout in one run."""
    tables = FeedTables(spark, tables_dir)
    return convert_every_feed_to(spark, tables, scratch_dir(spark, "every-feed"))


def reject_trend_by_layout_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly line and reject counts per layout version (weeks start on
    Monday, by the file's business date), to follow a feed's quality over
    time. Copies of a line count, as in the conversion outputs."""
    tables = FeedTables(spark, tables_dir)
    layouts = valid_layouts(tables)
    status = line_status(tables, layouts, extra=("business_date",))
    weekly = status.groupBy("layout_id", F.date_trunc("week", "business_date").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("Error") != F.lit(VALID)).alias("rejected"),
    )
    named = tables.layout_files.select("layout_id", "layout", "version")
    return weekly.join(named, "layout_id").select(
        "layout_id", "layout", "version", "week", "lines", "rejected",
        (F.col("rejected") / F.col("lines")).alias("reject_rate"),
    )
