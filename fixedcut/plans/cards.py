"""Card transactions: reports over both layout versions, delivery-aware and
incremental conversion runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import string_field
from ..operators.records import evaluated_once, VALID, apply_layout, layout_field_values, layout_status, valid_records
from ..operators.tables import read_current, write_snapshot
from ..sources.feeds import FeedTables, distinct_lines, lines_declaring
from ..sources.io import is_complete, move_new_files, scratch_dir
from .convert import write_conversion
from .hygiene import latest_delivery_of
from .layout import Layout, LayoutError, find_layout_id, load_layout

def card_layouts(tables: FeedTables, versions=(1, 2)) -> dict:
    ids = [find_layout_id(tables.layout_files, "card_txn", v) for v in versions]
    return {lid: load_layout(tables.layout_files, lid) for lid in ids}


#: Fields that say which transaction a card record is about.
TRANSACTION = ("card_ref", "txn_date", "merchant", "mcc", "amount", "currency", "auth_code")


def card_records(tables: FeedTables, fields=TRANSACTION, keep=()) -> DataFrame:
    """``keep`` columns and ``fields`` of valid card records of both versions,
    each distinct line once, amount present and finite."""
    layouts = card_layouts(tables)
    lines = lines_declaring(tables.lines, tables.files, layouts.keys(), distinct=True)
    err, _ = layout_status(F.col("data"), F.col("layout_id"), layouts)
    vals = layout_field_values(F.col("data"), F.col("layout_id"), layouts, fields)
    typed = evaluated_once(lines, [err.alias("Error"), *map(F.col, keep), *[vals[n].alias(n) for n in fields]])
    amount = F.col("amount")
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return typed.where((F.col("Error") == F.lit(VALID)) & finite).drop("Error")


def valid_amounts(tables: FeedTables) -> DataFrame:
    """txn_date, currency and amount of valid card records of both versions."""
    return card_records(tables, ("txn_date", "currency", "amount"))


def card_txn_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily card spend per currency from valid transactions of both versions."""
    amounts = valid_amounts(FeedTables(spark, tables_dir))
    return amounts.groupBy("txn_date", "currency").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


# Accuracy of the quantile sketch: the rank of a returned value is within
# 1/QUANTILE_ACCURACY of the group size from the exact rank.
QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of amounts per currency,
    from bounded-size sketches merged across tasks."""
    amounts = valid_amounts(FeedTables(spark, tables_dir))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    agg = amounts.groupBy("currency").agg(F.count(F.lit(1)).alias("txns"), q.alias("q"))
    return agg.select(
        "currency", "txns", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))]
    )


def convert_latest_deliveries_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert card_txn version 1 from deliveries a later resend did not
    replace, each line once; return valid lines with file_id and line_no."""
    tables = FeedTables(spark, tables_dir)
    layout_id = find_layout_id(tables.layout_files, "card_txn", 1)
    layout = load_layout(tables.layout_files, layout_id)
    standing = latest_delivery_of(tables.files).select("file_id")
    files = tables.files.join(standing, "file_id", "left_semi")
    lines = lines_declaring(tables.lines, files, [layout_id], distinct=True)
    typed = apply_layout(lines, layout, keep=("file_id", "line_no"))
    result = write_conversion(typed, scratch_dir(spark, "latest-deliveries"), layout.folder, keep=("file_id", "line_no"))
    return valid_records(result.typed)


CONVERTED_FILES_SCHEMA = "file_id bigint, layout_id bigint, run bigint"


def convert_new_files(
    spark: SparkSession,
    tables: FeedTables,
    layout_id: int,
    output_path: str,
    state_path: str,
    received_before=None,
) -> int:
    """Convert the files declaring ``layout_id`` not yet recorded in the
    state table (optionally only those received before a UTC instant, given
    as text with its offset), add their records to both folders, then record
    the files. Returns the run number.

    A run is safe to repeat after a stop at any point: it first writes its
    list of files and both outputs to a staging folder of its own, then moves
    the staged part files into the output folders (skipping any already
    moved), and records the files last. Earlier runs' files are never
    rewritten, and each file is converted once.
    """
    layout = load_layout(tables.layout_files, layout_id)
    done = read_current(spark, state_path, CONVERTED_FILES_SCHEMA)
    runs = done.agg(F.max("run")).first()[0]
    run = (runs or 0) + 1
    stage = f"{state_path.rstrip('/')}/_runs/run={run:06d}"
    listed, name = f"{stage}/files", layout.folder
    if not is_complete(spark, listed):
        files = tables.files.where(F.col("layout_id") == F.lit(layout_id))
        if received_before is not None:
            files = files.where(F.col("received_at") < F.lit(received_before).cast("timestamp"))
        new_files = files.select("file_id", "layout_id").join(done.select("file_id"), "file_id", "left_anti")
        new_files.withColumn("run", F.lit(run).cast("bigint")).write.mode("overwrite").parquet(listed)
    this_run = spark.read.schema(CONVERTED_FILES_SCHEMA).parquet(listed)
    if not (is_complete(spark, f"{stage}/{name}") and is_complete(spark, f"{stage}/{name}_err")):
        lines = lines_declaring(tables.lines, this_run.select("file_id", "layout_id"), [layout_id])
        write_conversion(apply_layout(lines, layout), stage, name).release()
    move_new_files(spark, f"{stage}/{name}", f"{output_path.rstrip('/')}/{name}")
    move_new_files(spark, f"{stage}/{name}_err", f"{output_path.rstrip('/')}/{name}_err")
    write_snapshot(done.unionByName(this_run), state_path)
    return run


def incremental_convert_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs of the incremental card_txn version 1 conversion, split at
    2026-02-01 UTC, appending to the same folders; returns the final valid
    folder read back."""
    tables = FeedTables(spark, tables_dir)
    layout_id = find_layout_id(tables.layout_files, "card_txn", 1)
    root = scratch_dir(spark, "incremental")
    out, state = f"{root}/out", f"{root}/converted_files"
    convert_new_files(spark, tables, layout_id, out, state, received_before="2026-02-01T00:00:00Z")
    convert_new_files(spark, tables, layout_id, out, state)
    schema = "card_ref string, txn_date string, merchant string, mcc string, amount double, currency string, auth_code string"
    return spark.read.options(header="true", multiLine="true", escape="\\").schema(schema).csv(f"{out}/card_txn_v1")


def relaid(data: Column, old: Layout, new: Layout) -> Column:
    """A line of layout ``old`` as a line of layout ``new``: each field's
    trimmed text under the same name, numbers aligned right, all else left,
    and spaces for fields that only ``new`` has. Faulty values stay as they are.

    A field must not be narrower in the new layout, where it would lose text.
    """
    sources, cells = {f.name: f for f in old.fields}, []
    for field in new.fields:
        source = sources.get(field.name)
        if source is None:
            cells.append(F.lit(" " * field.width))
            continue
        if field.width < source.width:
            raise LayoutError(f"field {field.name} has {field.width} characters in {new.folder}, {source.width} in {old.folder}")
        text = F.coalesce(string_field(data, source.begin, source.end).text, F.lit(""))
        cells.append((F.lpad if field.type == "numeric" else F.rpad)(text, field.width, " "))
    return F.concat(*cells)


def migrate_lines(lines: DataFrame, old: Layout, new: Layout) -> DataFrame:
    """file_id, line_no and data of every line, once, in layout ``new``. A
    header (first line) and a trailer (last line) stay as they are."""
    last = lines.groupBy("file_id").agg(F.max("line_no").alias("last_no"))
    marked = distinct_lines(lines).join(last, "file_id")
    header = (F.col("line_no") == 1) & F.col("data").rlike("\\A\ufeff?HDR")
    trailer = (F.col("line_no") == F.col("last_no")) & F.startswith("data", F.lit("TRL"))
    data = F.when(header | trailer, F.col("data")).otherwise(relaid(F.col("data"), old, new))
    return marked.select("file_id", "line_no", data.alias("data"))


def write_fixed_width(lines: DataFrame, path: str) -> None:
    """Write each file's lines as text under ``path``/file_id=<id>, replacing
    earlier output. A large file may have several parts; read in the order of
    their names, they hold its lines in order."""
    ordered = lines.repartitionByRange("file_id", "line_no").sortWithinPartitions("file_id", "line_no")
    ordered.select("file_id", "data").write.mode("overwrite").partitionBy("file_id").text(path)


def migrate_card_txn_to_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite card_txn files of version 1 as fixed-width files of version 2,
    so that later jobs read one layout; returns the rewritten lines."""
    tables = FeedTables(spark, tables_dir)
    ids = [find_layout_id(tables.layout_files, "card_txn", v) for v in (1, 2)]
    old, new = (load_layout(tables.layout_files, i) for i in ids)
    lines = lines_declaring(tables.lines, tables.files, ids[:1]).select("file_id", "line_no", "data")
    out = scratch_dir(spark, "migrated-cards")
    migrate_lines(lines, old, new).write.mode("overwrite").parquet(f"{out}/lines")
    migrated = spark.read.schema("file_id bigint, line_no bigint, data string").parquet(f"{out}/lines")
    write_fixed_width(migrated, f"{out}/{new.folder}")
    return migrated
