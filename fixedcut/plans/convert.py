"""The conversion job: fixed-width lines to a valid CSV folder and a reject folder.

The layout is validated and compiled before anything is written. The typed
records are computed once and written to a staging folder under the shared
checkpoint folder, partitioned by whether the record is valid; the valid CSV
then reads only the valid partition and the reject CSV only the ``Error``
column of the other. Each record is thus converted once, the validity filter
is a partition filter rather than a second evaluation of every field rule,
and the staged rows survive the loss of any executor. The frames that a
conversion returns read the staged records too, so the staging folder stays
until the caller releases the result.

The two writes are not atomic: a stop between them leaves new valid output
beside old rejects. Both folders are replaced on every run, so rerunning the
job restores a consistent pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.records import VALID, apply_layout
from ..sources.feeds import FeedTables, lines_declaring
from ..sources.io import read_records, remove_own_folder, scratch_dir, write_csv
from .layout import (
    MAX_COLLECTED_FIELDS,
    Layout,
    LayoutError,
    bounded_collect,
    find_layout_id,
    layout_from_rows,
    load_layout,
    read_layout,
    read_layout_file,
)


@dataclass
class ConversionResult:
    """What a conversion run produced: frames over its staged records, and
    folder paths."""

    typed: DataFrame
    valid: DataFrame
    rejected: DataFrame
    valid_path: str
    rejected_path: str
    staged_path: str

    def release(self) -> None:
        """Remove the staged records. The frames cannot be read afterwards;
        the written folders stay."""
        remove_own_folder(self.typed.sparkSession, self.staged_path)


def unique_header(names: list[str]) -> list[str]:
    """Column names for writing: a repeated name gets ``_<n>`` from its
    second occurrence, since a file source refuses duplicate columns."""
    seen: dict[str, int] = {}
    out = []
    taken = {n.lower() for n in names}
    for n in names:
        k = n.lower()
        seen[k] = seen.get(k, 0) + 1
        if seen[k] == 1:
            out.append(n)
            continue
        i = seen[k]
        cand = f"{n}_{i}"
        while cand.lower() in taken:
            i += 1
            cand = f"{n}_{i}"
        taken.add(cand.lower())
        out.append(cand)
    return out


def write_conversion(
    typed: DataFrame,
    output_path: str,
    output_name: str,
    keep: tuple[str, ...] = (),
    mode: str = "overwrite",
    counts_path: str | None = None,
) -> ConversionResult:
    """Write valid records to ``<output_path>/<output_name>`` and the Error
    texts of rejected ones to ``<output_path>/<output_name>_err``.

    ``typed`` is the output of ``apply_layout``; ``keep`` names its leading
    columns that are not written. The error folder is written even when there
    are no rejects. With ``counts_path``, valid and rejected rows per value of
    the first ``keep`` column are appended there as Parquet (``key``,
    ``valid_lines``, ``rejected_lines``), taken from the staged records so
    reports need no second conversion.
    """
    if not output_name or not output_name.strip():
        raise ValueError("a blank output name would overwrite the whole output folder")
    spark = typed.sparkSession
    base = output_path.rstrip("/")
    valid_path = f"{base}/{output_name}"
    rejected_path = f"{base}/{output_name}_err"
    names = typed.columns
    err = names.index("Error")
    fields = [i for i in range(len(keep), len(names)) if i != err and not (i == err + 1 and names[i] == "error_count")]
    positional = typed.toDF(*[f"_c{i}" for i in range(len(names))])
    staged_schema = positional.schema.add("is_valid", "boolean")
    stage = scratch_dir(spark, "conversion-stage")
    try:
        positional.withColumn("is_valid", F.col(f"_c{err}") == F.lit(VALID)).write.partitionBy(
            "is_valid"
        ).parquet(stage)
        staged = spark.read.schema(staged_schema).parquet(stage)
        valid_rows = staged.where(F.col("is_valid")).select(*[f"_c{i}" for i in fields])
        write_csv(valid_rows.toDF(*unique_header([names[i] for i in fields])), valid_path, mode)
        rejected_rows = staged.where(~F.col("is_valid")).select(F.col(f"_c{err}").alias("Error"))
        write_csv(rejected_rows, rejected_path, mode)
        if counts_path is not None:
            staged.groupBy(F.col("_c0").alias("key")).agg(
                F.count_if(F.col("is_valid")).alias("valid_lines"),
                F.count_if(~F.col("is_valid")).alias("rejected_lines"),
            ).write.mode("append").parquet(counts_path)
    except BaseException:
        remove_own_folder(spark, stage)
        raise
    return ConversionResult(
        typed=staged.drop("is_valid").toDF(*names),
        valid=valid_rows.toDF(*[names[i] for i in fields]),
        rejected=rejected_rows,
        valid_path=valid_path,
        rejected_path=rejected_path,
        staged_path=stage,
    )


def convert_records(
    records: DataFrame,
    layout: Layout,
    output_path: str,
    output_name: str,
    column: str = "data",
    keep: tuple[str, ...] = (),
    mode: str = "overwrite",
) -> ConversionResult:
    """Convert a DataFrame of fixed-width lines with a compiled layout and
    write both outputs."""
    typed = apply_layout(records, layout, column=column, keep=keep)
    return write_conversion(typed, output_path, output_name, keep=keep, mode=mode)


def convert_to_csv(
    spark: SparkSession,
    layout_path: str,
    records_path: str,
    output_path: str,
    output_name: str,
) -> ConversionResult:
    """The file-to-file job: a layout file and fixed-width text files in, two
    CSV folders out. Layout and input are checked before anything is written.
    """
    if not output_name or not output_name.strip():
        raise ValueError("a blank output name would overwrite the whole output folder")
    layout_df = read_layout_file(spark, layout_path)
    bodies = layout_df.select("body").limit(2).collect()
    if len(bodies) != 1:
        raise LayoutError(f"expected exactly one layout file at {layout_path}, found {len(bodies)}")
    collected = bounded_collect(read_layout(layout_df), MAX_COLLECTED_FIELDS, "layout rows")
    rows = [(r["name"], r["width"], r["type"]) for r in sorted(collected, key=lambda r: r["position"])]
    if not rows:
        raise LayoutError(f"the layout file {layout_path} is blank")
    layout = layout_from_rows(rows)
    records = read_records(spark, records_path)
    return convert_records(records, layout, output_path, output_name)


def convert_feed_layout(
    tables: FeedTables,
    layout_id: int,
    output_path: str,
    output_name: str | None = None,
    files: DataFrame | None = None,
    keep: tuple[str, ...] = (),
    distinct: bool = False,
    mode: str = "overwrite",
) -> tuple[Layout, ConversionResult]:
    """Convert the lines of every file declaring ``layout_id`` and write both
    folders, named ``<layout>_v<version>`` unless ``output_name`` is given.

    ``files`` narrows the feed_files rows considered (for example to the
    latest deliveries); ``distinct`` reads each (file_id, line_no) once.
    """
    layout = load_layout(tables.layout_files, layout_id)
    src_files = tables.files if files is None else files
    lines = lines_declaring(tables.lines, src_files, [layout_id], distinct=distinct)
    result = convert_records(
        lines, layout, output_path, output_name or layout.folder, keep=keep, mode=mode
    )
    return layout, result


def typed_layout_records(tables: FeedTables, layout: str, version: int) -> DataFrame:
    """Every line of files declaring a layout version, typed, with its
    ``file_id``, ``line_no`` and ``Error``."""
    layout_id = find_layout_id(tables.layout_files, layout, version)
    lay = load_layout(tables.layout_files, layout_id)
    lines = lines_declaring(tables.lines, tables.files, [layout_id])
    return apply_layout(lines, lay, keep=("file_id", "line_no"))


def _convert_named(spark: SparkSession, tables_dir: str, layout: str, version: int, purpose: str):
    tables = FeedTables(spark, tables_dir)
    layout_id = find_layout_id(tables.layout_files, layout, version)
    return convert_feed_layout(tables, layout_id, scratch_dir(spark, purpose))


def typed_card_txn_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """card_txn version 1 lines typed, with the record status text."""
    return typed_layout_records(FeedTables(spark, tables_dir), "card_txn", 1)


def convert_card_txn_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the conversion job for card_txn version 1; return its valid rows."""
    _, result = _convert_named(spark, tables_dir, "card_txn", 1, "card_txn_v1")
    return result.valid


def card_txn_v1_reject_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the card_txn version 1 job; return its reject output."""
    _, result = _convert_named(spark, tables_dir, "card_txn", 1, "card_txn_v1_reject_log")
    return result.rejected


def convert_acct_master_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the conversion job for acct_master version 2."""
    _, result = _convert_named(spark, tables_dir, "acct_master", 2, "acct_master_v2")
    return result.valid


def convert_zero_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the conversion job for a layout holding a zero-width field."""
    _, result = _convert_named(spark, tables_dir, "zero_width", 1, "zero_width_v1")
    return result.valid


def convert_census_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the conversion job for the 300-field census layout."""
    _, result = _convert_named(spark, tables_dir, "census_wide", 1, "census_wide_v1")
    return result.valid


def convert_dup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the conversion job for a layout whose fields share one name.

    The second and later fields of a name get a ``_<n>`` suffix, in the written
    header and in the returned frame alike.
    """
    _, result = _convert_named(spark, tables_dir, "dup_names", 1, "dup_names_v1")
    return result.valid.toDF(*unique_header(result.valid.columns))


def read_back_count(spark: SparkSession, path: str) -> int:
    """Data rows in a written CSV folder, header excluded."""
    return spark.read.options(header="true", multiLine="true").csv(path).count()
