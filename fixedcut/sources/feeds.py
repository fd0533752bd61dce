"""The landing area's tables and the joins every feed job starts from.

``feed_lines`` is the large table; ``feed_files`` grows with it but stays far
smaller; ``layout_files`` is small metadata. Lines meet their file's declared
layout through an equi-join on ``file_id`` that is left to the planner: AQE
turns it into a broadcast join when the files side is small at run time and
keeps a sort-merge join with skew splitting when it is not (one file may hold
a large share of all lines).
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.layout import Layouts
from .io import load_table


@dataclass
class FeedTables:
    """Lazy handles on the landing area's tables under one folder. ``area``
    names where files arrive: ``feed`` directly, ``relay`` by a service bureau."""

    spark: SparkSession
    tables_dir: str
    area: str = "feed"

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.tables_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        return spread(self.table(f"{self.area}_lines"), ("file_id", "line_no"))

    @cached_property
    def files(self) -> DataFrame:
        return self.table(f"{self.area}_files")

    @cached_property
    def layout_files(self) -> DataFrame:
        return self.table("layout_files")

    @cached_property
    def extracts(self) -> DataFrame:
        return self.table("extract_files")

    def holding(self, files: DataFrame, lines: DataFrame | None = None) -> FeedTables:
        """The same area with other files, and other lines when given."""
        other = copy(self)
        other.files = files
        if lines is not None:
            other.lines = lines
        return other


def spread(df: DataFrame, keys) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` when its scan gives fewer
    partitions than the cluster can run at once, else unchanged.

    Conversion is CPU work on a path with no shuffle, so its parallelism is
    the scan's. A large table already splits into many more partitions than
    there are cores and is left alone; a small one (a single row group reads
    as a single task) is spread so every core converts. Hashing on the line
    keys is deterministic on retry and splits even one very large file.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); rows sharing both are exact copies,
    so a distinct over the three columns keeps exactly one of them.

    Grouping only on keys keeps the hash-based aggregate (an aggregate over
    the text would fall back to sorting), the shuffle is hashed on all three
    columns so the lines of one very large file still spread over every task,
    and map-side partial aggregation drops most copies before the shuffle.
    """
    return lines.select("file_id", "line_no", "data").distinct()


def files_declaring(files: DataFrame, layout_ids, extra=()) -> DataFrame:
    """``file_id``, ``layout_id`` (and ``extra`` columns) of files declaring
    one of ``layout_ids``, which may be ``Layouts``."""
    if isinstance(layout_ids, Layouts):
        return layout_ids.file_filter(files).select("file_id", "layout_id", *extra)
    ids = [int(i) for i in layout_ids]
    return files.where(F.col("layout_id").isin(ids)).select("file_id", "layout_id", *extra)


def within_file_range(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``lines`` limited to the ``file_id`` range of ``files``.

    A superset filter for a join with ``files``: the two bounds come from
    one small aggregate over the files table and reach the Parquet scan of
    the lines as pushed filters, so row groups whose file_id statistics fall
    outside the range are not read. Landing tables are appended in arrival
    order, so the lines of one layout's files (a version, a period) sit in
    few row groups. The join still decides which lines belong.
    """
    lo, hi = files.agg(F.min("file_id"), F.max("file_id")).first()
    if lo is None:
        return lines.where(F.lit(False))
    return lines.where(F.col("file_id").between(F.lit(lo), F.lit(hi)))


def lines_declaring(
    lines: DataFrame,
    files: DataFrame,
    layout_ids,
    extra=(),
    distinct: bool = False,
) -> DataFrame:
    """Lines of files declaring one of ``layout_ids``, with the file's
    ``layout_id`` and any ``extra`` feed_files columns. Given ``Layouts``, the
    lines also carry the fields of those that are held as data.

    With ``distinct`` each (file_id, line_no) appears once. Copies are
    dropped after the join: a file_id meets at most one files row, so copies
    stay exact copies, and the de-duplication shuffles only the lines of the
    chosen files rather than those of every file.

    The returned ``data`` is tied to the joined ``layout_id`` (it is the same
    text, since the join is inner). Without that tie the optimizer would push
    any filter on converted fields, such as ``Error = 'Error'``, below the
    join, and every line of every file would be converted by this layout
    before the join threw most of them away.
    """
    declaring = files_declaring(files, layout_ids, extra)
    src = within_file_range(lines.select("file_id", "line_no", "data"), declaring)
    joined = src.join(declaring, "file_id").select("file_id", "line_no", "data", "layout_id", *extra)
    if distinct:
        joined = joined.distinct()
    tied = F.when(F.col("layout_id").isNotNull(), F.col("data")).alias("data")
    lines = joined.select("file_id", "line_no", tied, "layout_id", *extra)
    return layout_ids.with_fields(lines) if isinstance(layout_ids, Layouts) else lines
