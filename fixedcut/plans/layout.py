"""Layouts: parse, validate and turn into field ranges.

A layout is a small headerless CSV of ``name,width,type`` rows in field order.
Layouts are held as rows of a table (one body per layout file), parsed with
Spark's CSV parser and checked with column expressions. Only the fields of the
layouts a job actually uses are collected to the driver, where they become
column expressions; the collection is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fields import FIELD_TYPES, PAD

# Problem codes of an unusable layout: ``empty`` for a body without rows,
# then, testing each row in order, short_row, bad_width, negative_width,
# unsupported_type and error_name.

# Most fields of one layout that a job compiles for itself.
MAX_COLLECTED_FIELDS = 200_000

# Most fields of many layouts that a job holds on the driver at a time. Layouts
# beyond it stay in the cluster and meet their lines as a column.
FIELDS_AT_ONCE = 5_000

# The column that holds the fields of a line's layout where they are data.
LAYOUT_FIELDS = "layout_fields"

LAYOUT_ROW_SCHEMA = "name string, width string, type string"


class LayoutError(ValueError):
    """A layout that cannot drive a conversion."""


@dataclass(frozen=True)
class Field:
    """One field of a layout: its name, type and 0-based ``[begin, end)``."""

    position: int
    name: str
    type: str
    begin: int
    end: int

    @property
    def width(self) -> int:
        return self.end - self.begin


@dataclass(frozen=True)
class Layout:
    """A valid layout, ready to compile."""

    layout_id: int
    layout: str
    version: int
    fields: tuple[Field, ...]

    @property
    def record_width(self) -> int:
        return max((f.end for f in self.fields), default=0)

    @property
    def folder(self) -> str:
        return f"{self.layout}_v{self.version}"


class Layouts(dict[int, Layout]):
    """Valid layouts by id. Those whose fields no longer fit on the driver are
    in ``rest``, a table of layout_id and :data:`LAYOUT_FIELDS`."""

    rest: DataFrame | None = None

    def file_filter(self, files: DataFrame) -> DataFrame:
        """The rows of ``files`` that declare one of these layouts."""
        known = F.col("layout_id").isin(list(self)) if self else F.lit(False)
        if self.rest is None:
            return files.where(known)
        more = self.rest.select("layout_id", F.lit(True).alias("_held_as_data"))
        return files.join(more, "layout_id", "left").where(known | F.col("_held_as_data")).select(*files.columns)

    def with_fields(self, lines: DataFrame) -> DataFrame:
        """``lines`` with the fields of layouts held as data, null for others."""
        return lines if self.rest is None else lines.join(self.rest, "layout_id", "left")


def layout_rows(body: Column) -> Column:
    """The non-blank rows of a layout body, in order, as an array of text.

    Rows end at LF, CRLF or CR; a row holding only U+0000..U+0020 is blank.
    """
    lines = F.split(body, r"\r\n|\r|\n")
    return F.filter(lines, lambda line: F.btrim(line, F.lit(PAD)) != F.lit(""))


def read_layout(layout_files: DataFrame) -> DataFrame:
    """One row per layout row of every layout body, cells exactly as written.

    Columns: layout_id, position (1-based among kept rows), name, width, type.
    Quotes are removed and a quoted cell may hold a comma; missing or empty
    cells are null; cells after the third are ignored; nothing is validated.
    Each layout is one input row, so no shuffle is needed.
    """
    rows = layout_files.select(
        "layout_id", F.posexplode(layout_rows(F.col("body"))).alias("pos", "line")
    )
    cells = F.from_csv(
        F.col("line"),
        LAYOUT_ROW_SCHEMA,
        {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"},
    )
    return rows.select(
        "layout_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        cells["name"].alias("name"),
        cells["width"].alias("width"),
        cells["type"].alias("type"),
    )


def row_problem(name: Column, width: Column, type_: Column) -> Column:
    """The first problem of one layout row, or null when it is usable."""
    cells = (
        name.isNotNull().cast("int") + width.isNotNull().cast("int") + type_.isNotNull().cast("int")
    )
    width_ok = width.rlike(r"\A-?[0-9]+\z") & width.try_cast("int").isNotNull()
    return (
        F.when(cells < 3, F.lit("short_row"))
        .when(~width_ok, F.lit("bad_width"))
        .when(width.try_cast("int") < 0, F.lit("negative_width"))
        .when(~type_.isin(*FIELD_TYPES), F.lit("unsupported_type"))
        .when(F.lower(name) == F.lit("error"), F.lit("error_name"))
    )


def validate_layouts(layout_files: DataFrame) -> DataFrame:
    """Whether each layout file can drive a conversion, and its first problem.

    Columns: layout_id, valid, problem, position. An empty body is ``empty``;
    otherwise the first row by position that fails decides the problem.
    """
    rows = read_layout(layout_files).withColumn(
        "problem", row_problem(F.col("name"), F.col("width"), F.col("type"))
    )
    first = rows.groupBy("layout_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.when(F.col("problem").isNotNull(), F.struct("position", "problem"))).alias("first"),
    )
    return (
        layout_files.select("layout_id")
        .join(first, "layout_id", "left")
        .select(
            "layout_id",
            (F.coalesce(F.col("n_rows"), F.lit(0)) > 0) & F.col("first").isNull(),
            F.when(F.col("n_rows").isNull(), F.lit("empty")).otherwise(F.col("first.problem")),
            F.col("first.position").cast("int"),
        )
        .toDF("layout_id", "valid", "problem", "position")
    )


def checked_rows(layout_files: DataFrame) -> DataFrame:
    """Rows of read_layout with each row's problem, whether its whole layout
    is usable, and for usable layouts the integer width and running begin.

    One plan serves validation, offsets and compilation, so a job learns all
    it needs about a layout from a single pass over the layout table.
    """
    rows = read_layout(layout_files).withColumn(
        "problem", row_problem(F.col("name"), F.col("width"), F.col("type"))
    )
    whole = Window.partitionBy("layout_id")
    earlier = (
        Window.partitionBy("layout_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ok = F.count_if(F.col("problem").isNotNull()).over(whole) == F.lit(0)
    width = F.when(F.col("layout_ok"), F.col("width").try_cast("int"))
    return (
        rows.withColumn("layout_ok", ok)
        .withColumn("width_int", width)
        .withColumn("begin", text_place(F.coalesce(F.sum("width_int").over(earlier), F.lit(0))))
    )


def text_place(offset: Column) -> Column:
    """An offset as an int; no text reaches past the greatest one, so widths
    that add up to more end there."""
    return F.least(offset, F.lit(2**31 - 1)).cast("int")


def layout_offsets(layout_files: DataFrame) -> DataFrame:
    """Each field of each valid layout with its character range.

    Columns: layout_id, position, name, type, width, begin, end. ``begin`` is
    the running sum of earlier widths of the same layout, so fields are
    contiguous from character 0. Invalid layouts give no rows.
    """
    rows = checked_rows(layout_files).where("layout_ok")
    return rows.select(
        "layout_id",
        "position",
        "name",
        "type",
        F.col("width_int").alias("width"),
        "begin",
        text_place(F.col("begin").cast("bigint") + F.col("width_int")).alias("end"),
    )


def bounded_collect(df: DataFrame, limit: int, what: str) -> list:
    """Rows of a metadata frame on the driver, refusing more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LayoutError(f"more than {limit} {what}; layouts this large are not supported")
    return rows


def _fields_of(files: DataFrame) -> DataFrame:
    """Every field of the valid layouts, with its layout's name and version."""
    return layout_offsets(files).join(files.select("layout_id", "layout", "version"), "layout_id")


def _assembled(rows: list) -> dict[int, Layout]:
    """Layouts made of the collected rows of :func:`_fields_of`."""
    grouped: dict[int, list] = {}
    for r in rows:
        grouped.setdefault(r["layout_id"], []).append(r)
    layouts = {}
    for lid, found in grouped.items():
        fields = sorted((Field(r["position"], r["name"], r["type"], r["begin"], r["end"]) for r in found), key=lambda f: f.position)
        layouts[lid] = Layout(lid, found[0]["layout"], found[0]["version"], tuple(fields))
    return layouts


def collect_layouts(layout_files: DataFrame, layout_ids=None) -> dict[int, Layout]:
    """Valid layouts as driver-side objects, keyed by layout_id.

    ``layout_ids`` restricts the collection to those layouts. Only layout
    metadata is collected, never records, and at most
    ``MAX_COLLECTED_FIELDS`` fields.
    """
    files = layout_files
    if layout_ids is not None:
        files = files.where(F.col("layout_id").isin(list(layout_ids)))
    return _assembled(bounded_collect(_fields_of(files), MAX_COLLECTED_FIELDS, "layout fields"))


def layout_portions(layout_files: DataFrame) -> Iterator[list[int]]:
    """Ids of the valid layouts, in portions of at most ``FIELDS_AT_ONCE``
    fields; a layout with more is a portion by itself."""
    portion, held = [], 0
    sizes = layout_offsets(layout_files).groupBy("layout_id").count().orderBy("layout_id")
    for layout_id, n in sizes.toLocalIterator():
        if portion and held + n > FIELDS_AT_ONCE:
            yield portion
            portion, held = [], 0
        portion.append(layout_id)
        held += n
    if portion:
        yield portion


def every_layout(layout_files: DataFrame) -> Layouts:
    """All valid layouts, however many there are: the first portion on the
    driver, the others as a table."""
    rows = _fields_of(layout_files).limit(FIELDS_AT_ONCE + 1).collect()
    if len(rows) <= FIELDS_AT_ONCE:
        return Layouts(_assembled(rows))
    first = next(layout_portions(layout_files))
    layouts = Layouts(collect_layouts(layout_files, first))
    field = F.struct("position", "name", "type", "begin", "end")
    rest = layout_offsets(layout_files).where(F.col("layout_id") > first[-1]).groupBy("layout_id")
    layouts.rest = rest.agg(F.sort_array(F.collect_list(field)).alias(LAYOUT_FIELDS))
    return layouts


def find_layout_id(layout_files: DataFrame, layout: str, version: int) -> int:
    """The layout_id of a named layout version."""
    rows = (
        layout_files.where((F.col("layout") == layout) & (F.col("version") == version))
        .select("layout_id")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise LayoutError(f"expected one layout {layout} version {version}, found {len(rows)}")
    return rows[0]["layout_id"]


def load_layout(layout_files: DataFrame, layout_id: int) -> Layout:
    """Validate one layout and return it; raise naming its problem otherwise.

    Runs before any output is touched, so an unusable layout never leaves a
    partial result behind. One small job reads the layout's rows, their
    problems and offsets together.
    """
    one = layout_files.where(F.col("layout_id") == F.lit(layout_id))
    rows = bounded_collect(
        one.select("layout_id", "layout", "version").join(checked_rows(one), "layout_id", "left"),
        MAX_COLLECTED_FIELDS,
        "layout fields",
    )
    if not rows:
        raise LayoutError(f"layout {layout_id} not found")
    name = f"{rows[0]['layout']} version {rows[0]['version']} (layout_id {layout_id})"
    fields = sorted((r for r in rows if r["position"] is not None), key=lambda r: r["position"])
    if not fields:
        raise LayoutError(f"layout {name} cannot be used: empty")
    bad = [r for r in fields if r["problem"] is not None]
    if bad:
        raise LayoutError(f"layout {name} cannot be used: {bad[0]['problem']} at row {bad[0]['position']}")
    return Layout(
        layout_id,
        rows[0]["layout"],
        rows[0]["version"],
        tuple(
            Field(r["position"], r["name"], r["type"], r["begin"], r["begin"] + r["width_int"])
            for r in fields
        ),
    )


def layout_from_rows(rows, layout_id: int = 0, layout: str = "layout", version: int = 1) -> Layout:
    """A layout from in-memory ``(name, width, type)`` rows, validated.

    For layouts defined in code; the same checks as for layout tables apply.
    """
    fields = []
    begin = 0
    for i, row in enumerate(rows, start=1):
        if len(row) < 3 or any(c is None for c in row[:3]):
            raise LayoutError(f"layout row {i} has fewer than three cells")
        name, width, type_ = row[0], str(row[1]), row[2]
        if not width.lstrip("-").isdigit() or not width.isascii():
            raise LayoutError(f"layout row {i}: width {width!r} is not an integer")
        w = int(width)
        if w < 0:
            raise LayoutError(f"layout row {i}: width {w} is negative")
        if type_ not in FIELD_TYPES:
            raise LayoutError(f"layout row {i}: unknown field type {type_!r}")
        if name.lower() == "error":
            raise LayoutError(f"row {i}: a field may not be named {name!r}")
        fields.append(Field(i, name, type_, begin, begin + w))
        begin += w
    if not fields:
        raise LayoutError("the layout has no fields")
    return Layout(layout_id, layout, version, tuple(fields))


def read_layout_file(spark: SparkSession, path: str) -> DataFrame:
    """A layout file on disk as a one-row layout table (layout_id 0).

    The file must be a single layout; its rows keep their order because the
    whole file is read as one value.
    """
    try:
        text = spark.read.text(path, wholetext=True)
        text.schema
    except Exception as exc:
        raise LayoutError(f"cannot read a layout from {path}: {exc}") from exc
    return text.select(
        F.lit(0).cast("bigint").alias("layout_id"),
        F.lit(path).alias("layout"),
        F.lit(1).alias("version"),
        F.col("value").alias("body"),
    )
