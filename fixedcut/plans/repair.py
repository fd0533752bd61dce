"""Rejected lines that need no resend: what went wrong is found from the line
itself and from what its feed usually looks like.

A repair reads the kept quarantine of rejects and gives whole records back.
:func:`release` moves those into the valid output of their layout and leaves
all other rejects where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import PAD, date_value, once, slice_field
from ..operators.records import VALID, evaluate_fields, evaluated_once, failures_of
from ..operators.tables import read_current, snapshot_versions, write_snapshot
from ..sources.feeds import FeedTables, spread
from ..sources.io import is_complete, move_new_files, scratch_dir, write_csv
from .convert import unique_header
from .layout import collect_layouts, layout_offsets, layout_portions
from .multi import QUARANTINE_SCHEMA, line_status, quarantine_rejects, valid_layouts

RELEASED_SCHEMA = "file_id bigint, line_no bigint, layout_id bigint, values array<string>"


def layout_fields(layout_files: DataFrame) -> DataFrame:
    """layout_id and the fields of each valid layout, in order, as one array."""
    field = F.struct("position", "name", "type", "begin", "end")
    return layout_offsets(layout_files).groupBy("layout_id").agg(F.sort_array(F.collect_list(field)).alias("fields"))


def release(spark: SparkSession, tables: FeedTables, restored: DataFrame, quarantine: str, output_path: str) -> None:
    """Add ``restored`` records to the valid output of their layouts under
    ``output_path`` and take them out of the ``quarantine`` table.

    ``restored`` has file_id, line_no, layout_id and the records' values as
    written to CSV. New part files are written aside first and then moved, and
    the quarantine changes last, so a run that stopped half way can be repeated.
    """
    version = snapshot_versions(spark, quarantine)[-1]
    stage = f"{quarantine.rstrip('/')}-released/{version:08d}"
    if not is_complete(spark, f"{stage}/records"):
        restored.select("file_id", "line_no", "layout_id", "values").write.mode("overwrite").parquet(f"{stage}/records")
    rows = spark.read.schema(RELEASED_SCHEMA).parquet(f"{stage}/records")
    touched = tables.layout_files.join(rows.select("layout_id").distinct(), "layout_id", "left_semi")
    for ids in layout_portions(touched):
        for layout_id, layout in sorted(collect_layouts(touched, ids).items()):
            folder = f"{stage}/{layout.folder}"
            if not is_complete(spark, folder):
                names = unique_header([f.name for f in layout.fields])
                cells = [F.col("values")[i].alias(f"_c{i}") for i in range(len(names))]
                write_csv(rows.where(F.col("layout_id") == layout_id).select(*cells).toDF(*names), folder)
            move_new_files(spark, folder, f"{output_path.rstrip('/')}/{layout.folder}")
    rejects = read_current(spark, quarantine, QUARANTINE_SCHEMA)
    write_snapshot(rejects.join(rows.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti"), quarantine)


def written_values(results: Column) -> Column:
    """The values of evaluated fields as the valid output writes them."""
    return F.transform(results, lambda r: F.when(r["type"] == "numeric", r["number"].cast("string")).otherwise(r["value"]))


# --- records shifted by one overlong value -----------------------------------


def character_kind(c: Column) -> Column:
    """One sign for what kind of character ``c`` is; a missing one is blank."""
    return (
        F.when(F.btrim(c, F.lit(PAD)) == "", "_")
        .when(c.rlike("[0-9]"), "0")
        .when(F.upper(c) != F.lower(c), F.when(c == F.upper(c), "A").otherwise("a"))
        .otherwise(".")
    )


def traits(data: Column, begin: Column, end: Column, text: Column) -> list[Column]:
    """What a field's slice looks like: the kinds of its first and last
    character, and the length of its text."""
    first, last = slice_field(data, begin, begin + 1), slice_field(data, end - 1, end)
    return [
        F.concat(F.lit("edges "), character_kind(first), character_kind(last)),
        F.concat(F.lit("chars "), F.coalesce(F.length(text), F.lit(0)).cast("string")),
    ]


def usual_traits(valid: DataFrame) -> DataFrame:
    """Per layout, for each field its traits with the logarithm of their share
    among valid records. ``valid`` has layout_id, data and fields. The
    trait ``""`` stands for all those never seen."""

    def of_field(f: Column) -> Column:
        text = F.btrim(slice_field(F.col("data"), f["begin"], f["end"]), F.lit(PAD))
        found = F.array(*traits(F.col("data"), f["begin"], f["end"], text))
        return F.transform(found, lambda t: F.struct(f["position"].alias("position"), t.alias("trait")))

    seen = valid.select("layout_id", F.inline(F.flatten(F.transform("fields", of_field))))
    counts = seen.groupBy("layout_id", "position", "trait").agg(F.count("*").alias("n"))
    per_field = counts.groupBy("layout_id", "position").agg(F.collect_list(F.struct("trait", "n")).alias("seen"), F.sum("n").alias("total"))
    def entry(trait: Column, share: Column) -> Column:
        return F.struct(trait.alias("key"), F.ln(share / (F.col("total") + 10)).alias("value"))

    shares = F.concat(F.transform("seen", lambda s: entry(s["trait"], s["n"] + 0.5)), F.array(entry(F.lit(""), F.lit(0.5))))
    usual = per_field.select("layout_id", F.struct("position", shares.alias("share")).alias("usual"))
    return usual.groupBy("layout_id").agg(F.sort_array(F.collect_list("usual")).alias("usual"))


def shifted_readings(rejects: DataFrame) -> DataFrame:
    """Records read again with one field widened: ``rejects`` plus ``results``,
    the evaluated fields of the likeliest reading in which no field fails.

    ``rejects`` has data, fields and usual. Fields before the widened one stand
    in their place, those behind it are moved. So it cannot lie behind the first
    field that fails in place, nor before the last that fails when moved, and
    three evaluations of the line cover every reading.
    """
    data = F.col("data")
    width = F.array_max(F.transform("fields", lambda f: f["end"]))
    excess = F.greatest(F.length(F.rtrim(data, F.lit(PAD))) - width, F.lit(1))

    def evaluated(begin_by: Column, end_by: Column) -> Column:
        moved = F.transform(
            "fields",
            lambda f: F.struct(
                f["position"].alias("position"), f["name"].alias("name"), f["type"].alias("type"),
                (f["begin"] + begin_by).alias("begin"), (f["end"] + end_by).alias("end"),
            ),
        )
        return F.transform(
            F.arrays_zip(evaluate_fields(data, moved).alias("r"), moved.alias("f"), F.col("usual").alias("u")),
            lambda x: F.struct(x["r"].alias("r"), likeness(x["f"], x["r"]["text"], x["u"]["share"]).alias("likeness")),
        )

    def likeness(f: Column, text: Column, share: Column) -> Column:
        unseen = F.element_at(share, -1)["value"]

        def known(found: Column) -> Column:
            seen = F.filter(share, lambda s: F.array_contains(found, s["key"]))
            return F.aggregate(seen, unseen * F.size(found), lambda total, s: total + s["value"] - unseen)

        # The traits are found once, not anew for each one that is usual.
        return once(F.array(*traits(data, f["begin"], f["end"], text)), known)

    def fails(x: Column) -> Column:
        return x["r"]["error"].isNotNull()

    none = F.lit(0)
    given = [F.col(c) for c in rejects.columns]
    # Each step is evaluated once per line, however often the next refers to it.
    read = evaluated_once(evaluated_once(rejects, [*given, excess.alias("excess")]), [
        *given,
        evaluated(none, none).alias("in_place"),
        evaluated(none, F.col("excess")).alias("widened"),
        evaluated(F.col("excess"), F.col("excess")).alias("moved"),
    ])
    readings = [F.col(c) for c in ("in_place", "widened", "moved")]
    positions = F.sequence(F.lit(1), F.size("fields"))
    first = F.coalesce(F.array_min(F.filter(positions, lambda i: fails(F.col("in_place")[i - 1]))), F.size("fields"))
    last = F.coalesce(F.array_max(F.filter(positions, lambda i: fails(F.col("moved")[i - 1]))), F.lit(1))
    possible = F.filter(positions, lambda i: i.between(F.col("last"), F.col("first")) & ~fails(F.col("widened")[i - 1]))

    def reading(i: Column) -> Column:
        before = F.slice("in_place", F.col("last"), i - F.col("last"))
        behind = F.slice("moved", i + 1, F.col("first") - i)
        parts = F.concat(before, F.slice("widened", i, F.lit(1)), behind)
        total = F.aggregate(parts, F.lit(0.0), lambda t, x: t + x["likeness"])
        return F.struct(total.alias("likeness"), (-i).alias("place"))

    bounded = evaluated_once(read, [*given, *readings, first.alias("first"), last.alias("last")])
    best = F.array_max(F.transform(possible, reading))
    chosen = evaluated_once(bounded, [*given, *readings, (-best["place"]).alias("place")]).where("place is not null")
    whole = F.concat(
        F.slice("in_place", F.lit(1), F.col("place") - 1),
        F.slice("widened", F.col("place"), F.lit(1)),
        F.slice("moved", F.col("place") + 1, F.size("fields") - F.col("place")),
    )
    return evaluated_once(chosen, [*given, F.transform(whole, lambda x: x["r"]).alias("results")])


def repair_shifted_of(tables: FeedTables, rejects: DataFrame) -> DataFrame:
    """Each reject that one widened field mends: file_id, line_no, layout_id,
    ``texts`` of all fields and ``values`` as the valid output writes them."""
    fields = layout_fields(tables.layout_files)
    valid = line_status(tables, valid_layouts(tables), distinct=True).where(F.col("Error") == VALID)
    concerned = fields.join(rejects.select("layout_id").distinct(), "layout_id", "left_semi")
    usual = usual_traits(valid.select("layout_id", "data").join(concerned, "layout_id"))
    # A layout without any valid record has nothing that is usual.
    nothing = F.transform("fields", lambda f: F.struct(f["position"], F.array(F.struct(F.lit("").alias("key"), F.lit(0.0).alias("value"))).alias("share")))
    known = concerned.join(usual, "layout_id", "left").withColumn("usual", F.coalesce("usual", nothing))
    # Rejects fill few files, but reading one anew is much work: every core takes
    # part, and what is known of the layouts goes to them, not they to their layout.
    lines = spread(rejects.select("file_id", "line_no", "layout_id", "data"), ("file_id", "line_no"))
    mended = shifted_readings(lines.join(F.broadcast(known), "layout_id"))
    return mended.select(
        "file_id", "line_no", "layout_id",
        F.transform("results", lambda r: r["text"]).alias("texts"), written_values(F.col("results")).alias("values"),
    )


def repair_shifted_to(tables: FeedTables, quarantine: str, output_path: str) -> DataFrame:
    """Restore shifted records of the kept quarantine into the valid outputs;
    returns them with the texts of their fields."""
    spark = tables.spark
    path = scratch_dir(spark, "repaired-shifts")
    found = repair_shifted_of(tables, read_current(spark, quarantine, QUARANTINE_SCHEMA))
    found.write.parquet(path)
    kept = spark.read.schema(found.schema).parquet(path)
    release(spark, tables, kept, quarantine, output_path)
    return kept.select("file_id", "line_no", "layout_id", F.col("texts").alias("values"))


def repair_shifted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in which one overlong value pushed the rest out of place, read
    as they were meant."""
    tables, folder = FeedTables(spark, tables_dir), scratch_dir(spark, "shifted")
    quarantine_rejects(spark, tables, f"{folder}/quarantine")
    return repair_shifted_to(tables, f"{folder}/quarantine", f"{folder}/out")


# --- dates written another way -----------------------------------------------

YEAR_FIRST = r"\A([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
YEAR_LAST = r"\A([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})\z"


def other_dates(text: Column) -> tuple[Column, Column, Column]:
    """A rejected date text as ``dd/MM/yyyy``: read year first, day first and
    month first, each null where the text does not read so."""

    def day(pattern: str, year: int, month: int, day: int) -> Column:
        return date_value(F.when(text.rlike(pattern), F.concat_ws("-", *(F.regexp_extract(text, pattern, n) for n in (year, month, day)))))

    return day(YEAR_FIRST, 1, 2, 3), day(YEAR_LAST, 4, 3, 1), day(YEAR_LAST, 4, 1, 3)


def repair_dates_of(tables: FeedTables, rejects: DataFrame) -> DataFrame:
    """Every failed field of ``rejects`` with its ``value``, if it is a date that
    can be read after all, and whether that ``released`` its whole line.

    Dates that only make sense in one order show which order a sender uses; a
    sender who uses one order alone is taken to use it in ambiguous dates too.
    """
    lines = rejects.select("file_id", "line_no", "layout_id", "data").join(layout_fields(tables.layout_files), "layout_id")
    failed = lines.select("file_id", "line_no", "layout_id", F.inline(failures_of(evaluate_fields(F.col("data"), F.col("fields")))))
    year_first, day_first, month_first = other_dates(F.when(F.col("type") == "date", F.col("text")))
    dated = failed.join(tables.files.select("file_id", "sender"), "file_id").select(
        "*", year_first.alias("plain"), day_first.alias("day_first"), month_first.alias("month_first")
    )
    only_day, only_month = (F.col(a).isNotNull() & F.col(b).isNull() for a, b in (("day_first", "month_first"), ("month_first", "day_first")))
    habits = dated.where("sender is not null").groupBy("sender").agg(
        F.coalesce(F.bool_or(only_day), F.lit(False)).alias("days"), F.coalesce(F.bool_or(only_month), F.lit(False)).alias("months")
    )
    habit = F.when(F.col("days") & ~F.col("months"), F.col("day_first")).when(F.col("months") & ~F.col("days"), F.col("month_first"))
    value = (
        F.when(F.col("plain").isNotNull(), F.col("plain"))
        .when(only_day | (F.col("day_first") == F.col("month_first")), F.col("day_first"))
        .when(only_month, F.col("month_first"))
        .otherwise(habit)
    )
    read = dated.join(habits, "sender", "left").withColumn("value", value)
    open_lines = read.groupBy("file_id", "line_no").agg(F.bool_and(F.col("value").isNotNull()).alias("released"))
    return read.join(open_lines, ["file_id", "line_no"]).select(
        "file_id", "line_no", "layout_id", "position", "name", "type", "text", "value", "released"
    )


def repair_dates_to(tables: FeedTables, quarantine: str, output_path: str) -> DataFrame:
    """Release the lines of the kept quarantine whose every failed field is a
    readable date into the valid outputs; returns all failed date fields."""
    spark = tables.spark
    path = scratch_dir(spark, "repaired-dates")
    rejects = read_current(spark, quarantine, QUARANTINE_SCHEMA)
    found = repair_dates_of(tables, rejects)
    found.write.parquet(path)
    kept = spark.read.schema(found.schema).parquet(path)
    given = kept.where("released").groupBy("file_id", "line_no").agg(F.map_from_entries(F.collect_list(F.struct("position", "value"))).alias("given"))
    lines = rejects.join(given, ["file_id", "line_no"]).join(layout_fields(tables.layout_files), "layout_id")
    results = lines.withColumn("results", evaluate_fields(F.col("data"), F.col("fields")))
    values = F.transform(
        F.arrays_zip(F.col("results").alias("r"), written_values(F.col("results")).alias("v")),
        lambda x: F.coalesce(F.try_element_at("given", x["r"]["position"]), x["v"]),
    )
    release(spark, tables, results.select("file_id", "line_no", "layout_id", values.alias("values")), quarantine, output_path)
    return kept.where("type = 'date'").select("file_id", "line_no", "position", "name", "text", "value", "released")


def repair_rejected_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates rejected for their form, read by their sender's habit."""
    tables, folder = FeedTables(spark, tables_dir), scratch_dir(spark, "dates")
    quarantine_rejects(spark, tables, f"{folder}/quarantine")
    return repair_dates_to(tables, f"{folder}/quarantine", f"{folder}/out")
