"""Column rules for one fixed-width field.

Every rule is a plain Spark column expression, so a layout compiles into a
single projection that runs inside whole-stage code generation on the
executors; no record ever passes through Python.

Offsets are 0-based and end-exclusive and count Unicode code points, which is
what Spark's ``substring`` and ``length`` count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a field is trimmed of: every code point from U+0000 to U+0020
# (NUL, the other controls, tab, line ends and space), as Java's String.trim does.
PAD = "".join(chr(code) for code in range(0x21))

# A Java floating-point literal, as Double.parseDouble accepts it once trimmed:
# an optional sign, then NaN, Infinity, a decimal number with an optional
# exponent, or a hexadecimal number with a binary exponent; the last two may
# end in one of the suffixes d, D, f, F.
NUMBER = (
    r"\A[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)

# A year-month-day date: one to four digit year, one or two digit month and
# day, separated by hyphens, nothing before or after.
DATE = r"\A([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})\z"

# Field type names a layout may use, matched exactly.
FIELD_TYPES = ("string", "numeric", "date")

# Message texts of a failed field, written into the Error column.
DATE_MESSAGE = " not an String Date with pattern: yyyy-MM-dd"
NUMBER_MESSAGE = " not a String Decimal"


@dataclass(frozen=True)
class FieldResult:
    """The three columns one field contributes: trimmed text, value, error."""

    text: Column
    value: Column
    error: Column


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slice_field(data: Column | str, begin, end) -> Column:
    """Characters ``[begin, end)`` of ``data``, clamped to the line.

    ``begin`` and ``end`` may be ints or integer columns. A line shorter than
    ``end`` gives what it has; one of at most ``begin`` characters gives ``""``.
    """
    data = _as_column(data)
    if isinstance(begin, int) and isinstance(end, int):
        if begin < 0 or end < begin:
            raise ValueError(f"bad field range [{begin}, {end})")
        return F.substring(data, begin + 1, end - begin)
    begin_c = F.lit(begin) if isinstance(begin, int) else _as_column(begin)
    end_c = F.lit(end) if isinstance(end, int) else _as_column(end)
    return F.substring(data, begin_c + 1, end_c - begin_c)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.transform(F.array(value), use)[0]


def trim_text(text: Column) -> Column:
    """Strip U+0000..U+0020 from both ends; empty or null becomes null.

    Nearly all texts are padded with spaces alone, which are far cheaper to
    strip than a set of characters.
    """
    cut = F.trim(text)
    whole = (cut > F.lit(" ")) & (F.substring(cut, -1, 1) > F.lit(" "))
    return F.when(whole, cut).when(cut != F.lit(""), F.nullif(F.btrim(text, F.lit(PAD)), F.lit("")))


def string_field(data: Column | str, begin, end, name: str | None = None) -> FieldResult:
    """Trimmed text of a range; blank becomes null; never fails."""
    text = trim_text(slice_field(data, begin, end))
    return FieldResult(text=text, value=text, error=F.lit(None).cast("string"))


def _message(name, text: Column, suffix: str, sep: str) -> Column:
    name_c = F.lit(name) if isinstance(name, str) else name
    return F.concat(name_c, F.lit(sep), text, F.lit(suffix))


def numeric_value(text: Column) -> Column:
    """The double a trimmed Java floating-point literal names, else null."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def numeric_field(data: Column | str, begin, end, name) -> FieldResult:
    """A range read as a double; text that is not a Java literal is an error.

    The error reads ``<name>  <text> not a String Decimal``, with two spaces
    after the name and the trimmed text verbatim.
    """
    text = trim_text(slice_field(data, begin, end))
    value = numeric_value(text)
    return FieldResult(text=text, value=value, error=value_error("numeric", name, text, value))


def value_error(type_name: str, name, text: Column, value: Column) -> Column:
    """The error of a text that gave no ``value`` of its field's type."""
    if type_name == "string":
        return F.lit(None).cast("string")
    suffix, sep = (NUMBER_MESSAGE, "  ") if type_name == "numeric" else (DATE_MESSAGE, " ")
    return F.when(text.isNotNull() & value.isNull(), _message(name, text, suffix, sep))


def date_value(text: Column) -> Column:
    """A trimmed ``y-M-d`` text rewritten as ``dd/MM/yyyy``, or null.

    Casting text to a date rejects days the proleptic Gregorian calendar does
    not have, and involves no time zone (parsing with a pattern would go through
    a timestamp in the session zone and move days that zone skipped).

    Nearly all dates have every digit. Those are told by the lengths of their
    parts, and the cast checks the rest. ``DATE`` fixes the shape of the others,
    whose parts are zero-padded, so years below 1000 give four digits too
    (``0975``).
    """
    year, day = F.substring_index(text, "-", 1), F.substring_index(text, "-", -1)
    month = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    # A date followed by a time casts as well, so the day must be a number.
    full = (F.octet_length(text) == 10) & (F.octet_length(year) == 4) & (F.octet_length(day) == 2) & day.try_cast("int").isNotNull()
    padded = F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    return F.when(full, F.when(text.try_cast("date").isNotNull(), F.concat_ws("/", day, month, year))).when(
        text.rlike(DATE) & F.concat_ws("-", *padded).try_cast("date").isNotNull(), F.concat_ws("/", *reversed(padded))
    )


def date_field(data: Column | str, begin, end, name) -> FieldResult:
    """A range validated as a year-month-day date and rewritten day first.

    The error reads ``<name> <text> not an String Date with pattern: yyyy-MM-dd``.
    """
    text = trim_text(slice_field(data, begin, end))
    value = date_value(text)
    return FieldResult(text=text, value=value, error=value_error("date", name, text, value))


def text_value(type_name: str, text: Column) -> Column:
    """The value of an already trimmed text."""
    return {"string": lambda t: t, "numeric": numeric_value, "date": date_value}[type_name](text)


RULES = {"string": string_field, "numeric": numeric_field, "date": date_field}


def field_rule(type_name: str):
    """The rule for a layout type name; the match is case-sensitive."""
    try:
        return RULES[type_name]
    except KeyError:
        raise ValueError(f"unknown field type {type_name!r}") from None


def typed_value(text: Column, name, type_column: Column) -> Column:
    """``value`` as text, ``number`` and ``error`` of an already trimmed text, the
    rule picked by a type column. The text is matched and converted once."""
    is_num, is_date = type_column == F.lit("numeric"), type_column == F.lit("date")
    read = F.struct(F.when(is_num, numeric_value(text)).alias("number"), F.when(is_date, date_value(text)).alias("day"))

    def result(r: Column) -> Column:
        value = F.when(is_num, r["number"].cast("string")).when(is_date, r["day"]).otherwise(text)
        error = F.when(is_num, value_error("numeric", name, text, r["number"])).when(is_date, value_error("date", name, text, r["day"]))
        return F.struct(value.alias("value"), r["number"].alias("number"), error.alias("error"))

    return once(read, result)
