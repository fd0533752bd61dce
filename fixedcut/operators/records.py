"""Record operators: apply a layout, gather errors, split valid from rejected.

A layout compiles into one projection. Each field becomes a value column and
a nullable error column; the record's ``Error`` text joins the errors in field
order behind the word ``Error``, which on its own means the record is valid.
Field columns carry positional names until the last step, so layouts with
repeated names, spaces or dots never need name resolution.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fields import field_rule, once, slice_field, text_value, trim_text, typed_value, value_error
from ..plans.layout import LAYOUT_FIELDS, Field, Layout, LayoutError, Layouts

VALID = "Error"

# Layouts with more fields than this are evaluated from their fields as data
# (see evaluate_fields) instead of one compiled expression per field: beyond
# it the generated code outgrows what the JVM compiles, and building the
# expressions costs more than the data-driven form loses.
COMPILED_FIELDS_MAX = 64


# Most fields that get a branch of their own in a multi-layout expression; the
# remaining layouts share one constant map, so a landing area with very many
# layouts still gives a plan of bounded depth.
COMPILED_TOTAL_MAX = 1500


def held_as_data(layouts: Mapping[int, Layout]) -> Column | None:
    """The fields of a line's layout where they stay in the cluster, which
    ``Layouts.with_fields`` adds to the lines; None if there are no such layouts."""
    return F.col(LAYOUT_FIELDS) if isinstance(layouts, Layouts) and layouts.rest is not None else None


def or_when(case: Column | None, condition: Column, value: Column) -> Column:
    """One more branch of a CASE, or its first."""
    return F.when(condition, value) if case is None else case.when(condition, value)


def is_wide(layout: Layout) -> bool:
    return len(layout.fields) > COMPILED_FIELDS_MAX


def data_driven_ids(layouts: Mapping[int, Layout]) -> set[int]:
    """Layouts of a multi-layout plan whose fields are looked up in a map: the
    wide ones, and any beyond the budget of fields with a branch of their own."""
    out, budget = set(), COMPILED_TOTAL_MAX
    for lid, layout in sorted(layouts.items()):
        if is_wide(layout) or len(layout.fields) > budget:
            out.add(lid)
        else:
            budget -= len(layout.fields)
    return out


def record_errors(errors: Iterable[Column]) -> Column:
    """``Error`` followed by ``, <message>`` for each non-null field error."""
    return F.concat_ws(", ", F.lit(VALID), *errors)


def error_count(errors: Iterable[Column]) -> Column:
    """The number of failed fields of a record."""
    total = F.lit(0)
    for e in errors:
        total = total + F.when(e.isNotNull(), 1).otherwise(0)
    return total.cast("int")


def _check_names(fields: Sequence[Field]) -> None:
    for f in fields:
        if f.name.lower() == "error":
            raise LayoutError(f"a field may not be named {f.name!r}: it would clash with Error")


def evaluated_once(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """``df.select(*columns)``, in a form that later filters on the columns do
    not repeat: they stay above it instead of evaluating every field rule
    again below."""
    return df.select(F.inline_outer(F.array(F.struct(*columns))))


def apply_layout(
    df: DataFrame,
    layout: Layout | Sequence[Field],
    column: str = "data",
    keep: Sequence[str] = (),
    with_error_count: bool = False,
) -> DataFrame:
    """Typed records: ``keep`` columns, ``Error``, then one column per field.

    String fields are text, numeric fields doubles and date fields
    ``dd/MM/yyyy`` text. A failed field is null; the other fields of the
    record keep their values. Fails at once if ``column`` is missing.
    """
    fields = layout.fields if isinstance(layout, Layout) else tuple(layout)
    _check_names(fields)
    if column not in df.columns:
        raise LayoutError(f"no column {column!r} to convert; the records have {df.columns}")
    if len(fields) > COMPILED_FIELDS_MAX:
        return _apply_wide_layout(df, fields, column, keep, with_error_count)
    kept, spots = [f"_k{i}" for i in range(len(keep))], range(len(fields))
    # Texts, then values, then errors: each is evaluated once, however often the next step refers to it.
    texts = [trim_text(slice_field(column, f.begin, f.end)).alias(f"_t{i}") for i, f in enumerate(fields)]
    cut = df.select(*(F.col(k).alias(a) for k, a in zip(keep, kept)), *texts)
    read = cut.select("*", *(text_value(f.type, F.col(f"_t{i}")).alias(f"_f{i}") for i, f in enumerate(fields)))
    errors = [value_error(f.type, f.name, F.col(f"_t{i}"), F.col(f"_f{i}")) for i, f in enumerate(fields)]
    cols = [*map(F.col, kept), record_errors(errors).alias("Error")]
    if with_error_count:
        cols.append(error_count(errors).alias("error_count"))
    typed = evaluated_once(read, [*cols, *(F.col(f"_f{i}") for i in spots)])
    names = list(keep) + ["Error"] + (["error_count"] if with_error_count else [])
    names += [f.name for f in fields]
    return typed.toDF(*names)


def _apply_wide_layout(df, fields, column, keep, with_error_count) -> DataFrame:
    """``apply_layout`` for very wide layouts: the fields are evaluated once
    into an array from the layout as data, then picked out by position with
    one ``selectExpr`` (building hundreds of columns one call at a time costs
    more than the query)."""
    results = evaluate_fields(F.col(column), fields_literal(fields))
    err, cnt = status_of(results)
    kept = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keep)]
    staged = evaluated_once(df, [*kept, err.alias("_err"), cnt.alias("_cnt"), results.alias("_r")])
    exprs = [f"_k{i}" for i in range(len(keep))] + ["_err"] + (["_cnt"] if with_error_count else [])
    exprs += [
        f"_r[{i}].{'number' if f.type == 'numeric' else 'value'} AS _f{i}" for i, f in enumerate(fields)
    ]
    names = list(keep) + ["Error"] + (["error_count"] if with_error_count else [])
    names += [f.name for f in fields]
    return staged.selectExpr(*exprs).toDF(*names)


def valid_records(df: DataFrame) -> DataFrame:
    """Records with no failed field, without ``Error`` (or ``error_count``).

    Works by position, so repeated field names are kept as they are.
    """
    cols = df.columns
    err = cols.index("Error")
    drop = {err}
    if err + 1 < len(cols) and cols[err + 1] == "error_count":
        drop.add(err + 1)
    kept = [i for i in range(len(cols)) if i not in drop]
    positional = df.toDF(*[f"_c{i}" for i in range(len(cols))])
    out = positional.where(F.col(f"_c{err}") == F.lit(VALID)).select(*[f"_c{i}" for i in kept])
    return out.toDF(*[cols[i] for i in kept])


def rejected_records(df: DataFrame) -> DataFrame:
    """One row per record with a failed field, holding only its ``Error``."""
    return df.where(F.col("Error") != F.lit(VALID)).select("Error")


def declared_fields(layout_id: Column, layouts: Mapping[int, Layout], checked: bool = False) -> Column:
    """The fields of the layout that ``layout_id`` names, as data; with
    ``checked`` only those that can fail. Null for layouts not among these."""
    case, looked_up, as_data = F.when(F.lit(False), F.lit(None)), [], data_driven_ids(layouts)
    for lid, layout in sorted(layouts.items()):
        fields = fields_literal([f for f in layout.fields if not checked or f.type != "string"])
        if lid in as_data:
            looked_up += [F.lit(lid).cast("bigint"), fields]
        else:
            case = case.when(layout_id == F.lit(lid), fields)
    if (held := held_as_data(layouts)) is not None:
        case = case.when(held.isNotNull(), F.filter(held, lambda f: f["type"] != F.lit("string")) if checked else held)
    if looked_up:
        case = case.otherwise(F.try_element_at(F.create_map(*looked_up), layout_id.cast("bigint")))
    return case.cast(FIELDS)


def layout_results(data: Column, layout_id: Column, layouts: Mapping[int, Layout], checked: bool = False) -> Column:
    """:func:`evaluate_fields` of each line by the layout its ``layout_id``
    names; with ``checked`` only the fields that can fail. Null for lines whose
    layout is not among ``layouts``."""
    return evaluate_fields(data, declared_fields(layout_id, layouts, checked))


def layout_status(
    data: Column,
    layout_id: Column,
    layouts: Mapping[int, Layout],
) -> tuple[Column, Column]:
    """``Error`` text and failed-field count for lines of many layouts at once.

    Each line is read by the layout its ``layout_id`` names; the per-layout
    rules are combined into one CASE expression, so lines of every layout are
    converted in a single pass over the data with no shuffle. Lines whose
    layout is not among ``layouts`` get nulls.
    """
    return status_of(layout_results(data, layout_id, layouts, checked=True))


def field_failures(
    data: Column,
    layout_id: Column,
    layouts: Mapping[int, Layout],
) -> Column:
    """An array with one struct per failed field of a line, in field order.

    Struct fields: position, name, type, text, message. Empty for a valid line.
    Like :func:`layout_status` this is one CASE over the layouts, evaluated in
    the same pass as the scan.
    """
    return failures_of(layout_results(data, layout_id, layouts, checked=True))


def layout_field_values(
    data: Column,
    layout_id: Column,
    layouts: Mapping[int, Layout],
    names: Sequence[str],
) -> dict[str, Column]:
    """Converted values of the named fields for lines of several layouts.

    For each name, one CASE over the layouts that have a field of that name;
    lines of a layout without it get null. A failed field is null, as in
    :func:`apply_layout`. Numeric fields are doubles, the others text.
    """
    out: dict[str, Column] = {}
    for name in names:
        case = None
        kinds = set()
        for lid, layout in sorted(layouts.items()):
            match = [f for f in layout.fields if f.name == name]
            if not match:
                continue
            f = match[0]
            kinds.add("double" if f.type == "numeric" else "string")
            value = field_rule(f.type)(data, f.begin, f.end, f.name).value
            cond = layout_id == F.lit(lid)
            case = F.when(cond, value) if case is None else case.when(cond, value)
        if len(kinds) > 1:
            raise LayoutError(f"field {name!r} has different types across layouts")
        kind = kinds.pop() if kinds else "string"
        out[name] = (case if case is not None else F.lit(None)).cast(kind)
    return out


#: The fields of a layout as data.
FIELDS = "array<struct<position:int,name:string,type:string,begin:int,end:int>>"


def evaluate_fields(data: Column, fields: Column) -> Column:
    """Every field of a line's layout evaluated from the layout as data: an
    array of structs (position, name, type, text, value, number, error), value
    as text. The expression is the same whatever the number of fields, so plans
    stay small for very wide layouts. Each field's text is cut and trimmed
    once, then converted."""

    def evaluated(f: Column) -> Column:
        return once(once(slice_field(data, f["begin"], f["end"]), trim_text), lambda text: converted(f, text))

    def converted(f: Column, text: Column) -> Column:
        given = f["position"].alias("position"), f["name"].alias("name"), f["type"].alias("type"), text.alias("text")
        result = typed_value(text, f["name"], f["type"])
        return once(result, lambda r: F.struct(*given, *(r[c].alias(c) for c in ("value", "number", "error"))))

    return F.transform(fields, evaluated)


def fields_literal(fields: Sequence[Field]) -> Column:
    """Fields as a constant array of structs."""
    def q(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    items = ", ".join(
        f"named_struct('position', {f.position}, 'name', {q(f.name)}, 'type', {q(f.type)}, "
        f"'begin', {f.begin}, 'end', {f.end})"
        for f in fields
    )
    return F.expr(f"array({items})").cast(FIELDS)


def errors_of(results: Column) -> Column:
    """The failed fields of an :func:`evaluate_fields` array."""
    return F.filter(results, lambda r: r["error"].isNotNull())


def failures_of(results: Column) -> Column:
    """The failed fields of an :func:`evaluate_fields` array, each with its
    position, name, type, text and message."""
    return F.transform(
        errors_of(results),
        lambda r: F.struct(
            r["position"].alias("position"),
            r["name"].alias("name"),
            r["type"].alias("type"),
            r["text"].alias("text"),
            r["error"].alias("message"),
        ),
    )


def status_of(results: Column) -> tuple[Column, Column]:
    """``Error`` text and failed-field count from evaluated fields."""
    errors = F.filter(F.transform(results, lambda r: r["error"]), lambda e: e.isNotNull())
    text = once(errors, lambda e: F.when(e.isNotNull(), F.concat_ws(", ", F.lit(VALID), e)))
    return text, F.size(errors).cast("int")
