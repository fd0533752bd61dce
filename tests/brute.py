"""A plain-Python statement of the field rules, line by line, used as an
independent check of the Spark expressions."""

import re

PAD = "".join(chr(c) for c in range(0x21))
NUMBER = re.compile(
    r"\A[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\Z"
)
DATE = re.compile(r"\A([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})\Z")


def text_of(data, begin, end):
    if data is None:
        return None
    t = data[begin:end].strip(PAD)
    return t or None


def number_of(text):
    if text is None or not NUMBER.match(text):
        return None
    body = text
    sign = -1.0 if body.startswith("-") else 1.0
    body = body.lstrip("+-")
    if body == "NaN":
        return float("nan")
    if body == "Infinity":
        return sign * float("inf")
    if body[-1] in "dDfF" and not body.lower().startswith("0x"):
        body = body[:-1]
    if body.lower().startswith("0x"):
        if body[-1] in "dDfF":
            body = body[:-1]
        return sign * float.fromhex(body)
    return sign * float(body)


def _leap(y):
    return y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)


def date_of(text):
    if text is None:
        return None
    m = DATE.match(text)
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    days = [31, 29 if _leap(y) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    if not (1 <= mo <= 12 and 1 <= d <= days[mo - 1]):
        return None
    return f"{d:02d}/{mo:02d}/{y:04d}"


def convert_line(data, fields):
    """fields: (name, type, begin, end). Returns (Error, error_count, values)."""
    errors, values = [], []
    for name, type_, begin, end in fields:
        text = text_of(data, begin, end)
        if type_ == "string":
            values.append(text)
        elif type_ == "numeric":
            v = number_of(text)
            values.append(v)
            if text is not None and v is None:
                errors.append(f"{name}  {text} not a String Decimal")
        else:
            v = date_of(text)
            values.append(v)
            if text is not None and v is None:
                errors.append(f"{name} {text} not an String Date with pattern: yyyy-MM-dd")
    return ", ".join(["Error"] + errors), len(errors), values


def parse_layout(body):
    """Rows of a layout body as (position, name, width, type), cells as written."""
    import csv
    import io

    lines = [ln for ln in re.split(r"\r\n|\r|\n", body) if ln.strip(PAD) != ""]
    rows = []
    for i, ln in enumerate(lines, start=1):
        cells = next(csv.reader(io.StringIO(ln)))
        cells = [c if c != "" else None for c in cells[:3]] + [None] * (3 - len(cells[:3]))
        rows.append((i, *cells))
    return rows


def layout_problem(rows):
    if not rows:
        return "empty", None
    for pos, name, width, type_ in rows:
        if name is None or width is None or type_ is None:
            return "short_row", pos
        if not re.fullmatch(r"-?[0-9]+", width) or abs(int(width)) > 2147483647:
            return "bad_width", pos
        if int(width) < 0:
            return "negative_width", pos
        if type_ not in ("string", "numeric", "date"):
            return "unsupported_type", pos
        if name.lower() == "error":
            return "error_name", pos
    return None, None


def layout_fields(rows):
    out, begin = [], 0
    for _, name, width, type_ in rows:
        w = int(width)
        out.append((name, type_, begin, begin + w))
        begin += w
    return out
