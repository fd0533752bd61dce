"""A plain-Python reading of pipe-delimited extract bodies, used by the tests
as an independent statement of the parsing rules."""


def parse_body(body: str, sep: str = "|", width: int = 5):
    records, cur, val = [], [], []
    quoted = False
    i, n = 0, len(body)
    while i < n:
        c = body[i]
        if quoted:
            if c == "\\" and i + 1 < n and body[i + 1] == '"':
                val.append('"')
                i += 2
                continue
            if c == '"':
                quoted = False
            else:
                val.append(c)
            i += 1
            continue
        if c == '"' and not val:
            quoted = True
        elif c == sep:
            cur.append("".join(val))
            val = []
        elif c == "\r" and i + 1 < n and body[i + 1] == "\n":
            pass
        elif c == "\n":
            cur.append("".join(val))
            records.append(cur)
            cur, val = [], []
        else:
            val.append(c)
        i += 1
    if val or cur:
        cur.append("".join(val))
        records.append(cur)
    records = [r for r in records if r != [""]]
    rows = []
    for r in records[1:]:
        cells = [v if v != "" else None for v in r[:width]]
        rows.append(tuple(cells + [None] * (width - len(cells))))
    return rows
