"""Files held back by slips of form in their layout, against brute force."""

from collections import Counter

import pytest
from brute import PAD, convert_line, layout_fields, layout_problem, parse_layout

from fixedcut.plans import acceptance
from fixedcut.sources.feeds import FeedTables


def mended(rows):
    clean = [[None if c is None else c.strip(PAD) or None for c in cells] for _, *cells in rows]
    clean = [(name, width, kind and kind.lower()) for name, width, kind in clean]
    if clean and [c and c.lower() for c in clean[0]] == ["name", "width", "type"]:
        clean = clean[1:]
    return [(i, *cells) for i, cells in enumerate(clean, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mended_layouts_convert(spark, data_root, tmp_path, folder):
    tables = FeedTables(spark, f"{data_root}/{folder}")
    layouts = {r.layout_id: parse_layout(r.body) for r in tables.layout_files.collect()}
    faulty = {i: mended(rows) for i, rows in layouts.items() if layout_problem(rows)[0]}
    files = {r.file_id: r.layout_id for r in tables.files.collect() if r.layout_id in faulty}
    counts = Counter()
    for line in tables.lines.where(tables.lines.file_id.isin(list(files))).collect():
        rows = faulty[files[line.file_id]]
        if layout_problem(rows)[0] is None:
            counts[line.file_id, convert_line(line.data, layout_fields(rows))[0] == "Error"] += 1
    wanted = []
    for file_id, layout_id in files.items():
        problem = layout_problem(faulty[layout_id])[0]
        sums = (None, None) if problem else (counts[file_id, True], counts[file_id, False])
        wanted.append((file_id, layout_id, problem, *sums))
    found = [tuple(r) for r in acceptance.convert_mended_to(tables, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    if folder == "sf0.01":
        assert any(row[2] for row in found) and any(row[3] for row in found)
