"""Jobs on named layouts and their reports, each row against a plain-Python
conversion of every line."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import brute
import pytest

from fixedcut.plans import cards, convert, multi
from fixedcut.sources.feeds import FeedTables


def plain(row):
    """A row in which NaN equals itself."""
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def landing(spark, sf01):
    tables = FeedTables(spark, sf01)
    layouts, names = {}, {}
    for r in tables.layout_files.collect():
        rows = brute.parse_layout(r.body)
        names[r.layout, r.version] = r.layout_id
        if brute.layout_problem(rows)[0] is None:
            layouts[r.layout_id] = brute.layout_fields(rows)
    files = {r.file_id: r for r in tables.files.collect()}
    return sf01, tables, layouts, names, files, tables.lines.collect()


@pytest.mark.parametrize("job,name", [
    (convert.convert_acct_master_v2, ("acct_master", 2)),
    (convert.convert_census_wide, ("census_wide", 1)),
    (convert.convert_zero_width, ("zero_width", 1)),
], ids=["acct_master", "census_wide", "zero_width"])
def test_conversions(spark, landing, job, name):
    folder, _, layouts, names, files, lines = landing
    wanted = Counter()
    for line in lines:
        if files[line.file_id].layout_id == names[name]:
            _, failed, values = brute.convert_line(line.data, layouts[names[name]])
            wanted.update([plain(values)] if not failed else [])
    found = job(spark, folder)
    assert wanted and Counter(map(plain, found.collect())) == wanted
    assert found.columns == [field for field, *_ in layouts[names[name]]]


def test_latest_deliveries(spark, landing):
    folder, _, layouts, names, files, lines = landing
    card, standing = names["card_txn", 1], {}
    for f in files.values():
        if f.file_name not in standing or (f.received_at, f.file_id) > standing[f.file_name]:
            standing[f.file_name] = (f.received_at, f.file_id)
    standing = {file_id for _, file_id in standing.values() if files[file_id].layout_id == card}
    wanted = set()
    for line in lines:
        if line.file_id in standing:
            _, failed, values = brute.convert_line(line.data, layouts[card])
            wanted |= set() if failed else {(line.file_id, line.line_no, *plain(values))}
    found = [plain(r) for r in cards.convert_latest_deliveries_only(spark, folder).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted


def test_reject_reports(spark, landing):
    folder, _, layouts, _, files, lines = landing
    fields, weeks = defaultdict(list), Counter()
    for line in lines:
        f = files[line.file_id]
        if f.layout_id not in layouts:
            continue
        week = f.business_date - timedelta(f.business_date.weekday())
        weeks[f.layout_id, week, "lines"] += 1
        weeks[f.layout_id, week, "rejected"] += brute.convert_line(line.data, layouts[f.layout_id])[1] > 0
        for position, field in enumerate(layouts[f.layout_id], 1):
            if field[1] != "string" and brute.convert_line(line.data, [field])[1]:
                fields[(f.layout_id, position, *field[:2])].append((line.file_id, line.line_no, brute.text_of(line.data, *field[2:])))
    wanted = {(*key, len(x), len({y[:2] for y in x}), len({y[2] for y in x})) for key, x in fields.items()}
    found = [tuple(r) for r in multi.reject_summary_by_field(spark, folder).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted
    trend = multi.reject_trend_by_layout_week(spark, folder).collect()
    assert len(trend) == len({key[:2] for key in weeks})
    for r in trend:
        n, rejected = weeks[r.layout_id, r.week, "lines"], weeks[r.layout_id, r.week, "rejected"]
        assert (r.lines, r.rejected, r.reject_rate) == (n, rejected, pytest.approx(rejected / n))
