"""Conversion jobs against a line-by-line Python statement of the rules."""

import math
import os
from collections import Counter, defaultdict

import pytest

import brute
from fixedcut.plans import convert, multi
from fixedcut.sources.feeds import FeedTables


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    t = FeedTables(spark, folder)
    layouts = {}
    problems = {}
    meta = {}
    for r in t.layout_files.collect():
        rows = brute.parse_layout(r.body)
        problems[r.layout_id] = brute.layout_problem(rows)
        meta[r.layout_id] = (r.layout, r.version)
        if problems[r.layout_id][0] is None:
            layouts[r.layout_id] = brute.layout_fields(rows)
    files = {r.file_id: r for r in t.files.collect()}
    lines = [(r.file_id, r.line_no, r.data) for r in t.lines.collect()]
    return dict(folder=folder, tables=t, layouts=layouts, problems=problems, meta=meta, files=files, lines=lines)


def test_validate_layouts_on_tables(spark, feed):
    got = {r.layout_id: (r.problem, r.position) for r in multi.validate_layouts(feed["tables"].layout_files).collect()}
    assert got == feed["problems"]


def _expected_status(feed, distinct=False):
    out = Counter()
    seen = set()
    for fid, no, data in feed["lines"]:
        lid = feed["files"][fid].layout_id
        if lid not in feed["layouts"]:
            continue
        if distinct:
            if (fid, no) in seen:
                continue
            seen.add((fid, no))
        err, cnt, _ = brute.convert_line(data, feed["layouts"][lid])
        out[(fid, no, lid, err, cnt)] += 1
    return out


def test_line_status_all_layouts(spark, feed):
    got = Counter(
        (r.file_id, r.line_no, r.layout_id, r.Error, r.error_count)
        for r in multi.line_status(feed["tables"]).collect()
    )
    assert got == _expected_status(feed)


def test_typed_card_txn_records(spark, feed):
    lid = next(k for k, v in feed["meta"].items() if v == ("card_txn", 1))
    fields = feed["layouts"][lid]
    exp = Counter()
    for fid, no, data in feed["lines"]:
        if feed["files"][fid].layout_id == lid:
            err, _, vals = brute.convert_line(data, fields)
            exp[(fid, no, err, *map(_norm, vals))] += 1
    got = Counter(tuple(_norm(v) for v in r) for r in convert.typed_card_txn_records(spark, feed["folder"]).collect())
    assert got == exp


def test_field_error_details(spark, feed):
    exp = Counter()
    for fid, no, data in feed["lines"]:
        lid = feed["files"][fid].layout_id
        if lid not in feed["layouts"]:
            continue
        for pos, (name, type_, b, e) in enumerate(feed["layouts"][lid], start=1):
            err, cnt, _ = brute.convert_line(data, [(name, type_, b, e)])
            if cnt:
                exp[(fid, no, lid, pos, name, type_, brute.text_of(data, b, e), err[len("Error, "):])] += 1
    got = Counter(tuple(r) for r in multi.field_error_details(spark, feed["folder"]).collect())
    assert got == exp


def test_field_quality_profile(spark, feed):
    stats = defaultdict(lambda: dict(lines=0, nulls=0, errors=0, values=set(), lens=[]))
    seen = set()
    for fid, no, data in feed["lines"]:
        lid = feed["files"][fid].layout_id
        if lid not in feed["layouts"] or (fid, no) in seen:
            continue
        seen.add((fid, no))
        for pos, (name, type_, b, e) in enumerate(feed["layouts"][lid], start=1):
            s = stats[(lid, pos, name, type_)]
            text = brute.text_of(data, b, e)
            _, cnt, vals = brute.convert_line(data, [(name, type_, b, e)])
            s["lines"] += 1
            s["nulls"] += text is None
            s["errors"] += cnt
            if not cnt and vals[0] is not None:
                v = vals[0]
                s["values"].add("nan" if isinstance(v, float) and math.isnan(v) else v)
            if text is not None:
                s["lens"].append(len(text))
    exp = {
        k: (s["lines"], s["nulls"], s["errors"], len(s["values"]),
            min(s["lens"]) if s["lens"] else None, max(s["lens"]) if s["lens"] else None)
        for k, s in stats.items()
    }
    got = {
        (r.layout_id, r.position, r.name, r.type): (r.lines, r.nulls, r.errors, r.distinct_values, r.min_chars, r.max_chars)
        for r in multi.field_quality_profile(spark, feed["folder"]).collect()
    }
    assert got == exp
    approx = {(r.layout_id, r.position): r.approx_distinct for r in multi.approx_distinct_per_field(spark, feed["folder"]).collect()}
    for (lid, pos, _, _), v in exp.items():
        a = approx[(lid, pos)]
        assert (a == 0) if v[3] == 0 else abs(a - v[3]) <= 0.15 * v[3]


def test_convert_every_feed_counts(spark, feed):
    status = _expected_status(feed)
    per_file = defaultdict(lambda: [0, 0])
    for (fid, _, _, err, _), n in status.items():
        per_file[fid][0 if err == "Error" else 1] += n
    exp = {}
    for fid, f in feed["files"].items():
        ok = f.layout_id in feed["layouts"]
        exp[fid] = (f.layout_id, ok, *(per_file[fid] if ok else (None, None)))
    got = {r.file_id: (r.layout_id, r.converted, r.valid_lines, r.rejected_lines)
           for r in multi.convert_every_feed(spark, feed["folder"]).collect()}
    assert got == exp


def test_convert_every_feed_writes_one_folder_pair_per_valid_layout(spark, feed, tmp_path):
    out = str(tmp_path / "every")
    report = multi.convert_every_feed_to(spark, feed["tables"], out).collect()
    valid_by_layout = Counter()
    for r in report:
        if r.converted:
            valid_by_layout[r.layout_id] += r.valid_lines
    for lid in feed["layouts"]:
        layout, version = feed["meta"][lid]
        folder = os.path.join(out, f"{layout}_v{version}")
        assert os.path.isdir(folder) and os.path.isdir(folder + "_err")
        assert convert.read_back_count(spark, folder) == valid_by_layout[lid]
    invalid = {f"{feed['meta'][k][0]}_v{feed['meta'][k][1]}" for k in feed["problems"] if k not in feed["layouts"]}
    assert not any(os.path.exists(os.path.join(out, name)) for name in invalid)


def _layout_id(feed, name, version):
    return next(k for k, v in feed["meta"].items() if v == (name, version))


def _valid_records(feed, ids, distinct=False):
    """(file_id, line_no, layout_id, {field: value}) of valid lines."""
    seen = set()
    for fid, no, data in feed["lines"]:
        lid = feed["files"][fid].layout_id
        if lid not in ids:
            continue
        if distinct:
            if (fid, no) in seen:
                continue
            seen.add((fid, no))
        fields = feed["layouts"][lid]
        err, _, vals = brute.convert_line(data, fields)
        if err == "Error":
            yield fid, no, lid, dict(zip([f[0] for f in fields], vals))


def test_card_txn_daily_totals_and_quantiles(spark, feed):
    from fixedcut.plans import cards

    ids = {_layout_id(feed, "card_txn", 1), _layout_id(feed, "card_txn", 2)}
    groups = defaultdict(list)
    by_currency = defaultdict(list)
    for _, _, _, rec in _valid_records(feed, ids, distinct=True):
        a = rec["amount"]
        if a is None or math.isnan(a) or math.isinf(a):
            continue
        groups[(rec["txn_date"], rec["currency"])].append(a)
        by_currency[rec["currency"]].append(a)
    got = {(r.txn_date, r.currency): r for r in cards.card_txn_daily_totals(spark, feed["folder"]).collect()}
    assert set(got) == set(groups)
    for k, amounts in groups.items():
        r = got[k]
        assert r.txns == len(amounts) and r.max_amount == max(amounts)
        assert r.total_amount == pytest.approx(sum(amounts), rel=1e-9, abs=1e-6)
    quant = {r.currency: r for r in cards.approx_amount_quantiles(spark, feed["folder"]).collect()}
    assert set(quant) == set(by_currency)
    for cur, amounts in by_currency.items():
        amounts.sort()
        n = len(amounts)
        r = quant[cur]
        assert r.txns == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(amounts) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_misaligned_lines(spark, feed):
    exp = {}
    seen = set()
    pad = brute.PAD
    for fid, no, data in feed["lines"]:
        lid = feed["files"][fid].layout_id
        if lid not in feed["layouts"] or (fid, no) in seen:
            continue
        seen.add((fid, no))
        w = max((f[3] for f in feed["layouts"][lid]), default=0)
        row = exp.setdefault(fid, [lid, w, 0, 0, 0, 0])
        row[2] += 1
        row[3] += len(data) < w
        row[4] += len(data) > w
        row[5] += data[w:].strip(pad) != ""
    got = {r.file_id: list(r)[1:] for r in multi.misaligned_lines(spark, feed["folder"]).collect()}
    assert got == exp


def test_sender_reports(spark, feed):
    from datetime import datetime, timedelta, timezone

    status = _expected_status(feed)
    per_file = defaultdict(lambda: [0, 0])
    for (fid, _, _, err, _), n in status.items():
        per_file[fid][0] += n
        per_file[fid][1] += n * (err != "Error")
    day = defaultdict(lambda: [0, 0, 0])
    sender = defaultdict(lambda: [0] * 7)
    for fid, f in feed["files"].items():
        ok = f.layout_id in feed["layouts"]
        if ok:
            d = day[(f.sender, f.business_date)]
            d[0] += 1
            d[1] += per_file[fid][0]
            d[2] += per_file[fid][1]
        s = sender[f.sender]
        s[0] += 1
        due = datetime.combine(f.business_date + timedelta(days=3), datetime.min.time(), tzinfo=timezone.utc)
        received = f.received_at if f.received_at.tzinfo else f.received_at.replace(tzinfo=timezone.utc)
        s[1] += received >= due
        s[2] += f.resend_of is not None
        s[3] += f.layout_id is None
        s[4] += f.layout_id is not None and f.layout_id in feed["problems"] and feed["problems"][f.layout_id][0] is not None
        if ok:
            s[5] += per_file[fid][0]
            s[6] += per_file[fid][1]
    got_day = {(r.sender, r.business_date): (r.files, r.lines, r.rejected) for r in multi.reject_rate_by_sender_day(spark, feed["folder"]).collect()}
    assert got_day == {k: tuple(v) for k, v in day.items()}
    got_sender = {r.sender: (r.files, r.late_files, r.resends, r.no_layout, r.invalid_layout, r.lines, r.rejected)
                  for r in multi.sender_quality_scorecard(spark, feed["folder"]).collect()}
    assert got_sender == {k: tuple(v) for k, v in sender.items()}


def test_data_driven_path_gives_the_same_results(spark, feed, monkeypatch):
    from fixedcut.operators import records

    monkeypatch.setattr(records, "COMPILED_TOTAL_MAX", 0)
    test_line_status_all_layouts(spark, feed)
    test_field_error_details(spark, feed)
    test_field_quality_profile(spark, feed)
