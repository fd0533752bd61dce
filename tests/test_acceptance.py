"""Whole-file checks, relayed files and rejects over resends, on built rows."""

from datetime import datetime

import pytest

from fixedcut.operators.tables import read_current
from fixedcut.plans import acceptance, hygiene
from fixedcut.sources.feeds import FeedTables

LAYOUTS = [
    (1, "stock", 1, "item,4,string\ncount,4,numeric\n"),
    (2, "stock", 2, "item,4,string\ncount,4,numeric\nbin,3,string\n"),
    (3, "bad", 1, "item,4,colour\n"),
]
GOOD, WRONG, WIDE = "nut   12", "nut   1x", "nut   12a1 "


def tables_of(spark, files, lines):
    """files: (file_id, file_name, layout_id, day of arrival, declared_lines);
    lines: file_id to its lines, the first of which arrives twice."""
    tables = FeedTables(spark, "")
    tables.layout_files = spark.createDataFrame(LAYOUTS, "layout_id bigint, layout string, version int, body string")
    tables.files = spark.createDataFrame(
        [(i, name, lid, datetime(2026, 1, day), n) for i, name, lid, day, n in files],
        "file_id bigint, file_name string, layout_id bigint, received_at timestamp, declared_lines bigint",
    )
    rows = [(i, no, text) for i, texts in lines.items() for no, text in enumerate(texts, start=1)]
    tables.lines = spark.createDataFrame(
        rows + [r for r in rows if r[1] == 1], "file_id bigint, line_no bigint, data string"
    )
    return tables


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_drift(spark):
    files = [(i, f"f{i}", lid, 1, None) for i, lid in ((1, 1), (2, 1), (3, 1), (4, 3), (5, 1), (6, 1))]
    lines = {
        1: ["\ufeffHDR", GOOD, GOOD, WRONG, WRONG, " ", "TRL000000004"],
        2: [WIDE, WIDE, GOOD],
        3: [WRONG, WRONG, GOOD],
        4: [GOOD],
        5: ["HDR", ""],
        6: [GOOD, WIDE],
    }
    got = rows_of(acceptance.layout_drift_of(tables_of(spark, files, lines)).drop("area"))
    assert got == [
        (1, 1, 4, 8, 8, 0, False),
        (2, 1, 3, 8, 11, 0, True),
        (3, 1, 3, 8, 8, 1, True),
        (6, 1, 2, 8, 11, 0, True),
    ]


def test_only_files_without_problems_load(spark, workdir):
    files = [(1, "a", 1, 1, 4), (2, "b", None, 1, 9), (3, "c", 1, 1, None), (4, "d", 2, 1, None), (5, "e", 3, 1, 1)]
    lines = {
        1: ["HDR", GOOD, WRONG, "TRL000000002"],
        2: [GOOD],
        3: ["HDR", GOOD, "TRL000000007"],
        5: [GOOD],
    }
    got = rows_of(acceptance.load_accepted_to(tables_of(spark, files, lines), workdir))
    assert got == [
        (1, True, [], 1, 1),
        (2, False, ["layout", "manifest"], None, None),
        (3, False, ["trailer"], None, None),
        (4, True, [], 0, 0),
        (5, False, ["layout"], None, None),
    ]
    assert spark.read.csv(f"{workdir}/stock_v1", header=True).count() == 1


def test_relayed_files_follow_their_lines(spark, workdir):
    files = [(1, "a", 1, 1, None), (2, "a", 1, 2, None), (3, "b", None, 1, None), (4, "c", 2, 1, None), (5, "d", 1, 1, None)]
    lines = {1: [GOOD], 2: ["HDR", WIDE, WIDE], 3: [GOOD, WRONG], 4: ["abc"]}
    got = rows_of(
        acceptance.convert_relayed_to(tables_of(spark, files, lines), workdir),
        "file_id", "layout_id", "status", "used_layout_id", "valid_lines", "rejected_lines",
    )
    assert got == [
        (1, 1, "superseded", None, None, None),
        (2, 1, "converted", 2, 3, 0),
        (3, None, "converted", 1, 1, 1),
        (4, 2, "held", None, None, None),
        (5, 1, "held", None, None, None),
    ]


@pytest.mark.parametrize("runs", [[(1, 2, 3, 4)], [(3,), (1, 4), (2,), (2,)]])
def test_rejects_follow_resends(spark, workdir, runs):
    files = [(1, "a", 1, 1, None), (2, "a", 1, 2, None), (3, "a", 3, 3, None), (4, "b", 1, 1, None)]
    lines = {1: [WRONG, WRONG, GOOD, WRONG], 2: [GOOD, WRONG, WRONG], 3: [GOOD], 4: [GOOD, WRONG]}
    seen = []
    for run in runs:
        seen += run
        part = tables_of(spark, [f for f in files if f[0] in seen], {i: lines[i] for i in seen})
        table = acceptance.update_rejects(part, workdir)
    error = "Error, count  1x not a String Decimal"
    assert rows_of(table) == [
        ("a", 1, 1, 2, "corrected", None),
        ("a", 2, 2, 2, "open", error),
        ("a", 3, 1, 2, "open", error),
        ("a", 4, 1, 2, "withdrawn", None),
        ("b", 2, 1, 4, "open", error),
    ]


def test_one_count_of_lines_serves_every_file_check(spark):
    lines = {1: ["\ufeffHDR of the day", GOOD, "TRL000000001 and more"], 2: [GOOD]}
    ends = hygiene.file_ends(tables_of(spark, [(1, "a", 1, 1, None)], lines).lines)
    assert rows_of(ends, "file_id", "n_lines", "last_no", "first", "last") == [
        (1, 3, 3, "\ufeffHDR of the da", "TRL000000001 a"),
        (2, 1, 1, GOOD, GOOD),
    ]
    assert rows_of(hygiene.trailer_counts(ends)) == [(1, 1, 1, True)]
