"""Card files moved to the next layout version; small lines are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from fixedcut.operators.records import apply_layout
from fixedcut.plans.cards import migrate_card_txn_to_v2, migrate_lines, write_fixed_width
from fixedcut.plans.layout import LayoutError, find_layout_id, layout_from_rows, load_layout
from fixedcut.sources.feeds import FeedTables, lines_declaring

OLD = layout_from_rows([("boat", 6, "string"), ("tons", 4, "numeric")])
NEW = layout_from_rows([("tons", 6, "numeric"), ("port", 3, "string"), ("boat", 7, "string")], version=2)


def test_lines_move_and_stay_in_order(spark, tmp_path):
    rows = [(1, 1, "HDR1"), (1, 2, "Erna  12.5 and more"), (1, 2, "Erna  12.5 and more"), (1, 3, "Zoë"), (1, 4, "TRL000000002"), (2, 1, ""), (2, 2, "TRL   n/a"), (2, 3, "TRL000000001")]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no bigint, data string")
    moved = migrate_lines(lines, OLD, NEW)
    found = {(r.file_id, r.line_no): r.data for r in moved.collect()}
    assert found == {
        (1, 1): "HDR1", (1, 2): "  12.5   Erna   ", (1, 3): "         Zoë    ", (1, 4): "TRL000000002",
        (2, 1): " " * 16, (2, 2): "   n/a   TRL    ", (2, 3): "TRL000000001",
    }  # only the last line is a trailer, with or without a header
    assert moved.count() == 7
    for _ in range(2):
        write_fixed_width(moved, f"{tmp_path}/out")
    text = "".join(open(f"{tmp_path}/out/file_id=1/{p}").read() for p in sorted(os.listdir(f"{tmp_path}/out/file_id=1")) if p.startswith("part-"))
    assert text.splitlines() == [found[1, n] for n in range(1, 5)]
    with pytest.raises(LayoutError):
        migrate_lines(lines, NEW, OLD)


def test_fields_read_the_same_in_both_versions(spark, sf001):
    tables = FeedTables(spark, sf001)
    old, new = (load_layout(tables.layout_files, find_layout_id(tables.layout_files, "card_txn", v)) for v in (1, 2))
    keys, names = ["file_id", "line_no"], ["Error", *(f.name for f in old.fields)]
    lines = lines_declaring(tables.lines, tables.files, [old.layout_id], distinct=True)
    moved = migrate_card_txn_to_v2(spark, sf001)
    body = moved.where(~F.col("data").rlike("^\ufeff?(HDR|TRL)"))
    before = apply_layout(lines, old, keep=keys).join(body.select(*keys), keys, "left_semi").select(*keys, *names)
    after = apply_layout(body, new, keep=keys).select(*keys, *names)
    assert body.where(F.length("data") != new.record_width).count() == 0
    assert moved.count() == lines.count() and after.count() > 0
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
