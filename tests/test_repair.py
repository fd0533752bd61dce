"""Repairs of rejected lines against brute force, and on planted faults."""

import random
import re
from collections import defaultdict

import pytest
from brute import NUMBER, PAD, date_of, text_of
from pyspark.sql import functions as F

from fixedcut.operators.tables import read_current
from fixedcut.plans import multi, repair
from fixedcut.plans.layout import collect_layouts
from fixedcut.sources.feeds import FeedTables
from fixedcut.sources.io import scratch_dir


def fails(text, kind):
    if text is None or kind == "string":
        return False
    return not NUMBER.match(text) if kind == "numeric" else date_of(text) is None


@pytest.fixture(scope="module")
def landing(spark, sf01):
    """The landing area, its layouts, and its rejects in a kept quarantine."""
    tables = FeedTables(spark, sf01)
    quarantine = scratch_dir(spark, "quarantine")
    multi.quarantine_rejects(spark, tables, quarantine)
    rejects = read_current(spark, quarantine, multi.QUARANTINE_SCHEMA)
    return tables, collect_layouts(tables.layout_files), quarantine, rejects.collect()


def readings(line, layout):
    """Texts of every reading with one widened field in which no field fails."""
    extra = max(1, len(line.rstrip(PAD)) - layout.record_width)
    found = []
    for wide in layout.fields:
        texts = []
        for f in layout.fields:
            begin = f.begin + extra * (f.position > wide.position)
            text = text_of(line, begin, f.end + extra * (f.position >= wide.position))
            if fails(text, f.type):
                break
            texts.append(text)
        else:
            found.append(texts)
    return found


def valid_output(spark, folder):
    return spark.read.text(f"{folder}/*/*.csv").count() if folder else 0


def test_shifted_records(spark, landing, tmp_path):
    tables, layouts, quarantine, rejects = landing
    kept = scratch_dir(spark, "quarantine")
    read_current(spark, quarantine, multi.QUARANTINE_SCHEMA).write.parquet(f"{kept}/snapshot=00000001")
    found = {(r.file_id, r.line_no): r["values"] for r in repair.repair_shifted_to(tables, kept, str(tmp_path)).collect()}
    possible = {(r.file_id, r.line_no): readings(r.data, layouts[r.layout_id]) for r in rejects}
    assert found and set(found) == {key for key, texts in possible.items() if texts}
    assert all(texts in possible[key] for key, texts in found.items())
    # The restored records are in the output, and only they left the quarantine.
    headers = len(spark.read.format("binaryFile").load(f"{tmp_path}/*/*.csv").select("path").collect())
    assert valid_output(spark, tmp_path) - headers >= len(found)
    left = read_current(spark, kept, multi.QUARANTINE_SCHEMA)
    assert {(r.file_id, r.line_no) for r in left.collect()} == set(possible) - set(found)
    size = valid_output(spark, tmp_path)
    assert repair.repair_shifted_to(tables, kept, str(tmp_path)).count() == 0
    assert valid_output(spark, tmp_path) == size


def test_planted_shifts_are_undone(spark, landing):
    """One space behind a field of one valid line in ten, made up for the test."""
    tables, layouts, _, _ = landing
    draw, planted, lines = random.Random(5), {}, []
    for r in multi.line_status(tables, distinct=True).where("Error = 'Error'").select("file_id", "line_no", "layout_id", "data").collect():
        data, layout = r.data, layouts[r.layout_id]
        if draw.random() < 0.1:
            place = draw.choice(layout.fields).end
            planted[r.file_id, r.line_no] = [text_of(data, f.begin, f.end) for f in layout.fields]
            data = data[:place] + " " + data[place:]
        lines.append((r.file_id, r.line_no, data))
    given = spark.createDataFrame(lines, "file_id long, line_no long, data string")
    shifted = tables.holding(tables.files, given)
    rejected = multi.rejected_lines(shifted)
    wanted = {(r.file_id, r.line_no) for r in rejected.select("file_id", "line_no").collect()}
    found = {(r.file_id, r.line_no): r.texts for r in repair.repair_shifted_of(shifted, rejected).collect()}
    right = sum(found.get(key) == planted[key] for key in wanted)
    assert len(wanted) > 300 and right >= 0.9 * len(wanted)


def day_of(year, month, day):
    return date_of(f"{year}-{month}-{day}")


def test_dates_by_habit(spark, landing, tmp_path):
    tables, layouts, quarantine, rejects = landing
    senders = {r.file_id: r.sender for r in tables.files.select("file_id", "sender").collect()}
    failed, habits = [], defaultdict(set)
    for r in rejects:
        for f in layouts[r.layout_id].fields:
            text = text_of(r.data, f.begin, f.end)
            if not fails(text, f.type):
                continue
            plain = f.type == "date" and re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", text)
            last = f.type == "date" and re.fullmatch(r"([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})", text)
            orders = {}
            if last:
                a, _, b, year = last.groups()
                orders = {k: v for k, v in {"day": day_of(year, b, a), "month": day_of(year, a, b)}.items() if v}
                if len(orders) == 1:
                    habits[senders[r.file_id]].update(orders)
            failed.append((r, f, text, day_of(*plain.groups()) if plain else None, orders))
    rows, held = [], set()
    for r, f, text, value, orders in failed:
        if len(set(orders.values())) == 1:
            value = next(iter(orders.values()))
        elif orders and senders[r.file_id] is not None and len(habits[senders[r.file_id]]) == 1:
            value = orders[next(iter(habits[senders[r.file_id]]))]
        if value is None:
            held.add((r.file_id, r.line_no))
        rows.append((r.file_id, r.line_no, f.position, f.name, text, value, f.type))
    wanted = [(*row[:-1], row[:2] not in held) for row in rows if row[-1] == "date"]

    kept = scratch_dir(spark, "quarantine")
    read_current(spark, quarantine, multi.QUARANTINE_SCHEMA).write.parquet(f"{kept}/snapshot=00000001")
    found = [tuple(r) for r in repair.repair_dates_to(tables, kept, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert any(row[-1] for row in found) and not all(row[-2] for row in found)
    left = {(r.file_id, r.line_no) for r in read_current(spark, kept, multi.QUARANTINE_SCHEMA).collect()}
    assert left == held
    assert valid_output(spark, tmp_path) > len(rejects) - len(held)


def test_ambiguous_dates_need_a_habit(spark):
    """Dates made up for the test."""
    texts = ["2026/2/3", "2026/2/30", "13/02/2026", "02-13-2026", "5/5/2026", "3/4/2026", "3/4-2026", "3/4/26", None]
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(*repair.other_dates(F.col("t"))).collect()
    assert [tuple(r) for r in read] == [
        ("03/02/2026", None, None), (None, None, None), (None, "13/02/2026", None), (None, None, "13/02/2026"),
        (None, "05/05/2026", "05/05/2026"), (None, "03/04/2026", "04/03/2026"),
        (None, None, None), (None, None, None), (None, None, None),
    ]


def test_rejects_of_one_layout_are_read_by_every_core(spark, sf001):
    tables = FeedTables(spark, sf001)
    rejects = multi.rejected_lines(tables).where("layout_id = 101").coalesce(1)
    found = repair.repair_shifted_of(tables, rejects)
    places = found.select(F.spark_partition_id().alias("place")).distinct().count()
    assert found.count() > 3 and places > 1
