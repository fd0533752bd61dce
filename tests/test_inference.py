"""Layout identification by held-out accuracy; boundary proposals against
the declared layouts of files whose layout is known."""

import os
import re
from collections import Counter

from fixedcut.plans import inference
from fixedcut.plans.layout import layout_offsets
from fixedcut.sources.feeds import FeedTables


def test_identify_file_layout_held_out_accuracy(spark, data_root):
    tables = FeedTables(spark, os.path.join(data_root, "sf0.1"))
    unknown, check = inference.layout_predictions(tables, hold_out=True)
    rows = check.collect()
    hits = sum(r.layout_id == r.predicted_layout_id for r in rows)
    assert len(rows) >= 20 and hits / len(rows) >= 0.9
    got = unknown.collect()
    n_unknown = tables.files.where("layout_id IS NULL").count()
    assert len(got) == n_unknown
    assert all(0.0 <= r.confidence <= 1.0 for r in got)


def test_boundaries_find_declared_field_starts(spark, sf01):
    tables = FeedTables(spark, sf01)
    card = tables.files.where("layout_id = 101").select("file_id")
    lines = tables.lines.join(card, "file_id", "left_semi")
    proposed = inference.propose_fields(inference.position_profile(lines))
    rows = proposed.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_id, []).append(r)
    for fields in by_file.values():
        fields.sort(key=lambda r: r.field_no)
        assert fields[0].begin == 0
        assert all(a.end == b.begin and a.begin < a.end for a, b in zip(fields, fields[1:]))
    starts = {r.begin for r in layout_offsets(tables.layout_files).where("layout_id = 101").collect()}
    found = [len(starts & {r.begin for r in fs}) / len(starts) for fs in by_file.values()]
    assert sum(found) / len(found) >= 0.5


def test_boundary_far_into_the_line(spark):
    lines = spark.createDataFrame([(1, n, "A" * 700 + f"{n:05d}") for n in range(20)], "file_id long, line_no long, data string")
    proposed = inference.propose_fields(inference.position_profile(lines)).orderBy("field_no").collect()
    assert [(r.begin, r.end, r.type) for r in proposed] == [(0, 700, "string"), (700, 705, "numeric")]


def test_undeclared_file_without_lines_gets_a_prediction(spark, workdir):
    files = [(1, 10), (2, 20), (3, None)]
    lines = [(1, 1, "abc"), (2, 1, "123")]
    spark.createDataFrame(files, "file_id long, layout_id long").write.parquet(f"{workdir}/feed_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no long, data string").write.parquet(f"{workdir}/feed_lines.parquet")
    (row,) = inference.identify_file_layout(spark, workdir).collect()
    assert row.file_id == 3 and row.predicted_layout_id in (10, 20)


def test_profile_counts_each_position_without_grouping_texts(spark):
    texts = ["", "a1 -", "é²\U0001f642 x", "Z\t9", "٣4", None, "a1 -", "[`{@"]
    lines = [(n % 2, n, text) for n, text in enumerate(texts)]
    profile = inference.position_profile(spark.createDataFrame(lines, "file_id long, line_no long, data string"))
    wanted = Counter()
    for file_id, _, text in lines:
        for pos, c in enumerate(text or ""):
            wanted[file_id, pos, "9" if c in "0123456789" else "A" if c.isalpha() else " " if c == " " else "."] += 0.25
    assert {(r.file_id, r.pos, r.cls): r.share for r in profile.collect()} == wanted
    # Distinct texts would pile up in the memory of a task that groups by them.
    plan = profile._jdf.queryExecution().executedPlan().toString()
    keys = {re.sub(r"#.*", "", k.strip()) for found in re.findall(r"keys=\[([^\]]*)\]", plan) for k in found.split(",")}
    assert keys == {"file_id", "place"}
