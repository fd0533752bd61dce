"""Keyed-table merges on small rows built here, and reruns into one table."""

import os

from fixedcut.operators import tables as T
from fixedcut.plans import multi
from fixedcut.sources.feeds import FeedTables

SCHEMA = "k string, v string, day int, seq int"


def test_upsert_latest_keeps_the_winner_per_key(spark):
    current = spark.createDataFrame([("a", "old", 1, 1), ("b", "keep", 5, 1)], SCHEMA)
    # Key "h" stands for a hot key holding most rows; the late "a" row is older.
    updates = spark.createDataFrame(
        [("h", f"v{i}", i % 7, i) for i in range(500)] + [("a", "new", 2, 1), ("a", "late", 0, 9), (None, "n", 1, 1)],
        SCHEMA,
    )
    got = {r.k: (r.v, r.day, r.seq) for r in T.upsert_latest(current, updates, ["k"], ["day", "seq"]).collect()}
    assert got == {"a": ("new", 2, 1), "b": ("keep", 5, 1), "h": ("v496", 6, 496), None: ("n", 1, 1)}
    again = T.upsert_latest(T.upsert_latest(current, updates, ["k"], ["day", "seq"]), updates, ["k"], ["day", "seq"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(
        map(tuple, T.upsert_latest(current, updates, ["k"], ["day", "seq"]).collect()), key=str
    )


def test_replace_keys_and_insert_new_keys(spark):
    current = spark.createDataFrame([("a", "1", 1, 1), ("a", "2", 1, 2), ("b", "3", 1, 1)], SCHEMA)
    updates = spark.createDataFrame([("a", "9", 2, 1)], SCHEMA)
    assert sorted(r.v for r in T.replace_keys(current, updates, ["k"]).collect()) == ["3", "9"]
    fresh = spark.createDataFrame([("a", "x", 1, 1), ("c", "y", 1, 1), ("c", "y", 1, 1)], SCHEMA)
    assert [r.k for r in T.insert_new_keys(current, fresh, ["k"]).collect()] == ["c"]


def test_snapshots(spark, workdir):
    path = os.path.join(workdir, "t")
    assert T.read_current(spark, path, SCHEMA).count() == 0
    T.write_snapshot(spark.createDataFrame([("a", "1", 1, 1)], SCHEMA), path)
    T.write_snapshot(spark.createDataFrame([("a", "2", 1, 1), ("b", "3", 1, 1)], SCHEMA), path)
    assert T.snapshot_versions(spark, path) == [1, 2]
    assert T.read_current(spark, path, SCHEMA).count() == 2


def test_quarantine_rerun_replaces_rows(spark, sf01, workdir):
    tables = FeedTables(spark, sf01)
    path = os.path.join(workdir, "quarantine")
    first = multi.quarantine_rejects(spark, tables, path).count()
    second = multi.quarantine_rejects(spark, tables, path)
    assert second.count() == first
    assert second.select("file_id", "line_no").distinct().count() == first
