"""Resend comparison on small deliveries built here (made up for the test)."""

from fixedcut.plans import hygiene


def test_resend_line_diff(spark):
    files = spark.createDataFrame(
        [(1, "A_1.dat", None), (2, "A_1.dat", 1), (3, "B_1.dat", None), (4, "B_1.dat", 3), (5, "C.dat", None)],
        "file_id bigint, file_name string, resend_of bigint",
    )
    lines = spark.createDataFrame(
        [
            (1, 1, "same"), (1, 2, "old two"), (1, 3, "gone"), (1, 3, "gone"),
            (2, 1, "same"), (2, 2, "new two"), (2, 4, "added"), (2, 4, "added"),
            (5, 1, "other file"),
        ],
        "file_id bigint, line_no bigint, data string",
    )
    got = sorted(tuple(r) for r in hygiene.resend_line_diff_of(files, lines).collect())
    # File 4 replaces file 3 and neither has lines: all counts are zero.
    assert got == [(2, 1, 1, 1, 1, 1), (4, 3, 0, 0, 0, 0)]


def test_latest_delivery_breaks_ties_by_file_id(spark):
    from datetime import datetime

    t1, t2 = datetime(2026, 1, 2, 3, 0), datetime(2026, 1, 5, 3, 0)
    files = spark.createDataFrame(
        [(1, "A.dat", t1), (2, "A.dat", t2), (3, "A.dat", t2), (4, "B.dat", t1), (5, "a.dat", t1)],
        "file_id bigint, file_name string, received_at timestamp",
    )
    got = sorted(tuple(r) for r in hygiene.latest_delivery_of(files).collect())
    assert got == [("A.dat", 3, 2), ("B.dat", 4, 0), ("a.dat", 5, 0)]
