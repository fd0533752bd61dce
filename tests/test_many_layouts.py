"""Jobs over all files give the same results when most layouts no longer fit
on the driver and meet their lines as data instead."""

import os

import pytest

from fixedcut.plans import layout, multi
from fixedcut.sources.feeds import FeedTables


def result(job, spark, folder):
    return sorted(map(tuple, job(spark, folder).collect()), key=str)


def test_more_fields_than_one_job_compiles(spark, tmp_path):
    """Over 200,000 fields in one landing area, made up for the test."""
    bodies = spark.range(2001).selectExpr(
        "id as layout_id", "concat('wide', id) as layout", "1 as version",
        "repeat('n,2,numeric\\n', 100) as body",
    )
    files = spark.createDataFrame([(1, 0), (2, 2000)], "file_id long, layout_id long")
    lines = spark.createDataFrame([(1, 1, "1 2 "), (2, 1, "1 x "), (2, 2, "12")], "file_id long, line_no long, data string")
    for name, table in {"layout_files": bodies, "feed_files": files, "feed_lines": lines}.items():
        table.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    status = multi.line_status(FeedTables(spark, str(tmp_path))).select("file_id", "line_no", "Error").collect()
    assert sorted(map(tuple, status)) == [(1, 1, "Error"), (2, 1, "Error, n  x not a String Decimal"), (2, 2, "Error")]
