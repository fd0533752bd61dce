"""The hygiene reports against plain SQL run by DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from fixedcut.plans import fields, hygiene, roundtrip

CASES = [
    ("line_inventory", hygiene.line_inventory, hygiene.LINE_INVENTORY_SQL),
    ("manifest_reconciliation", hygiene.manifest_reconciliation, hygiene.MANIFEST_RECONCILIATION_SQL),
    ("trailer_count_check", hygiene.trailer_count_check, hygiene.TRAILER_COUNT_CHECK_SQL),
    ("duplicate_line_report", hygiene.duplicate_line_report, hygiene.DUPLICATE_LINE_REPORT_SQL),
    ("latest_delivery_per_file_name", hygiene.latest_delivery_per_file_name, hygiene.LATEST_DELIVERY_SQL),
    ("slice_field", fields.slice_field, fields.SLICE_FIELD_SQL),
    ("resend_line_diff", hygiene.resend_line_diff, hygiene.RESEND_LINE_DIFF_SQL),
    ("dedupe_reingested_lines", fields.dedupe_reingested_lines, fields.DEDUPE_REINGESTED_LINES_SQL),
    ("string_field", fields.string_field_report, fields.STRING_FIELD_SQL),
    ("date_field", fields.date_field_report, fields.DATE_FIELD_SQL),
    ("document_prefix_slice", fields.document_prefix_slice, fields.DOCUMENT_PREFIX_SLICE_SQL),
    ("csv_roundtrip_orders", roundtrip.csv_roundtrip_orders, roundtrip.CSV_ROUNDTRIP_ORDERS_SQL),
    ("documents_delimited_roundtrip", roundtrip.documents_delimited_roundtrip,
     roundtrip.DOCUMENTS_DELIMITED_ROUNDTRIP_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("feed_lines", "feed_files", "layout_files", "extract_files", "orders", "documents"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    res = con.execute(sql)
    return [c[0] for c in res.description], sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder_name, name, job, sql):
    folder = os.path.join(data_root, folder_name)
    df = job(spark, folder)
    cols, want = _duck(folder, sql)
    assert df.columns == cols
    assert sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr) == want
