"""Plan shape: records never pass through Python, the line path does not
shuffle, and scans read only the columns and rows they need."""

import pytest

from fixedcut.plans import convert, hygiene, multi
from fixedcut.sources.feeds import FeedTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _only_spread_exchange(plan):
    # The one allowed exchange spreads an under-partitioned line scan over
    # the cores; the conversion itself never shuffles.
    exchanges = plan.count("Exchange hashpartitioning")
    return exchanges == 0 or (exchanges == 1 and "hashpartitioning(file_id#" in plan and ", line_no#" in plan)


def test_conversion_plan(spark, sf01):
    plan = _plan(convert.typed_card_txn_records(spark, sf01))
    assert not any(n in plan for n in PYTHON_NODES)
    assert _only_spread_exchange(plan)
    assert "layout_id:bigint" in plan and "file_name" not in plan
    assert "EqualTo(layout_id," in plan


@pytest.mark.parametrize("job", [multi.field_error_details, multi.field_quality_profile,
                                 multi.reject_rate_by_sender_day, hygiene.line_inventory])
def test_reports_stay_on_the_jvm(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert not any(n in plan for n in PYTHON_NODES)


def test_line_status_has_no_shuffle(spark, sf01):
    plan = _plan(multi.line_status(FeedTables(spark, sf01)))
    assert _only_spread_exchange(plan)


def _nodes(plan):
    out = [plan]
    children = plan.children()
    for i in range(children.size()):
        out += _nodes(children.apply(i))
    return out


def test_filters_on_converted_fields_stay_above_the_join(spark, sf01):
    df = convert.typed_card_txn_records(spark, sf01).where("Error = 'Error'")
    plan = df._jdf.queryExecution().optimizedPlan()
    joins = [n for n in _nodes(plan) if n.nodeName() == "Join"]
    assert joins
    below = [n for j in joins for n in _nodes(j) if n.nodeName() == "Filter"]
    assert not any("concat_ws" in f.condition().toString() for f in below)


def test_line_scan_is_bounded_by_the_declaring_files(spark, sf01):
    # The file_id range of the layout's files reaches the Parquet scan of
    # the lines, where row-group statistics can skip other files' lines.
    plan = _plan(convert.typed_card_txn_records(spark, sf01))
    line_scan = next(l for l in plan.splitlines() if "FileScan" in l and "feed_lines" in l)
    assert "GreaterThanOrEqual(file_id," in line_scan and "LessThanOrEqual(file_id," in line_scan


def cuts(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("substring(")


def test_a_field_is_cut_once_however_many_layouts_there_are(spark, sf001):
    tables = FeedTables(spark, sf001)
    assert 0 < cuts(multi.line_status(tables)) <= 4
    assert 0 < cuts(multi.field_observations(tables)) <= 4


def groupings(df):
    """The columns by which each aggregate of a plan groups."""
    plan = df._jdf.queryExecution().optimizedPlan()
    found = [n.groupingExpressions().mkString(" ") for n in _nodes(plan) if n.nodeName() == "Aggregate"]
    return [{column.split("#")[0] for column in keys.split()} for keys in found]


def test_profiles_group_fields_by_their_ids_alone(spark, sf001):
    found = groupings(multi.field_quality_profile(spark, sf001))
    assert {"layout_id", "position", "value", "failed"} in found and not any("name" in keys for keys in found)


def test_sketches_need_no_search_for_copies(spark, sf001):
    assert not any("data" in keys for keys in groupings(multi.approx_distinct_per_field(spark, sf001)))
