"""Layouts of a made-up harbour feed: a sound one, and one per fault."""

import pytest

from fixedcut.plans import layout as L

MOORINGS = 'berth,4,string\narrived,8,date\ntons,6,numeric\n"cargo, main",12,string\nnote,0,string\npilot,3,string'
# layout body: (its first problem, the row that has it)
FAULTS = {
    "": ("empty", None),
    "\r\n \t\n": ("empty", None),
    "berth,4,string\ntons": ("short_row", 2),
    "berth,,string": ("short_row", 1),
    "field,chars,kind\nberth,4,string": ("bad_width", 1),
    "berth,4 ,string": ("bad_width", 1),
    "berth,4.0,string": ("bad_width", 1),
    "berth,3000000000,string": ("bad_width", 1),
    "berth,4,string\ntons,-6,numeric\npilot,x,string": ("negative_width", 2),
    "berth,4,text": ("unsupported_type", 1),
    "tons,6,Numeric": ("unsupported_type", 1),
    "berth,4,string\n\neRRoR,2,string": ("error_name", 2),
}


@pytest.fixture()
def layouts(spark):
    bodies = [MOORINGS, *FAULTS]
    rows = [(i, "harbour", i, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "layout_id bigint, layout string, version int, body string")


def test_cells_are_kept_as_written(spark):
    body = ' berth , 4,string,quayside\r\n\r\n"a ""b""", ,\r\n'
    table = spark.createDataFrame([(5, body)], "layout_id bigint, body string")
    rows = [tuple(r) for r in L.read_layout(table).orderBy("position").collect()]
    assert rows[0] == (5, 1, " berth ", " 4", "string")
    assert len(rows) == 2 and rows[1][:2] == (5, 2) and rows[1][3:] == (" ", None)


def test_the_first_problem_of_each_layout(layouts):
    found = {r.layout_id: (r.valid, r.problem, r.position) for r in L.validate_layouts(layouts).collect()}
    assert found.pop(0) == (True, None, None)
    assert found == {i: (False, *fault) for i, fault in enumerate(FAULTS.values(), 1)}


def test_fields_follow_each_other(layouts):
    fields = L.layout_offsets(layouts).orderBy("position").collect()
    widths = [4, 8, 6, 12, 0, 3]
    assert [(f.layout_id, f.width, f.begin, f.end) for f in fields] == [
        (0, w, sum(widths[:i]), sum(widths[: i + 1])) for i, w in enumerate(widths)
    ]
    assert fields[3].name == "cargo, main"


def test_loading_names_the_problem(layouts):
    assert L.load_layout(layouts, 0).record_width == 33
    for i, (problem, _) in enumerate(FAULTS.values(), 1):
        with pytest.raises(L.LayoutError, match=problem):
            L.load_layout(layouts, i)


def test_layouts_defined_in_code():
    made = L.layout_from_rows([("berth", "4", "string"), ("note", 0, "date"), ("tons", 6, "numeric")])
    assert [(f.begin, f.end) for f in made.fields] == [(0, 4), (4, 4), (4, 10)]
    for row in (("berth", "four", "string"), ("berth", "4", "text"), ("error", 4, "string"), ("berth", -1, "string"), ("berth", 4)):
        with pytest.raises(L.LayoutError):
            L.layout_from_rows([row])


def test_widths_beyond_any_text_do_not_stop_other_layouts(spark):
    bodies = ["\n".join(["hold,2000000000,string"] * 3), "berth,3,string"]
    rows = [(i, "harbour", i, body) for i, body in enumerate(bodies)]
    found = L.collect_layouts(spark.createDataFrame(rows, "layout_id bigint, layout string, version int, body string"))
    assert [(f.begin, f.end) for f in found[0].fields] == [(0, 2 * 10**9), (2 * 10**9, 2**31 - 1), (2**31 - 1, 2**31 - 1)]
    assert found[1].record_width == 3
