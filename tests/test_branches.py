"""Branch extracts: parsing against a plain-Python reader, and the kept table."""

import random
from datetime import datetime

from delimited_reference import parse_body

from fixedcut.operators.tables import read_current
from fixedcut.plans import branches
from fixedcut.sources.feeds import FeedTables

SCHEMA = "file_id bigint, file_name string, sender string, received_at timestamp, body string"
HEADER = "branch_code|branch_name|city|opened_on|manager_note"


def written(value, rng):
    """``value`` as a cell, quoted when it must be and sometimes when not."""
    if any(c in value for c in '|"\r\n') or value and rng.random() < 0.2:
        return '"' + value.replace('"', '\\"') + '"'
    return value


def made_body(rng):
    """A made-up extract that mixes line ends, widths, quotes and blank lines."""
    lines = [HEADER]
    for _ in range(rng.randrange(6)):
        cells = ["".join(rng.choices('ab é|"\n \r', k=rng.randrange(7))) for _ in range(rng.randrange(1, 8))]
        lines.append("|".join(written(c, rng) for c in ["x" + cells[0], *cells[1:]]))
        if rng.random() < 0.2:
            lines.append("")
    return "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)


def test_parsing_equals_plain_reader(spark):
    rng = random.Random(5)
    bodies = [(i, made_body(rng)) for i in range(300)]
    bodies += [(300, ""), (301, HEADER), (302, HEADER + '\r\nb1|"' + "long \\\" text\n" * 20_000 + '"|c')]
    df = spark.createDataFrame(bodies, "file_id bigint, body string")
    got = [tuple(r)[:6] for r in branches.read_branch_extracts_of(spark, df).collect()]
    assert sorted(map(repr, got)) == sorted(repr((i, *row)) for i, body in bodies for row in parse_body(body))


def test_given_extracts_equal_plain_reader(spark, sf001):
    extracts = FeedTables(spark, sf001).extracts
    bodies = [(r.file_id, r.body) for r in extracts.collect()]
    got = [tuple(r)[:6] for r in branches.read_branch_extracts(spark, sf001).collect()]
    assert sorted(map(repr, got)) == sorted(repr((i, *row)) for i, body in bodies for row in parse_body(body))


def extract(file_id, day, *rows):
    return (file_id, f"e{file_id}", "s", datetime(2026, 1, day), "\n".join([HEADER, *rows]))


EXTRACTS = [
    extract(1, 1, "b1|North|Ulm||", "b2|South|Bonn||", "b1|North|Kiel||"),
    extract(2, 1, "b1|North|Kiel||", " b2 |South|Köln||", "b3||||", " |nobody|||"),
    extract(3, 4),
    extract(4, 9, "b3||||x"),
]
CHANGES = [(1, 2, 2, 0, 0, 2), (2, 3, 1, 1, 1, 3), (3, 0, 0, 0, 0, 3), (4, 1, 0, 1, 0, 3)]


def test_each_load_reports_its_changes(spark, workdir):
    extracts = spark.createDataFrame(EXTRACTS, SCHEMA)
    loads = lambda df, folder: sorted(
        tuple(r) for r in branches.load_extracts(spark, df, folder).select("file_id", *branches.LOAD_COUNTS).collect()
    )
    assert loads(extracts, f"{workdir}/once") == CHANGES
    for upto in (1, 2, 4, 4):
        got = loads(extracts.where(f"file_id <= {upto}"), f"{workdir}/often")
        assert got == CHANGES[:upto]
    current = sorted(tuple(r) for r in branches.branch_directory_latest_of(spark, extracts).collect())
    for folder in ("once", "often"):
        table = read_current(spark, f"{workdir}/{folder}/branches", branches.BRANCH_TABLE_SCHEMA)
        assert sorted(tuple(r) for r in table.drop("received_at").collect()) == current
