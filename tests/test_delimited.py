"""Delimited files read as a whole, against a plain reading of them."""

import random

import pytest
from delimited_reference import parse_body

from fixedcut.sources.io import read_delimited

#: Cells made up for the test, as written in a file.
CELLS = ["", "quay", " pier 4 ", '"a|b"', '"two\nlines"', '"crlf\r\nline"', '"say \\"aye\\""', "back\\slash", "tab\there"]


def body(seed: int) -> str:
    """A made-up extract whose lines end in LF and CRLF as it comes."""
    draw = random.Random(seed)
    lines = ["code|name|city|opened|note"]
    lines += ["|".join(["b" + str(i), *draw.choices(CELLS, k=draw.randint(1, 5))]) for i in range(40)]
    text = "".join(line + draw.choice(["\n", "\r\n", "\n\n"]) for line in lines)
    return text if seed % 2 else text.rstrip("\r\n")


@pytest.mark.parametrize("schema", [None, "code string, name string, city string, opened string, note string"])
def test_mixed_line_ends_lose_no_record(spark, tmp_path, schema):
    wanted = []
    for seed in range(6):
        (tmp_path / f"{seed}.psv").write_bytes(body(seed).encode())
        wanted += parse_body(body(seed))
    found = read_delimited(spark, str(tmp_path), multi_line=True, schema=schema)
    assert found.columns == ["code", "name", "city", "opened", "note"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_typed_values_and_doubled_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'"one ""1""",1\r\n"x\ny",2\n,3\r\n')
    found = read_delimited(
        spark, str(tmp_path), multi_line=True, header=False, delimiter=",", schema="t string, n int", escape='"'
    )
    assert sorted(map(tuple, found.collect()), key=str) == [("one \"1\"", 1), ("x\ny", 2), (None, 3)]
