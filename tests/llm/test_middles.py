"""Fill-in-the-middle texts against a plain statement of their rules."""

import re
from hashlib import sha256

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixedcut.llm import middles

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    drawn = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(alphabet=st.sampled_from("abZ é\n\U0001f642<"), max_size=700))
def test_lanes_reach_every_rank(text):
    units = UNIT.findall(text)
    widths = middles.unit_widths(text)
    assert widths.tolist() == [len(u) for u in units]
    lanes = middles.UnitLanes(widths)
    ends = np.concatenate(([0], np.cumsum(widths)))
    assert [lanes.place(rank) for rank in range(len(units) + 1)] == ends.tolist()


def test_words_across_stretches():
    text = "a" * (middles.STRETCH + 5) + " b"
    assert middles.unit_widths(text).tolist() == [middles.STRETCH + 5, 1, 1]


def test_outputs_as_stated_and_turned_back(spark, odd_docs):
    marked = [(n, f"One two {mark} three, four <S <") for n, mark in enumerate(("<P>", "<S>", "<M>", "<X>") * 50)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(marked, "doc_id long, text string"))
    moved = docs.select("doc_id", "text", middles.fill_in_middle(F.col("text"), F.col("doc_id")).alias("m"))
    rows = moved.select("*", middles.restored(F.col("m.output"), F.col("m.form")).alias("back")).collect()
    assert {r.m.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r.m) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_documents_are_reported_by_digest(spark, odd_folder):
    def hexed(text):
        return sha256(text.encode()).hexdigest()

    given_docs = spark.read.parquet(f"{odd_folder}/odd/documents.parquet").collect()
    wanted = []
    for doc in given_docs:
        *parts, output = expected(doc.doc_id, doc.text)
        wanted.append((doc.doc_id, *parts, hexed(output), hexed(doc.text or "")))
    got = middles.document_middles(spark, f"{odd_folder}/odd").collect()
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
    assert middles.document_middles(spark, f"{odd_folder}/empty").count() == 0
