"""Fill-in-the-middle texts: documents cut in three and put in another order,
so that a model learns to write what stands between two given ends.

Cuts fall between units (runs of letters, or single other characters), at
ranks drawn from a document's key. To turn a rank into a place in the text, the
units of a text carry express lanes, an indexable skip list: each link of a
lane knows how many units and how many code points it passes over, so a rank is
reached by walking a few links per lane.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixedcut.llm.rows import let

#: Marks in front of the beginning, the end and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the lane above passes over.
SPAN = 16
#: Code points looked at together when a text is cut into units.
STRETCH = 1 << 20


def unit_widths(text: str) -> np.ndarray:
    """The length of each unit of ``text`` in code points. A unit is a run of
    the letters A to Z in either case, or any other single character."""
    starts, in_word = [], False
    for at in range(0, len(text), STRETCH):
        points = np.frombuffer(text[at : at + STRETCH].encode("utf-32-le"), np.uint32)
        letter = (points | 32) - np.uint32(97) < 26
        follows = np.concatenate(([in_word], letter[:-1]))
        starts.append(np.flatnonzero(~(letter & follows)) + at)
        in_word = letter[-1]
    return np.diff(np.concatenate((*starts, [len(text)]))).astype(np.int64)


class UnitLanes:
    """The units of a text under express lanes. A lane holds, for each of its
    links, the units and the code points that the link passes over."""

    def __init__(self, widths: np.ndarray):
        self.units = len(widths)
        self.lanes = [(np.broadcast_to(np.int64(1), len(widths)), widths)]
        while len(self.lanes[-1][0]) > SPAN:
            firsts = np.arange(0, len(self.lanes[-1][0]), SPAN)
            self.lanes.append(tuple(np.add.reduceat(width, firsts) for width in self.lanes[-1]))

    def place(self, rank: int) -> int:
        """How many code points the first ``rank`` units hold."""
        link = place = 0
        for units, points in reversed(self.lanes):
            link *= SPAN
            while link < len(units) and units[link] <= rank:
                rank -= int(units[link])
                place += int(points[link])
                link += 1
        return place


def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    found = []
    for text, *draws in zip(texts, one, other):
        lanes = UnitLanes(unit_widths(text))
        first, second = sorted(draw % (lanes.units + 1) for draw in draws)
        found.append((lanes.units, lanes.place(first), lanes.place(second)))
    return pd.DataFrame(found, columns=["units", "first", "second"])


def fill_in_middle(
    text: Column, key: Column, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> Column:
    """``text`` with its middle moved to the end, as a struct.

    Fields: ``units`` of the text; ``form``, which is ``psm`` (beginning, end,
    middle), ``spm`` (end, beginning, middle) or ``plain``; ``prefix_chars`` and
    ``middle_chars`` in code points, null when plain; and the ``output``.
    ``seed`` and ``key`` alone decide cuts and form. Texts that are empty or
    hold one of the marks stay plain, so that every output can be turned back.
    A null text is an empty one; a null key is a key like any other.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)

    def draw(n: int, digest: Column) -> Column:
        return F.conv(F.substring(digest, 8 * n - 7, 8), 16, 10).cast("long")

    def arranged(x: Column) -> Column:
        text, first, second = x["text"], x["cut"]["first"].cast("int"), x["cut"]["second"].cast("int")
        prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
        suffix = F.substring(text, second + 1, F.length(text) - second)
        marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
        plain = (text == "") | marked | (draw(3, x["digest"]) % 100 >= 100 - plain_percent)
        suffix_first = draw(4, x["digest"]) % 100 < suffix_first_percent
        form = F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm")
        output = (
            F.when(plain, text)
            .when(suffix_first, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
            .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        )
        return F.struct(
            x["cut"]["units"].alias("units"),
            form.alias("form"),
            F.when(~plain, x["cut"]["first"]).alias("prefix_chars"),
            F.when(~plain, x["cut"]["second"] - x["cut"]["first"]).alias("middle_chars"),
            output.alias("output"),
        )

    cut = F.pandas_udf(_cuts, "units long, first long, second long")(text, draw(1, digest), draw(2, digest))
    return let(F.struct(text.alias("text"), digest.alias("digest"), cut.alias("cut")), arranged)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""

    def joined(parts: Column) -> Column:
        return F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))

    return F.when(form == "plain", output).otherwise(let(F.split(output, "<[PSM]>"), joined))


def document_middles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, the lengths of
    its parts, and digests of the output and of the text got back from it.

    Null texts count as empty. Repeated rows stay; an empty table gives none.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")

    def report(x: Column) -> Column:
        return F.struct(
            x["units"].alias("n"),
            x["form"].alias("form"),
            x["prefix_chars"].alias("prefix_chars"),
            x["middle_chars"].alias("middle_chars"),
            F.sha2(x["output"], 256).alias("output_sha256"),
            F.sha2(restored(x["output"], x["form"]), 256).alias("restored_sha256"),
        )

    moved = let(fill_in_middle(F.col("text"), F.col("doc_id")), report)
    return docs.select("doc_id", moved.alias("moved")).select("doc_id", "moved.*")
