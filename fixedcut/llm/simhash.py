"""Near-duplicate detection by SimHash fingerprints.

Every text gets a 64-bit fingerprint; fingerprints that differ in few bits are
linked, and linked documents form components. Candidate pairs are found
through segment popcounts: a fingerprint is cut into 32 segments of two bits
and each segment is replaced by its number of ones. Two fingerprints differ in
at least as many bits as the Manhattan distance of their popcount vectors, so
points of a grid over those vectors hold every pair that can be close.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from fixedcut.llm.components import connected_components
from fixedcut.llm.rows import free_name, staged

SEGMENTS = 32
#: Chance that one segment of two random fingerprints has the same popcount.
SEGMENT_MATCH = 0.375
#: Most fingerprints that one task compares with each other, halved per side.
CELL_ROWS = 20_000
#: Shingles whose bits are counted at a time, which bounds memory on long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A text with fewer words than a shingle counts as one shingle; a text
    without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams = iter([b" ".join(words)])
        total = 1
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        total = len(words) - shingle + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        block = min(BLOCK, total - start)
        digests = b"".join(xxh64_digest(next(grams), 42) for _ in range(block))
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(block, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def simhash(text: Column, shingle: int) -> Column:
    """``fingerprint`` as a column expression."""

    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return apply(text)


def popcounts(fingerprint: Column) -> Column:
    """The popcount of each two-bit segment, written in unary into the
    segment's own bits, so that the Manhattan distance of two popcount vectors
    is the number of bits in which the results differ."""
    low = F.lit(0x5555555555555555)
    shifted = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(shifted).bitwiseAND(low)
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(max_bits: int, rows: int) -> list[int]:
    """Signed 64-bit masks, each keeping the segments that name a grid cell.

    Segments are dealt into groups. A Manhattan distance of ``max_bits``
    leaves all but ``max_bits`` groups untouched, so close points agree on one
    of the returned choices of groups. More rows get more and smaller groups,
    until a cell of random fingerprints holds about one of them.
    """
    needed = log(max(rows, 2)) / -log(SEGMENT_MATCH)
    groups = max_bits + 1
    while groups < SEGMENTS and SEGMENTS * (groups - max_bits) / groups < needed and groups < max_bits + 6:
        groups += 1
    masks = []
    for chosen in combinations(range(groups), groups - max_bits):
        mask = sum(3 << (2 * s) for s in range(SEGMENTS) if s % groups in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _forest(points: np.ndarray, counts: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all members of a cell that are reachable from each
    other; members already joined are not compared again."""
    links, left = [], np.arange(len(points))
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(counts[left] ^ counts[at]) <= max_bits
            near[near] = np.bitwise_count(points[left[near]] ^ points[at]) <= max_bits
            found, left = left[near], left[~near]
            links += [(at, x) for x in found]
            todo += list(found)
    return links


def _cell_links(max_bits: int):
    """Links within each cell of a partition whose rows come sorted by cell."""

    def links_of(keys: np.ndarray, points: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, np.any(keys[1:] != keys[:-1], axis=1)]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(points)])
        pairs = [np.empty((0, 2), np.int64)]
        for first, second, least in ((0, 1, 2), (0, 2, 3), (1, 2, 3)):
            at = starts[(sizes >= least) & (sizes <= 3)]
            near = np.bitwise_count(counts[at + first] ^ counts[at + second]) <= max_bits
            at = at[near]
            at = at[np.bitwise_count(points[at + first] ^ points[at + second]) <= max_bits]
            pairs.append(np.stack([at + first, at + second], axis=1))
        for at, size in zip(starts[sizes > 3], sizes[sizes > 3]):
            if own := _forest(points[at : at + size], counts[at : at + size], max_bits):
                pairs.append(np.array(own, np.int64) + at)
        both = np.concatenate(pairs)
        ends = [pa.array(points[both[:, i]].view(np.int64)) for i in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            kept = columns if kept is None else np.concatenate([kept, columns])
            last = np.flatnonzero(np.any(kept[:, :3] != kept[-1, :3], axis=1))
            if len(last):
                done, kept = kept[: last[-1] + 1], kept[last[-1] + 1 :]
                yield links_of(done[:, :3], *(done[:, i].copy().view(np.uint64) for i in (3, 4)))
        if kept is not None:
            yield links_of(kept[:, :3], *(kept[:, i].copy().view(np.uint64) for i in (3, 4)))

    return run


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints reachable from each
    other over steps of at most ``max_bits`` differing bits.

    ``fingerprints`` has one column, ``fp``, without repeats. Only links that
    join something new within a cell are returned, so a dense group of n
    fingerprints gives about n links, not all its pairs. A cell with many
    members is compared in blocks, each pair of blocks in a group of its own.
    """
    masks = grid_masks(max_bits, fingerprints.count())
    points = fingerprints.withColumn("counts", popcounts(F.col("fp")))
    cells = points.select(
        "fp",
        "counts",
        F.posexplode(F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in masks))).alias("grid", "cell"),
    )
    crowded = (
        cells.groupBy("grid", "cell")
        .count()
        .where(F.col("count") > CELL_ROWS)
        .select("grid", "cell", F.ceil(F.col("count") / (CELL_ROWS // 2)).cast("int").alias("blocks"))
    )
    own, other = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (
        cells.join(crowded, ["grid", "cell"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "grid",
            "cell",
            (F.least("own", other) * F.col("blocks") + F.greatest("own", other)).cast("long").alias("pair"),
            "fp",
            "counts",
        )
    )
    keys = ["grid", "cell", "pair"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_cell_links(max_bits), "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and component of every document.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the component. Null and empty texts have fingerprint zero and
    are linked like any other. Repeated rows stay; a null doc_id never names a
    component unless all its members have none. An empty table gives none.
    """
    spark = docs.sparkSession
    known = staged(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")), "fingerprints")
    return known.join(_components(spark, known, max_bits), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _components(spark: SparkSession, known: DataFrame, max_bits: int) -> DataFrame:
    """fp, root (a fingerprint naming the component) and component_id."""
    distinct = staged(known.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(named, "root").select("fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents, without all but one of each near-duplicate component.

    The row with the component's smallest doc_id stays; among rows that share
    that doc_id, one stays. Columns are returned as given.
    """
    fp, root, first = (free_name(docs, x) for x in ("fp", "root", "first"))
    marked = staged(docs.withColumn(fp, simhash(F.col("text"), shingle)), "marked")
    groups = _components(docs.sparkSession, marked.select("doc_id", F.col(fp).alias("fp")), max_bits)
    groups = groups.select(F.col("fp").alias(fp), F.col("root").alias(root), F.col("component_id").alias(first))
    kept = marked.join(groups, fp).where(F.col("doc_id").eqNullSafe(F.col(first)))
    return kept.dropDuplicates([root]).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
