"""Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of each source are the leaves of a tree whose nodes join 16 digests
at a time, and the tops of these trees are the leaves of the tree that ends in
the root. A row is proved by the digests that stand beside its path.

Trees are worked on in superblocks of 4,096 consecutive nodes. First every
superblock is reduced to its top node, tier by tier up to the root. Then, from
the root down, each superblock is cogrouped with the outer nodes that its rows
need, so one task finishes its part of the tree and joins and folds the proofs
there, however large the whole tree is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixedcut.llm.rows import staged

#: Digests joined into one node, and levels of nodes in a superblock.
FANOUT, LEVELS = 16, 3
BLOCK = FANOUT**LEVELS
#: Characters of a digest.
HEX = 64

NODES = "tree long, rank long, digest string"
#: What the rows of a superblock need from outside: per level above it, the
#: digests on either side of the path, then the source's top node and the root.
OUTER = "tree long, block long, before array<string>, after array<string>, subroot string, root string"
UPPER_CASE, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon
    and the value, or as ``-`` when null, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def runs_by_level(digests: list[str], block: int) -> list[list[str]]:
    """Per level of a superblock, its runs of up to 16 joined digests; the last
    level holds the top node alone. Only a tree's first superblock may be the
    whole tree, which ends as soon as one node is left."""
    levels = []
    while len(digests) > 1 or (block > 0 and len(levels) < LEVELS):
        levels.append(["".join(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)])
        digests = [_digest(run) for run in levels[-1]]
    return [*levels, digests]


def _sides(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """The digests before and after a node's path at each level of its superblock."""
    found = []
    for runs in levels[:-1]:
        run, at = runs[place // FANOUT], HEX * (place % FANOUT)
        found.append((run[:at], run[at + HEX :]))
        place //= FANOUT
    return found


def _top_node(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    tree, block = key
    top = runs_by_level(list(nodes.sort_values("rank").digest), block)[-1][0]
    return pd.DataFrame({"tree": [tree], "rank": [block], "digest": [top]})


def _paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """For each node of a superblock, what the rows below it need from outside."""
    nodes = nodes.sort_values("rank")
    levels = runs_by_level(list(nodes.digest), int(nodes["rank"].iloc[0]) // BLOCK)
    above, subroot, root = [], None, levels[-1][0]
    if len(outer):
        above, subroot, root = list(zip(outer.before[0], outer.after[0])), outer.subroot[0], outer.root[0]
    sides = [_sides(levels, place) + above for place in range(len(nodes))]
    return pd.DataFrame({
        "tree": nodes.tree,
        "block": nodes["rank"],
        "before": [[b for b, _ in side] for side in sides],
        "after": [[a for _, a in side] for side in sides],
        "subroot": nodes.digest if subroot is None else subroot,
        "root": root,
    })


def _proofs(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The rows of a superblock with their proofs, folded up to the root."""
    leaves = leaves.sort_values("rank")
    levels = runs_by_level(list(leaves.digest), int(leaves["rank"].iloc[0]) // BLOCK)
    above = list(zip(outer.before[0], outer.after[0]))
    root, proofs, folded = outer.root[0], [], []
    for place, node in enumerate(leaves.seen):
        sides = _sides(levels, place) + above
        for before, after in sides:
            node = _digest(before + node + after)
        folded.append(node)
        proofs.append(_digest("".join(before + after for before, after in sides)))
    return pd.DataFrame({
        "doc_id": leaves.doc_id,
        "leaf": leaves.digest,
        "subroot": outer.subroot[0],
        "root": root,
        "proof_sha256": proofs,
        "folded_root": folded,
        "verified": [node == root for node in folded],
    })


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``tree``, the place of their source among all sources,
    and ``rank``, their place by doc_id within it, both gapless from 0.

    Rows are range-partitioned into runs and numbered within their run, after
    the rows of earlier runs, so a source of any size is spread over many tasks.
    """
    spark = leaves.sparkSession
    n_runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Nulls come first, and a prefix keeps the order of all other names.
    leaves = leaves.withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    in_runs = leaves.repartitionByRange(n_runs, "source", "doc_id", "digest")
    in_runs = staged(in_runs.withColumn("run", F.spark_partition_id()), "manifest-runs")
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    parts = in_runs.groupBy("run", "source").count()
    parts = parts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    begun = parts.where("before = 0").select("run", "source")
    so_far = F.sum("count").over(Window.orderBy("run")) - F.col("count")
    per_run = begun.groupBy("run").count().select("run", so_far.alias("trees_before"))
    place = F.row_number().over(Window.partitionBy("run").orderBy("source")) - 1
    trees = begun.withColumn("place", place).join(per_run, "run").select("source", (F.col("trees_before") + F.col("place")).alias("tree"))
    parts = parts.join(trees, "source").select("run", "source", "before", "tree")
    within = F.row_number().over(Window.partitionBy("run", "source").orderBy("doc_id", "digest")) - 1
    return (
        in_runs.withColumn("place", within)
        .join(parts, ["run", "source"])
        .select("tree", (F.col("before") + F.col("place")).alias("rank"), "doc_id", "digest", "seen")
    )


def _block() -> Column:
    return F.floor(F.col("rank") / BLOCK).alias("block")


def _tiers(nodes: DataFrame, greatest_rank: int) -> list[DataFrame]:
    """``nodes`` and the top nodes of their superblocks, tier by tier, until
    each tree has one node left."""
    tiers = [nodes]
    while greatest_rank > 0:
        greatest_rank //= BLOCK
        tops = tiers[-1].groupBy("tree", _block()).applyInPandas(_top_node, NODES)
        tiers.append(staged(tops, "manifest-nodes"))
    return tiers


def _beside(nodes: DataFrame, outer: DataFrame):
    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", "block"))


def verified_rows(leaves: DataFrame) -> DataFrame:
    """The manifest's verdict on every row of ``leaves``.

    ``leaves`` has source, doc_id, ``digest`` (the row as listed) and ``seen``
    (the row as found now). Returns doc_id, leaf, subroot (the top node of the
    source), root, proof_sha256, folded_root (from the row as found) and
    verified. Sources and ids may be null and come first then; rows that share
    an id stand in the order of their digests. An empty table gives no rows.
    """
    spark = leaves.sparkSession
    rows = staged(numbered(leaves), "manifest-leaves")
    greatest = rows.agg(F.max("rank").alias("rank"), F.max("tree").alias("tree")).first()
    sources = _tiers(rows.select("tree", "rank", "digest"), greatest["rank"] or 0)
    tops = sources[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), "digest")
    outer = spark.createDataFrame([], OUTER)
    for nodes in reversed(_tiers(tops, greatest["tree"] or 0)):
        above = outer.withColumn("subroot", F.lit(None).cast("string"))
        outer = _beside(nodes, above).applyInPandas(_paths, OUTER)
    outer = outer.select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after", "subroot", "root")
    for nodes in reversed(sources[1:-1]):
        outer = _beside(nodes, outer).applyInPandas(_paths, OUTER)
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _beside(rows, outer).applyInPandas(_proofs, schema)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which one row
    in five has lost its capital letters: which rows still prove true."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = row_digest(*others, F.col("text"))
    seen = F.when(changed, row_digest(*others, F.translate("text", UPPER_CASE, LOWER_CASE)))
    leaves = docs.select("source", "doc_id", digest.alias("digest"), seen.alias("seen"))
    return verified_rows(leaves.withColumn("seen", F.coalesce("seen", "digest")))
