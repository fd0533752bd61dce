"""Keyed tables kept as Parquet snapshots, and the merges that update them.

A table is a folder of numbered snapshot folders; each write produces the
next snapshot in full and readers take the newest complete one. Writing a new
folder instead of overwriting the one being read keeps every merge safe to
rerun, and a job that dies half way leaves the previous snapshot intact.

Merges are expressed as DataFrame operations: an upsert keeps, per key, the
row that wins by a precedence struct, using ``max_by`` in a grouped aggregate
so that even a key holding a large share of the rows is reduced map-side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.io import _hadoop_path

SNAPSHOT_PREFIX = "snapshot="


def snapshot_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the complete snapshots of a table, ascending."""
    fs, hpath = _hadoop_path(spark, table_path)
    if not fs.exists(hpath):
        return []
    versions = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and name[len(SNAPSHOT_PREFIX):].isdigit():
            done = st.getPath().suffix("/_SUCCESS")
            if fs.exists(done):
                versions.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(versions)


def snapshot_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/{SNAPSHOT_PREFIX}{version:08d}"


def read_current(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """The newest complete snapshot, or an empty table of ``schema``."""
    versions = snapshot_versions(spark, table_path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(table_path, versions[-1]))


def read_version(spark: SparkSession, table_path: str, version: int, schema) -> DataFrame:
    """Snapshot ``version`` of a table; version 0 is the empty table."""
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(table_path, version))


def write_snapshot(df: DataFrame, table_path: str, version: int | None = None) -> int:
    """Write ``df`` as a table's next snapshot (or as ``version``, replacing
    it, which makes a retried write of the same version idempotent)."""
    spark = df.sparkSession
    if version is None:
        versions = snapshot_versions(spark, table_path)
        version = (versions[-1] + 1) if versions else 1
    df.write.mode("overwrite").parquet(snapshot_path(table_path, version))
    return version


def upsert_latest(
    current: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Per key, the row with the greatest ``precedence`` among the current
    rows and the updates. Keys are never deleted; re-applying the same
    updates, in any order, gives the same table."""
    cols = current.columns
    both = current.unionByName(updates.select(*cols))
    value_cols = [c for c in cols if c not in key]
    winner = F.max_by(F.struct(*value_cols), F.struct(*precedence)).alias("w")
    return both.groupBy(*key).agg(winner).select(*key, *[F.col(f"w.{c}").alias(c) for c in value_cols]).select(*cols)


def replace_keys(
    current: DataFrame, updates: DataFrame, key: Sequence[str], touched: DataFrame | None = None
) -> DataFrame:
    """Rows of ``current`` whose ``key`` is not among ``touched`` (by default
    the keys of the updates), plus the updates: a rerun over the same keys
    replaces their rows, also where it finds none this time, instead of adding
    to them."""
    touched = updates.select(*key).distinct() if touched is None else touched
    return current.join(touched, list(key), "left_anti").unionByName(updates.select(*current.columns))


def insert_new_keys(current: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` whose key is not yet in ``current``, one per key."""
    fresh = updates.dropDuplicates(list(key))
    return fresh.join(current.select(*key), list(key), "left_anti")
