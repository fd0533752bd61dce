"""Weighted rendezvous hashing of records over shards.

Every shard draws a number from a record's key, and the highest draw wins. A
new shard can only take records for itself, and a removed one only gives up
its own; nothing else moves. A shard of twice the weight wins twice as often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Runs into which a shard's rows are cut to be numbered side by side.
RUNS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to. A null key is a key like
    any other. A weight of zero leaves a shard empty."""
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above zero")
    key = F.coalesce(key.cast("string"), F.lit(""))

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-weight / F.ln(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*(draw(i, float(w)) for i, w in enumerate(weights) if w > 0)))["shard"]


def number_rows(rows: DataFrame, key: str, shard: str = "shard") -> DataFrame:
    """``rows`` with ``slot``, gapless from 0 within each shard.

    Rows are numbered in runs chosen by a hash of ``key``, each after the rows
    of the runs before it, so no task holds a whole shard. Equal rows are
    counted first and spread out again at the end, so a row that repeats very
    often is no burden either. The order of slots has no meaning.
    """
    run = F.pmod(F.xxhash64(key), F.lit(RUNS)).cast("int")
    before = Window.partitionBy("of_shard").orderBy("of_run")
    offsets = (
        rows.groupBy(F.col(shard).alias("of_shard"), run.alias("of_run"))
        .count()
        .select("of_shard", "of_run", (F.sum("count").over(before) - F.col("count")).alias("offset"))
    )
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumn("run", run)
    within = Window.partitionBy(shard, "run").orderBy(*rows.columns)
    return (
        counted.withColumn("last", F.sum("copies").over(within))
        .join(F.broadcast(offsets), (F.col(shard) == F.col("of_shard")) & (F.col("run") == F.col("of_run")))
        .select(*rows.columns, F.explode(F.sequence(F.col("offset") + F.col("last") - F.col("copies"), F.col("offset") + F.col("last") - 1)).alias("slot"))
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with the shard it would have if one
    more were added.

    A document's id alone decides its shard. ``size`` is its text in bytes
    plus one; a null text has none. Rows that repeat get a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_rows(rows, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
