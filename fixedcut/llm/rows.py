"""Small helpers on whole tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixedcut.sources.io import scratch_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, purpose: str, free_shuffles: bool = False) -> DataFrame:
    """The same rows, written to the cluster's shared folder and read back, so
    that later steps neither recompute them nor depend on any one executor.

    With ``free_shuffles``, what Spark shuffled for them leaves the disks as soon
    as they are written, and not when the session collects its garbage."""
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES, None)
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles and before is None:
            spark.conf.unset(FREE_SHUFFLES)
        elif free_shuffles:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def row_key() -> Column:
    """A hash of doc_id and text: rows that share it are copies of each other,
    whatever repeats or nulls doc_id holds."""
    return F.xxhash64("doc_id", "text")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often the
    expression built by ``use`` refers to it, also from inside lambdas."""
    return F.transform(F.array(value), use)[0]


def in_order(items: Column, carry: Column, out_type: str, step, last=None) -> Column:
    """The arrays that ``step`` gives for each item in turn, as one array.

    ``step(carry, item)`` returns the next carry and an array of ``out_type``
    (an array type); ``last(carry)`` gives an array to end with. Results are
    gathered in blocks, so the time grows with the number of items and not with
    its square, as it would if every item were appended to all before it.
    """
    none = F.array().cast(out_type)

    def state(next_carry: Column, out: Column) -> Column:
        return F.struct(next_carry.alias("carry"), out.alias("out"))

    def add(s: Column, x: Column) -> Column:
        next_carry, out = step(s["carry"], x)
        return state(next_carry, F.concat(s["out"], out))

    def add_block(s: Column, block: Column) -> Column:
        done = F.aggregate(block, state(s["carry"], none), add)
        return let(done, lambda d: state(d["carry"], F.array_append(s["out"], d["out"])))

    def finish(s: Column) -> Column:
        return F.flatten(s["out"] if last is None else F.array_append(s["out"], last(s["carry"])))

    return F.aggregate(blocks(items), state(carry, F.array().cast(f"array<{out_type}>")), add_block, finish)


def blocks(items: Column, size: int = 256) -> Column:
    """``items`` cut into arrays of ``size``, the last one shorter."""
    return let(items, lambda all_: F.transform(
        F.when(F.size(all_) > 0, F.sequence(F.lit(1), F.size(all_), F.lit(size))).otherwise(F.array().cast("array<int>")),
        lambda at: F.slice(all_, at, F.lit(size)),
    ))
