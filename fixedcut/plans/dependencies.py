"""Rules between fields that nearly all records keep, and the records that
break them: an account was opened on one day, and has one holder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import read_current, write_snapshot
from ..sources.feeds import FeedTables
from ..sources.io import scratch_dir
from .accounts import account_records_of

#: Share of the records that must keep a rule, and how much rarer its breaks
#: must be than wrong guesses that always name the commonest value.
KEPT_SHARE, FEWER_BREAKS = 0.95, 5
PAIR = ("given_field", "given", "field")


def field_pairs(records: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """One row per record and pair of fields (given_field, field) with their
    values as text; pairs with a null value say nothing and are left out."""

    def pair(given: str, field: str) -> Column:
        values = F.col(given).cast("string").alias("given"), F.col(field).cast("string").alias("value")
        return F.struct(F.lit(given).alias("given_field"), F.lit(field).alias("field"), *values)

    rows = records.select(*keep, F.explode(F.array(*(pair(a, b) for a, b in pairs))).alias("p")).select(*keep, "p.*")
    return rows.where(F.col("given").isNotNull() & F.col("value").isNotNull())


def promising_pairs(records: DataFrame, fields: Sequence[str]) -> list[tuple[str, str]]:
    """Pairs of fields between which a rule could show: the first has values
    that come twice or more on average, the second has more than one value, and
    not too many combinations of both occur."""
    named = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields))
    values = records.select(F.explode(named).alias("v")).select("v.*").where("value is not null").groupBy("field", "value").count()
    found = {r.field: (r.distinct, r.rows) for r in values.groupBy("field").agg(F.count("*").alias("distinct"), F.sum("count").alias("rows")).collect()}
    several = [f for f in fields if found.get(f, (0, 0))[0] > 1]
    pairs = [(a, b) for a in several if found[a][1] >= 2 * found[a][0] for b in several if a != b]
    combined = combinations(records, pairs)
    # Where a rule holds, each given value has one combination, and each break adds one at most.
    return [(a, b) for a, b in pairs if combined[a, b][0] <= found[a][0] + (1 - KEPT_SHARE) * combined[a, b][1]]


def combinations(records: DataFrame, pairs: Sequence[tuple[str, str]]) -> dict[tuple[str, str], tuple[float, int]]:
    """For each pair of fields a number that its distinct combinations exceed,
    and the records with both values. Combinations are counted in sketches of
    fixed size, which err by less than 1%; a tenth is taken off."""
    if not pairs:
        return {}
    columns = []
    for a, b in {tuple(sorted(p)) for p in pairs}:
        both = F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.xxhash64(F.col(a).cast("string"), F.col(b).cast("string")))
        columns.append(F.struct(F.lit(a), F.lit(b), F.hll_sketch_estimate(F.hll_sketch_agg(both, 14)) * 0.9, F.count(both)))
    found = records.agg(F.array(*columns)).first()[0]
    return {pair: (n or 0, rows) for a, b, n, rows in found for pair in ((a, b), (b, a))}


def field_rules(counts: DataFrame) -> DataFrame:
    """The rules that hold, with the value that each given value asks for.

    ``counts`` has the columns of ``field_pairs`` and n, the records of each
    combination. Returns given_field, given, field, expected (the value of more
    than half of the records, null where there is none) and kept_share, that of
    the rule. Given values of one record prove nothing and do not count.
    """
    top = F.max(F.struct("n", "value"))
    groups = counts.groupBy(*PAIR).agg(F.sum("n").alias("rows"), top.alias("top")).where("rows > 1")
    groups = groups.withColumn("clear", F.col("top.n") * 2 > F.col("rows"))
    kept = F.sum(F.when(F.col("clear"), F.col("top.n")).otherwise(0)) / F.sum("rows")
    rules = groups.groupBy("given_field", "field").agg(kept.alias("kept_share"))
    overall = counts.groupBy("given_field", "field", "value").agg(F.sum("n").alias("n"))
    guessed = overall.groupBy("given_field", "field").agg((F.max("n") / F.sum("n")).alias("guessed"))
    rules = rules.join(guessed, ["given_field", "field"]).where(
        (F.col("kept_share") >= KEPT_SHARE) & ((1 - F.col("kept_share")) * FEWER_BREAKS <= 1 - F.col("guessed"))
    )
    expected = F.when(F.col("clear"), F.col("top.value")).alias("expected")
    return groups.join(rules, ["given_field", "field"]).select(*PAIR, expected, "kept_share")


def dependency_breaks_of(records: DataFrame, fields: Sequence[str], keep: Sequence[str], folder: str) -> DataFrame:
    """The records that break a rule which nearly all others keep.

    One row per record (its ``keep`` columns) and rule broken, with the value
    found and the one expected. ``folder`` keeps the counts of combinations, so
    that the records are read once to count and once to list.
    """
    pairs = promising_pairs(records, fields)
    if not pairs:
        pairs, records = [(fields[0], fields[0])], records.limit(0)
    counted = field_pairs(records, pairs).groupBy(*PAIR, "value").agg(F.count("*").alias("n"))
    write_snapshot(counted, folder)
    counts = read_current(records.sparkSession, folder, counted.schema)
    rules = field_rules(counts)
    # Only fields with a rule are looked at again: a few names, however many records there are.
    ruled = [tuple(r) for r in rules.select("given_field", "field").distinct().collect()]
    if not ruled:
        ruled, records = pairs[:1], records.limit(0)
    broken = counts.join(rules, list(PAIR)).where(~F.col("value").eqNullSafe(F.col("expected"))).drop("n")
    return field_pairs(records, ruled, keep).join(broken, [*PAIR, "value"]).select(*keep, *PAIR, "value", "expected", "kept_share")


#: Fields of an account record that name something; amounts depend on nothing.
NAMED = ("acct_no", "open_date", "holder_name", "branch", "status", "close_date", "risk_band")


def field_dependency_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account records that break a rule between two fields which nearly all
    others keep, such as one account, one date of opening. A typing error in
    an account number shows here, though each field by itself is valid."""
    found = account_records_of(FeedTables(spark, tables_dir)).select("file_id", "line_no", *NAMED).dropDuplicates(["file_id", "line_no"])
    # Read several times, so converted and freed of copies once.
    folder = scratch_dir(spark, "account-records")
    write_snapshot(found, folder)
    records = read_current(spark, folder, found.schema)
    return dependency_breaks_of(records, NAMED, ("file_id", "line_no"), scratch_dir(spark, "field-pairs"))
