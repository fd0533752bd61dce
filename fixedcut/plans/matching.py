"""Records that belong together across files: the branch entry known on a
record's day, transactions posted twice, accounts of one holder, and a ledger
that follows what each delivery of a file changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.records import evaluated_once
from ..operators.tables import read_version, snapshot_versions, write_snapshot
from ..sources.feeds import FeedTables
from ..sources.io import scratch_dir
from .accounts import account_records_of, upsert_account_master
from .branches import branch_entries
from .cards import TRANSACTION, card_layouts, card_records
from .hygiene import latest_delivery_of


def branch_entry_as_of_record_of(tables: FeedTables) -> DataFrame:
    """Each account record with the branch entry known by the end (UTC) of its
    file's business date; later extracts never change it.

    Entries are first reduced to one per branch and day of arrival. The days
    asked for are then matched with them, each once however many records share
    it, and only the answers meet the records.
    """
    records = account_records_of(tables, extra=("business_date",)).where("branch is not null")
    records = records.select("file_id", "line_no", "business_date", "branch").distinct()
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    order = F.struct("received_at", "file_id", "seq")
    daily = branch_entries(tables.spark, tables.extracts).groupBy("code", arrived.alias("known_on")).agg(
        F.max_by(F.struct("branch_name", "city", F.col("file_id").alias("extract_id")), order).alias("entry")
    )
    asked = records.select("branch", "business_date").distinct()
    on_time = (F.col("branch") == F.col("code")) & (F.col("known_on") <= F.col("business_date"))
    known = asked.join(daily, on_time).groupBy("branch", "business_date").agg(F.max_by("entry", "known_on").alias("entry"))
    return records.join(known, ["branch", "business_date"], "left").select(
        "file_id", "line_no", "business_date", "branch", "entry.branch_name", "entry.city", "entry.extract_id"
    )


def branch_entry_as_of_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account records with the branch entry that was known on their day."""
    return branch_entry_as_of_record_of(FeedTables(spark, tables_dir))


def posted_across_files_of(tables: FeedTables) -> DataFrame:
    """Transactions found in several files, resent files aside. The nth copy in
    one file is taken for the nth copy in another, so ``surplus`` counts the
    copies beyond those of the file that holds most."""
    standing = latest_delivery_of(tables.files).select("file_id")
    files = tables.files.join(standing, "file_id", "left_semi")
    per_file = card_records(tables.holding(files, tables.lines), keep=("file_id",)).groupBy(*TRANSACTION, "file_id").count()
    found = per_file.groupBy(*TRANSACTION).agg(
        F.count("*").alias("files"), F.sum("count").alias("copies"), (F.sum("count") - F.max("count")).alias("surplus")
    )
    return found.where("files > 1")


def records_posted_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card transactions posted again in another file."""
    return posted_across_files_of(FeedTables(spark, tables_dir))


def plain_name(name: Column) -> Column:
    """A holder's name in lower case, first name first, single spaces."""
    parts = F.split(F.lower(name), ",")
    ordered = F.when(F.size(parts) == 2, F.concat(parts[1], F.lit(" "), parts[0])).otherwise(F.lower(name))
    return F.btrim(F.regexp_replace(ordered, r"[\x00-\x20]+", " "))


def characters(text: Column) -> Column:
    """The code points of a text, one by one."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))
    )


def without_one(text: Column) -> Column:
    """``text``, and it with each of its code points left out. Texts that one
    insertion, removal, change or swap of neighbours apart share one of these."""
    n = F.length(text)
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n)),
    )
    return F.array_distinct(F.concat(F.array(text), shorter))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether different texts differ by one code point inserted, removed or
    replaced, or by two neighbours swapped."""
    x, y = characters(a), characters(b)
    apart = F.filter(F.sequence(F.lit(0), F.greatest(F.length(a) - 1, F.lit(0))), lambda i: ~F.get(x, i).eqNullSafe(F.get(y, i)))
    i, j = F.get(apart, F.lit(0)), F.get(apart, F.lit(1))
    swapped = (F.size(apart) == 2) & (j == i + 1) & (F.get(x, i) == F.get(y, j)) & (F.get(x, j) == F.get(y, i))
    return (F.levenshtein(a, b) == 1) | F.coalesce((F.length(a) == F.length(b)) & swapped, F.lit(False))


def same_holder_accounts_of(accounts: DataFrame) -> DataFrame:
    """Pairs of accounts of one branch whose holders' names are equal or one
    edit apart. ``accounts`` has acct_no, holder_name and branch.

    Names are compared once per branch, not once per account, and only those
    that share a shortened form meet; a branch of any size is spread by these.
    """
    named = evaluated_once(
        accounts.where("holder_name is not null and branch is not null"),
        [F.col("acct_no"), F.col("branch"), plain_name(F.col("holder_name")).alias("name")],
    )
    keyed = named.select("branch", "name").distinct().withColumn("form", F.explode(without_one(F.col("name"))))
    other = keyed.select("branch", F.col("name").alias("other_name"), "form")
    met = keyed.join(other, ["branch", "form"]).where("name < other_name").select("branch", "name", "other_name").distinct()
    # Compared above the join, so that names meeting themselves cost nothing.
    compared = evaluated_once(met, [*map(F.col, met.columns), one_edit_apart(F.col("name"), F.col("other_name")).alias("near")])
    close = compared.where("near").drop("near")
    others = named.select("branch", F.col("name").alias("other_name"), F.col("acct_no").alias("other_acct_no"))
    alike = named.join(others.withColumnRenamed("other_name", "name"), ["branch", "name"]).where("acct_no < other_acct_no")
    similar = named.join(close, ["branch", "name"]).join(others, ["branch", "other_name"])
    return alike.select("acct_no", "other_acct_no", "branch", F.lit(0).alias("edits")).unionByName(
        similar.select(
            F.least("acct_no", "other_acct_no").alias("acct_no"), F.greatest("acct_no", "other_acct_no").alias("other_acct_no"),
            "branch", F.lit(1).alias("edits"),
        )
    )


def same_holder_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that probably belong to one holder, for review."""
    return same_holder_accounts_of(upsert_account_master(spark, tables_dir))


POSTED_SCHEMA = "file_id bigint, run bigint"
LEDGER_SCHEMA = (
    "file_id bigint, card_ref string, txn_date string, merchant string, mcc string, amount double, "
    "currency string, auth_code string, quantity bigint, run bigint"
)


def post_deliveries(tables: FeedTables, folder: str) -> DataFrame:
    """Post the card deliveries not posted before to the ledger kept under
    ``folder`` and return the whole ledger.

    A delivery posts what it changes: each record's copies in it, less those in
    the delivery of the same file just before. Every run writes a folder of its
    own, and then the list of deliveries that counts it, so a run that stopped
    half way can be repeated.
    """
    spark = tables.spark
    run = max(snapshot_versions(spark, f"{folder}/posted"), default=0)
    posted = read_version(spark, f"{folder}/posted", run, POSTED_SCHEMA)
    files = tables.files.where(F.col("layout_id").isin(list(card_layouts(tables))))
    order = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    chain = files.select("file_id", "layout_id", F.lag("file_id").over(order).alias("earlier_id"))
    fresh = chain.join(posted, "file_id", "left_anti")
    if not fresh.isEmpty():
        run += 1
        signs = fresh.select(F.col("file_id").alias("posts"), F.explode(F.array(
            F.struct(F.col("file_id").alias("file_id"), F.lit(1).alias("sign")),
            F.struct(F.col("earlier_id").alias("file_id"), F.lit(-1).alias("sign")),
        )).alias("side")).select("posts", "side.*").where("file_id is not null")
        needed = files.join(signs.select("file_id").distinct(), "file_id", "left_semi")
        copies = card_records(tables.holding(needed, tables.lines), keep=("file_id",)).groupBy("file_id", *TRANSACTION).count()
        changes = copies.join(signs, "file_id").groupBy(F.col("posts").alias("file_id"), *TRANSACTION).agg(
            F.sum(F.col("count") * F.col("sign")).alias("quantity")
        )
        changes.where("quantity <> 0").write.mode("overwrite").parquet(f"{folder}/ledger/run={run}")
        write_snapshot(posted.unionByName(fresh.select("file_id", F.lit(run).cast("bigint").alias("run"))), f"{folder}/posted", run)
    if run == 0:
        return spark.createDataFrame([], LEDGER_SCHEMA).drop("run")
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger").where(F.col("run") <= run).drop("run")


def post_card_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ledger of relayed card transactions in which a resend posts only its
    corrections."""
    return post_deliveries(FeedTables(spark, tables_dir, "relay"), scratch_dir(spark, "card-ledger"))
