"""How steadily feeds are delivered, and when their quality broke."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.records import VALID
from ..sources.feeds import FeedTables
from .multi import line_status

#: A file's feed: its name up to the first date between underscores.
FEED_NAME = r"(?s)\A(.*?)_[0-9]{8}_"


def missing_deliveries_of(files: DataFrame) -> DataFrame:
    """Per feed, the days it delivered and the days on which it should have.

    A weekday is due if the feed delivered on at least two of its dates and on
    more than half of them between the first and the last. Days count as long
    as any feed delivered on or after them.
    """
    dated = files.where(F.col("business_date").isNotNull())
    days = (
        dated.where(F.col("file_name").rlike(FEED_NAME))
        .select(F.regexp_extract("file_name", FEED_NAME, 1).alias("feed"), "business_date")
        .distinct()
    )
    weekdays = days.groupBy("feed", F.dayofweek("business_date").alias("weekday")).agg(
        F.collect_list("business_date").alias("days"), F.min("business_date").alias("first"), F.max("business_date").alias("last")
    )
    latest = dated.agg(F.max("business_date").alias("latest"))
    n, weeks = F.size("days"), F.date_diff("last", "first") / 7 + 1
    due = F.sequence("first", "latest", F.expr("interval 7 days"))
    missing = F.when((n >= 2) & (n * 2 > weeks), F.array_except(due, F.col("days"))).otherwise(F.slice("days", 1, 0))
    per_feed = weekdays.join(F.broadcast(latest)).groupBy("feed").agg(
        F.sum(n).alias("delivered"), F.sort_array(F.flatten(F.collect_list(missing))).alias("missing")
    )
    return per_feed.select("feed", F.col("delivered").cast("bigint").alias("delivered"), "missing")


def missing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business days on which a file that usually comes never came."""
    return missing_deliveries_of(FeedTables(spark, tables_dir).files)


# The same in plain SQL (DuckDB dialect) over feed_files; the tests compare.
MISSING_DELIVERIES_SQL = r"""
WITH days AS (
    SELECT DISTINCT regexp_extract(file_name, '^((?s:.)*?)_[0-9]{8}_', 1) AS feed, business_date AS day
    FROM feed_files
    WHERE regexp_matches(file_name, '^(?s:.)*?_[0-9]{8}_') AND business_date IS NOT NULL
), weekdays AS (
    SELECT feed, dayofweek(day) AS weekday, count(*) AS n, min(day) AS first, max(day) AS last
    FROM days GROUP BY ALL
), due AS (
    SELECT feed, unnest(generate_series(first, (SELECT max(business_date) FROM feed_files), INTERVAL 7 DAY))::DATE AS day
    FROM weekdays
    WHERE n >= 2 AND 2 * n > (last - first) / 7 + 1
), missed AS (
    SELECT feed, list(day ORDER BY day) AS missing FROM due ANTI JOIN days USING (feed, day) GROUP BY feed
)
SELECT feed, count(*) AS delivered, coalesce(any_value(missing), []::DATE[]) AS missing
FROM days LEFT JOIN missed USING (feed)
GROUP BY feed
"""

#: Least lines on either side of a break, and the least rise of the reject share.
BREAK_LINES, BREAK_RISE = 100, 0.1


def reject_bursts_of(tables: FeedTables) -> DataFrame:
    """Per feed (sender and declared layout), the day from which its lines are
    rejected much more often than before.

    Lines are counted per day first, so a feed's history is a few numbers per
    day whatever its size. Of several days, the one that splits the shares most
    clearly counts.
    """
    status = line_status(tables, distinct=True, extra=("sender", "business_date"))
    daily = status.groupBy("sender", "layout_id", "business_date").agg(
        F.count("*").alias("lines"), F.count_if(F.col("Error") != VALID).alias("rejected")
    )
    feed = Window.partitionBy("sender", "layout_id")
    so_far = feed.orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select(
        "sender", "layout_id", "business_date",
        F.coalesce(F.sum("lines").over(so_far), F.lit(0)).alias("n1"), F.sum("rejected").over(so_far).alias("r1"),
        F.sum("lines").over(feed).alias("n"), F.sum("rejected").over(feed).alias("r"),
    ).withColumn("n2", F.col("n") - F.col("n1"))
    before = F.try_divide("r1", "n1")
    after = (F.col("r") - F.coalesce("r1", F.lit(0))) / F.col("n2")
    shares = split.withColumns({"before": before, "after": after}).withColumn("rise", F.col("after") - F.col("before"))
    broke = (F.col("n1") >= BREAK_LINES) & (F.col("n2") >= BREAK_LINES) & (F.col("rise") >= BREAK_RISE)
    clearness = F.col("n1") * F.col("n2") * F.col("rise") * F.col("rise")
    best = F.max_by(F.struct("business_date", "before", "after"), F.when(broke, F.struct(clearness, -F.unix_date("business_date"))))
    return shares.groupBy("sender", "layout_id").agg(best.alias("best")).select(
        F.lit(tables.area).alias("area"), "sender", "layout_id",
        F.col("best.business_date").alias("broke_on"), F.col("best.before").alias("share_before"), F.col("best.after").alias("share_after"),
    )


def reject_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each feed's quality broke, if it did, among files
    received directly and those relayed."""
    return reduce(DataFrame.unionByName, (reject_bursts_of(FeedTables(spark, tables_dir, area)) for area in ("feed", "relay")))
