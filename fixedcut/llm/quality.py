"""Quality rules for texts, judged together with the host they come from.

Simple counts decide whether a text fails. Hosts differ in how often their
texts fail; a host with few texts says little by itself. A beta prior fitted
to the rates of all hosts pulls every host's rate towards the common one, the
more so the fewer texts it has, and texts of hosts that stay bad are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixedcut.llm.rows import let, staged

SPACES = " \t\n\x0b\f\r"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(windows)
        again = let(
            ordered,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda x, i: F.when(
                        (x["window"] == F.get(s, i - 1)["window"]) | (x["window"] == F.get(s, i + 1)["window"]), x["at"]
                    ),
                ),
                lambda at: at.isNotNull(),
            ),
        )
        steps = let(F.array_sort(again), lambda at: F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(
        starts, lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at"))
    )
    return F.when(F.size(words) > 3, let(windows, covered)).otherwise(0)


def text_counts(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a
    text; all zero for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    counted = let(_words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("again")))
    return [
        counted.alias("words"),
        F.char_length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ]


def host_rates(judged: DataFrame) -> DataFrame:
    """host, n, failed and rate: each host's share of failing texts, shrunk by
    a beta prior whose mean and variance are those of the hosts' own rates,
    less the variance that chance alone explains."""
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed"))
    hosts = staged(hosts, "hosts")
    share = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("failed") / F.sum("n"), F.sum("n"), F.sum(F.col("n") * share * share), F.sum(F.lit(1.0)), F.sum(F.lit(1.0) * F.col("n") * F.col("n"))).first()
    mean, n, squares, count, n_squared = (float(x or 0) for x in total)
    chance = mean * (1 - mean)
    between = squares - n * mean * mean - chance * (count - 1)
    spread = max(between / (n - n_squared / n), 0.0) if count > 1 and n > n_squared / n else 0.0
    strength = min(chance / spread - 1, 1e6) if spread > 0 and chance > spread else (1e6 if spread == 0 else 0.01)
    rate = (F.col("failed") + strength * mean) / (F.col("n") + strength)
    return hosts.select("host", "n", "failed", rate.alias("rate"))


def judge(docs: DataFrame, host: Column, max_rate: float = 0.5) -> DataFrame:
    """Rule counts and verdict for every row of ``docs``.

    A text fails with fewer than 50 words, or when more than half of its words
    stand in repeated windows. It is kept if it passes and its host's shrunk
    failure rate is at most ``max_rate``. Texts without a host share one; null
    texts count as empty. Repeated rows stay.
    """
    rows = docs.select("doc_id", F.coalesce(host.cast("string"), F.lit("")).alias("host"), *text_counts(F.col("text")))
    n, again = F.col("words.n").cast("long"), F.col("words.again").cast("long")
    rows = staged(rows.withColumn("n_words", n).withColumn("n_repeat_words", again).drop("words"), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = rows.withColumn("failed", failed)
    verdicts = host_rates(judged).select("host", F.col("rate").alias("host_rate"))
    return judged.join(verdicts, "host").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & (F.col("host_rate") <= max_rate)).alias("kept"),
        "host",
        "host_rate",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict on every document, its source taken as its host."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.col("source"))
