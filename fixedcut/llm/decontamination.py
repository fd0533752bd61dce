"""Finding benchmark passages in documents, tolerant of changed words.

A spaced seed is a fixed mask over consecutive words: only the words it keeps
are hashed, so a window still matches when an ignored word was changed. Every
benchmark window is hashed under each mask and joined with the hashes of all
document windows; the text around each hit is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixedcut.llm.rows import free_name, let, row_key, staged

#: 1 keeps a word of the window, 0 ignores it. Together the two masks meet
#: every passage of 12 words or more of which a fifth was changed.
MASKS = ("11111", "111011")
#: Items shorter than that leave fewer words between two changes. These masks
#: meet each of 5 to 11 words of which a fifth was changed, wherever that is.
SHORT, SHORT_MASKS = 12, ("1111", "10111", "11011", "11101")
#: Fewer words prove nothing.
LEAST = 5
#: Words in a row of an item that prove a leak by themselves when enough of them
#: stand in a document. Common phrases are shorter, so clean documents stay.
PASSAGE = 20
#: Benchmark windows are sent to every task up to this number, about 10 MB.
BROADCAST_WINDOWS = 200_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def seeds(words: Column, masks: tuple[str, ...] = MASKS) -> Column:
    """One struct (at, seed) for every window of ``words`` under every mask."""

    def under(mask: str) -> Column:
        kept = [i for i, x in enumerate(mask) if x == "1"]
        starts = F.when(F.size(words) >= len(mask), F.sequence(F.lit(0), F.size(words) - len(mask)))
        hashed = F.transform(
            starts,
            lambda at: F.struct(at.alias("at"), F.xxhash64(F.lit(mask), *(F.get(words, at + i) for i in kept)).alias("seed")),
        )
        return F.coalesce(hashed, F.array().cast("array<struct<at:int,seed:bigint>>"))

    return F.concat(*map(under, masks))


def holds_passage(found: Column, min_match: float) -> Column:
    """Whether ``PASSAGE`` words in a row have a share of ``min_match`` found;
    ``found`` tells for each word of an item whether it is in its place."""
    count = lambda flags: F.size(F.filter(flags, lambda x: x))
    enough = min_match * PASSAGE
    starts = F.sequence(F.lit(0), F.size(found) - PASSAGE)
    within = F.exists(starts, lambda at: count(F.slice(found, at + 1, F.lit(PASSAGE))) >= enough)
    return F.when((F.size(found) >= PASSAGE) & (count(found) >= enough), within).otherwise(F.lit(False))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_match: float = 0.8) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns, for each distinct (doc_id, text) and item, row_key, doc_id,
    item_id, start (the word at which the item begins in the document) and
    matched, the share of the item's words found in their places. At least
    ``min_match`` is asked of the whole item or of some ``PASSAGE`` words in a
    row, so items quoted in part or cut off count too. Items of fewer than five
    words prove nothing and match no document; null texts hold no item. Repeated
    rows give one row; a repeated item_id with several texts gives its best match.
    """
    items = benchmark.select("item_id", let(words_of(F.col("text")), lambda w: w).alias("item")).distinct()
    items = items.where(F.size("item") >= LEAST)
    own_seeds = F.when(F.size("item") < SHORT, seeds(F.col("item"), SHORT_MASKS)).otherwise(seeds(F.col("item")))
    windows = items.select("item_id", "item", F.explode(own_seeds).alias("s"))
    windows = staged(windows.select("item_id", "item", F.col("s.at").alias("item_at"), "s.seed"), "benchmark-windows")
    placed = windows.select("seed", F.xxhash64("item_id", "item").alias("item_key"), "item_at")
    if windows.count() <= BROADCAST_WINDOWS:
        placed = F.broadcast(placed)
    # Documents are hashed under the masks that some item uses.
    sizes = windows.agg(F.min(F.size("item")).alias("least"), F.max(F.size("item")).alias("most")).first()
    masks = (MASKS if (sizes.most or 0) >= SHORT else ()) + (SHORT_MASKS if (sizes.least or SHORT) < SHORT else ())
    texts = docs.select("doc_id", row_key().alias("row_key"), "text")
    hits = (
        texts.select("row_key", F.explode(let(words_of(F.col("text")), lambda w: seeds(w, masks or MASKS))).alias("s"))
        .select("row_key", "s.*")
        .join(placed, "seed")
        .select("row_key", "item_key", (F.col("at") - F.col("item_at")).alias("start"))
        .distinct()
    )
    hits = staged(hits, "seed-hits")
    whole = (
        texts.join(hits.select("row_key").distinct(), "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row_key", "doc_id", let(words_of(F.col("text")), lambda w: w).alias("words"))
    )
    known = windows.select(F.xxhash64("item_id", "item").alias("item_key"), "item_id", "item").distinct()
    found = F.transform(
        "item",
        lambda word, i: F.coalesce(word == F.when(F.col("start") + i >= 0, F.get("words", F.col("start") + i)), F.lit(False)),
    )
    judged = let(
        found,
        lambda f: F.struct((F.size(F.filter(f, lambda x: x)) / F.size(f)).alias("matched"), holds_passage(f, min_match).alias("passage")),
    )
    return (
        hits.join(known, "item_key")
        .join(whole, "row_key")
        .select("row_key", "doc_id", "item_id", "start", judged.alias("judged"))
        .select("row_key", "doc_id", "item_id", "start", "judged.*")
        .where((F.col("matched") >= min_match) | F.col("passage"))
        .groupBy("row_key", "doc_id", "item_id")
        .agg(F.max_by("start", F.struct("matched", -F.col("start"))).alias("start"), F.max("matched").alias("matched"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns as given."""
    name = free_name(docs, "bad_key")
    bad = contaminated(docs, benchmark).select(F.col("row_key").alias(name)).distinct()
    return docs.join(bad, row_key() == F.col(name), "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, over all documents."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated(docs, benchmark).select("doc_id", "item_id", "start", "matched")
