"""Secrets in text: known formats, and tokens too random to be words.

Known formats are found by pattern. Other long tokens are read in the encoding
their characters suggest and put through a battery of randomness tests: even
use of the alphabet (chi-squared), runs of its halves, and correlation of
neighbouring symbols. What passes may still be an odd word, more easily so the
shorter it is, so a limit on false discoveries is kept within each encoding
and length band, over the tokens of the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import pi, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixedcut.llm.rows import blocks, free_name, in_order, let

#: Known formats in the order in which spans of one start are listed: name,
#: pattern, the group whose length counts, and its least length.
FORMATS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: Cheap patterns that every text with a match of the format contains.
HINTS = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["' ]*[:=]""", "access": "AKIA[A-Z0-9]{16}", "hex": "(?<![0-9a-f])[0-9a-f]{24}"}
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Length bands begin at these lengths.
BANDS = (20, 28, 40, 64)
RANDOM = "random"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,token:string>>"


@dataclass(frozen=True)
class Encoding:
    """An alphabet, the pattern of tokens written in it, and how often two
    characters of a token made of words or numbers are the same."""

    name: str
    alphabet: str
    pattern: str
    coincidence: float


DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (
    Encoding("hex", DIGITS + "abcdef", "^([0-9a-f]+|[0-9A-F]+)$", 0.25),
    Encoding("base32", UPPER + "234567", "^[A-Z2-7]+$", 0.075),
    Encoding("base64", UPPER + UPPER.lower() + DIGITS + "+/", "", 0.065),
)


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Structs (start, rank, kind, end, token) of all matches whose ``group``
    has ``least`` characters. Matches that fail still consume their text."""
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
        F.split(text, pattern, -1).alias("before"),
    )

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.char_length(x["before"])
        end = start + F.char_length(F.coalesce(x["whole"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), x["whole"].alias("token"))
        return end, F.when(F.char_length(x["part"]) >= least, F.array(span)).otherwise(F.array().cast(SPANS))

    return in_order(found, F.lit(0), SPANS, step)


def known_secrets(text: Column) -> Column:
    """Spans of known formats, by start and then format. Null has none."""
    text = F.coalesce(text, F.lit(""))
    each = [F.when(text.rlike(HINTS[k]), _spans(text, k, i, p, g, n)).otherwise(F.array().cast(SPANS)) for i, (k, p, g, n) in enumerate(FORMATS)]
    return F.array_sort(F.concat(*each))


def _lower_tail(z: Column) -> Column:
    """Chance that a standard normal value lies below ``z``; 1 for z > 0."""
    x = F.greatest(-z, F.lit(1e-6))
    return F.when(z > 0, 1.0).otherwise(F.exp(-x * x / 2) * (1 - F.exp(-1.4 * x)) / (1.135 * sqrt(2 * pi) * x))


def battery(token: Column, encoding: Encoding) -> Column:
    """Struct (looks_random, doubt) of a token in an encoding.

    ``looks_random`` is true if none of the three tests finds a pattern at a
    level of one in a thousand. ``doubt`` is the chance that a token of that
    length made of words or numbers uses the alphabet so evenly.
    """
    size = len(encoding.alphabet)
    codes = F.array(*(F.lit(c) for c in encoding.alphabet))
    n = F.char_length(token).cast("double")
    squares = F.aggregate(codes, F.lit(0.0), lambda sum_, c: sum_ + F.pow(n - F.char_length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    chi = squares * size / n - n
    even = F.abs(chi - (size - 1)) / sqrt(2 * (size - 1))
    halves = F.translate(token, encoding.alphabet, "0" * (size // 2) + "1" * (size // 2))
    ones = F.char_length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    turns = F.regexp_count(halves, F.lit("(?<=0)1|(?<=1)0")) + 1
    mean = 2 * ones * (n - ones) / n + 1
    runs = F.abs(turns - mean) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
    middle, spread = (size - 1) / 2, (size * size - 1) / 12
    values = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(encoding.alphabet), c) - 1 - middle)
    pairs = let(values, lambda v: F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: a * b))
    serial = F.abs(F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b)) / (spread * F.sqrt(n - 1))
    excess = size * encoding.coincidence - 1
    doubt = _lower_tail((chi - (size - 1) - excess * n) / F.sqrt(2 * (size - 1) + 4 * excess * n))
    return F.struct(((even < 4.5) & (runs < 3.3) & (serial < 3.3)).alias("looks_random"), doubt.alias("doubt"))


def odd_tokens(text: Column) -> Column:
    """Spans of long tokens with band (encoding and length) and doubt. Tokens
    that a test shows to follow a pattern have doubt 1, pure numbers are left
    out."""
    text = F.coalesce(text, F.lit(""))
    spans = F.filter(_spans(text, RANDOM, len(FORMATS), TOKEN, 0, BANDS[0]), lambda s: ~s["token"].rlike("^([0-9]+|[^0-9A-Za-z]+)$"))

    def judged(s: Column) -> Column:
        token = s["token"]
        kind, test = F.lit(ENCODINGS[-1].name), battery(F.translate(token, "-_", "+/"), ENCODINGS[-1])
        for e in reversed(ENCODINGS[:-1]):
            plain = F.lower(token) if e.name == "hex" else token
            kind, test = F.when(token.rlike(e.pattern), e.name).otherwise(kind), F.when(token.rlike(e.pattern), battery(plain, e)).otherwise(test)
        length = F.char_length(token)
        band = sum(((length >= b).cast("int") for b in BANDS[1:]), F.lit(0))
        doubt = let(test, lambda t: F.when(t["looks_random"], t["doubt"]).otherwise(1.0))
        return s.withField("band", F.concat_ws("-", kind, band.cast("string"))).withField("doubt", doubt)

    kind = "array<struct<start:int,rank:int,kind:string,end:int,token:string,band:string,doubt:double>>"
    return F.when(text.rlike(TOKEN), F.transform(spans, judged)).otherwise(F.array().cast(kind))


def discovery_limits(texts: DataFrame, false_share: float = 0.01) -> dict[str, float]:
    """Per band, the largest doubt at which at most ``false_share`` of the
    tokens reported are expected to be ordinary (Benjamini and Hochberg's
    rule), from the tokens of all texts. Doubts are counted in tenths of a
    power of ten, so only a few rows per band are ranked."""
    step = F.floor(-10 * F.log10(F.greatest(F.col("s.doubt"), F.lit(1e-30)))).cast("int").alias("step")
    counts = texts.select(F.explode(odd_tokens(F.col("text"))).alias("s")).groupBy("s.band", step).count().collect()
    limits: dict[str, float] = {}
    for band in {r.band for r in counts}:
        own = sorted(((r.step, r["count"]) for r in counts if r.band == band), reverse=True)
        total, so_far = sum(n for _, n in own), 0
        for at, n in own:
            so_far += n
            if 10 ** (-at / 10) <= false_share * so_far / total:
                limits[band] = 10 ** (-at / 10)
    return limits


def all_secrets(text: Column, limits: dict[str, float]) -> Column:
    """Spans of known formats, and of random tokens that none of them meets."""
    if not limits:
        return known_secrets(text)
    bands = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))

    odd = F.filter(odd_tokens(text), lambda s: s["doubt"] <= F.coalesce(bands[s["band"]], F.lit(-1.0)))
    odd = F.transform(odd, lambda s: s.dropFields("band", "doubt"))
    return let(known_secrets(text), lambda known: F.array_sort(F.concat(known, apart_from(odd, known))))


def apart_from(tokens: Column, known: Column) -> Column:
    """The spans of ``tokens``, none of which overlap, that no span of
    ``known`` overlaps. Both are passed once, in order of their starts: a token
    is held back until the next span shows whether it reaches into the token."""
    none = F.array().cast(SPANS)

    def step(carry: Column, x: Column) -> tuple[Column, Column]:
        held, reach = carry["held"], carry["reach"]
        is_token = x["kind"] == RANDOM
        free = F.filter(held, lambda t: is_token | (t["end"] <= x["start"]))
        now_held = F.when(is_token & (x["start"] >= reach), F.array(x)).otherwise(none)
        now_reach = F.when(is_token, reach).otherwise(F.greatest(reach, x["end"]))
        return F.struct(now_held.alias("held"), now_reach.alias("reach")), free

    carry = F.struct(none.alias("held"), F.lit(0).alias("reach"))
    return in_order(F.array_sort(F.concat(known, tokens)), carry, SPANS, step, lambda c: c["held"])


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; where secrets
    overlap, one mark stands for them. Columns are returned as given, and so
    are null and empty texts and repeated rows."""
    spans = free_name(docs, "spans")
    found = docs.withColumn(spans, all_secrets(F.col("text"), discovery_limits(docs.select("text"))))
    clean = without_spans(F.col("text"), F.col(spans), mark)
    return found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))).select(*(F.col(f"`{c}`") for c in docs.columns))


def without_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of ``spans``, given by start. The parts
    between them are cut in blocks: finding a position in a text means reading
    up to it, which must not happen from the beginning for every span."""

    def part(start: Column, end: Column) -> Column:
        return F.array(F.struct(start.alias("start"), end.alias("end")))

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        before = F.when(s["start"] >= at, part(at, s["start"])).otherwise(F.array().cast(kind))
        return F.greatest(at, s["end"]), before

    def cut(block: Column) -> Column:
        first = block[0]["start"]
        around = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)
        return let(around, lambda a: F.array_join(F.transform(block, lambda p: F.substring(a, p["start"] - first + 1, p["end"] - p["start"])), mark))

    kind = "array<struct<start:int,end:int>>"
    kept = in_order(spans, F.lit(0), kind, step, lambda at: part(at, F.char_length(text)))
    return F.array_join(F.transform(blocks(kept), cut), mark)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, counts per known format, a SHA-256
    of their spans, and all spans as kind:start:end in code points.

    Null and empty texts have none. Repeated rows stay.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    spans = all_secrets(F.col("text"), discovery_limits(docs.select("text")))
    found = docs.select("doc_id", F.transform(spans, lambda s: s.dropFields("token")).alias("s"))
    known = F.filter("s", lambda s: s["kind"] != RANDOM)
    return found.select(
        "doc_id",
        *((F.size("s") - F.size(F.array_remove("s.kind", k))).cast("long").alias(f"n_{k}") for k, *_ in FORMATS),
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("s")).alias("spans"),
    )
