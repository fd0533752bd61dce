"""Toxicity scores that see through disguised spelling.

A disguised word ("1d10t", "s t u p i d", "loooser") is read as the noisy copy
of a plain one. Its characters span a lattice of what each may stand for, and
a Viterbi search under a character trigram model of the corpus picks the most
likely plain spelling. Restored texts are then scored by words and word
beginnings that labelled documents show to be toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters that digits and signs stand for in disguised words.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Natural-log costs of a sign read as a letter or as the end of a word, of a
#: dropped repeat and of a dropped separator.
SUBSTITUTED, ENDED, REPEATED, SPACED = 1.0, 5.0, 0.5, 0.7
#: Character classes of the model: word boundary, a to z, any other letter.
CLASSES = 28
#: Lengths of word beginnings that count as features of longer words.
PREFIXES = (3, 4, 5, 6, 7, 8)
#: Tokens that a task remembers when it looks for few features, and for all.
CACHED_WORDS, CACHED_FULL = 150_000, 15_000
NOTHING = frozenset()

_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27
_PLAIN = re.compile(r"[^\W\d_]+")
_TRIPLE = re.compile(r"(.)\1\1")
#: A letter and the same again, at once or after separators.
_DOUBLE = re.compile(r"([^\W\d_])[\W_]*+\1")
_LETTERS_APART = re.compile(r"(?<!\S)\S(?:\s++\S){2,}(?!\S)")
_TOGETHER = re.compile(r"[^\W_]{2}")
#: Signs of two letters, which three letters in a row often cannot tell apart.
_EITHER = re.compile(r"[1|]")
#: Signs that are no digits: two of them make a token without letters a word.
_SIGNS = re.compile(r"[@$!|+(€].*[@$!|+(€]")
_EDGES = ".,;:?\"'()[]{}<>*#%&-_/\\…«»“”„"


def _trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES**3, np.int64)
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            if raw := text.as_py():
                code = _CLASS[np.frombuffer(b"  " + raw.lower() + b" ", np.uint8)]
                total += np.bincount((code[:-2] * CLASSES + code[1:-1]) * CLASSES + code[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])


def character_model(texts: DataFrame) -> np.ndarray:
    """Log-probabilities of a character class given the two before it, counted
    over every text. Only the table of at most 28^3 counts reaches the driver."""
    rows = texts.mapInArrow(_trigrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.full(CLASSES**3, 0.1)
    for gram, n in rows:
        counts[gram] += n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: list, doubled: bool = False, one: bool = False) -> str:
    """The likeliest plain spelling of a lower-case ``word``.

    ``model`` is the nested list of a ``character_model``. Signs may stand for
    a letter, end a word or separate letters, and so may spaces; letters of a
    run of three or more may be repeats, and with ``doubled`` also those of a
    pair. The result may hold spaces between words, unless all is said to be
    ``one`` word.
    """
    states = {(0, 0): (0.0, None)}
    for i, char in enumerate(word):
        letter = char.isalpha()
        options = [(char, 0.0)] if letter else [(" ", ENDED if char in LEET else 0.0)] * (not one) + [(x, SUBSTITUTED) for x in LEET.get(char, "")]
        dropped = None
        if letter and (doubled or word[i - 2 : i] == char * 2 or word[i - 1 : i + 2] == char * 3 or word[i - 1 : i] == char and word[i - 3 : i] == char * 3):
            dropped = REPEATED
        elif not letter and char not in LEET:
            dropped = SPACED
        new: dict = {}
        for (a, b), (score, path) in states.items():
            if dropped is not None and (not letter or path and path[0] == char):
                if (a, b) not in new or new[a, b][0] < score - dropped:
                    new[a, b] = (score - dropped, path)
            given = model[a][b]
            for x, cost in options:
                c = 0 if x == " " else ord(x) - 96 if "a" <= x <= "z" else 27
                value = score - cost + (given[c] if b or c else 0.0)
                if (b, c) not in new or new[b, c][0] < value:
                    new[b, c] = (value, (x, path))
        states = new
    path = max(((score + (model[a][b][0] if b else 0.0), n, path) for n, ((a, b), (score, path)) in enumerate(states.items())))[2]
    found = []
    while path:
        found.append(path[0])
        path = path[1]
    return "".join(reversed(found)).strip()


class Features(dict):
    """Token to the features it shows: its plain words and their beginnings,
    or only those in ``wanted``. Remembers a bounded number of tokens.
    ``halves`` are pairs of tokens to be read as one word."""

    def __init__(self, model: np.ndarray, wanted: Iterable[str] | None = None, halves: Iterable[tuple[str, str]] = ()):
        super().__init__()
        seconds: dict = {}
        for a, b in sorted(halves):
            seconds.setdefault(a, []).append(b)
        self.halves = {a: re.compile(rf"{a}(?<![^\W_]{a})\s+(?:{'|'.join(bs)})(?![^\W_])") for a, bs in seconds.items()}
        self.model, self.wanted = model.tolist(), None if wanted is None else frozenset(wanted)

    def __missing__(self, token: str) -> frozenset[str]:
        bare = token.strip(_EDGES)
        words = _PLAIN.findall(bare)
        if words and (words[0] != bare or _TRIPLE.search(bare)) or not words and _SIGNS.search(token):
            bare = bare if words else token
            words += restore(bare, self.model).split()
            if not LEET.keys().isdisjoint(bare) or not _TOGETHER.search(bare):
                words += {restore(_EITHER.sub(x, bare), self.model, one=True) for x in LEET["1"]}
        if words and _DOUBLE.search(bare):
            words += restore(bare, self.model, doubled=True).split()
        found = {w for word in words for w in (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n))}
        found = frozenset(found if self.wanted is None else found & self.wanted)
        if len(self) >= (CACHED_FULL if self.wanted is None else CACHED_WORDS):
            self.clear()
        self[token] = found = found or NOTHING
        return found

    def of(self, text: str | None) -> frozenset[str]:
        text = (text or "").lower()
        tokens = set(text.split())
        tokens.update(" ".join(t.split()) for t in _LETTERS_APART.findall(text))
        for half in self.halves.keys() & tokens:
            tokens.update("".join(t.split()) for t in self.halves[half].findall(text))
        return frozenset().union(*{self[t] for t in tokens})


def most_specific(telling: list) -> list:
    """Features without word beginnings that a longer feature nearly equals:
    one shown by nine tenths of the toxic documents that show the beginning."""
    hits = {r.feature: r.hits for r in telling}
    equalled = set()
    for feature, n in hits.items():
        stem = feature.removesuffix("*")
        equalled |= {b for k in PREFIXES if k < len(stem) + (stem == feature) if (b := f"{stem[:k]}*") != feature and n >= 0.9 * hits.get(b, n + n)}
    return [r for r in telling if r.feature not in equalled]


def learn_lexicon(
    labelled: DataFrame, model: np.ndarray, min_share: float = 0.002, min_precision: float = 0.9
) -> tuple[dict[str, float], float]:
    """Toxic words and word beginnings (the latter end in ``*``) with the share
    of toxic documents among those showing them, and that share among
    documents showing none.

    ``labelled`` has columns text and toxic, and is a sample of bounded size.
    A feature must show in ``min_share`` of the toxic documents and in few
    others. One that shows in ten times that share counts by itself. Rarer ones
    are taken by how many toxic documents they explain beyond those taken
    before, so words that merely come along with telling ones stay out.
    """

    def shown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(model)
        for batch in batches:
            found = [list(features.of(text)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.int64()), pa.array(found, pa.list_(pa.string()))], ["toxic", "shown"])

    totals = {bool(t): n for t, n in labelled.groupBy(F.col("toxic") == 1).count().collect() if t is not None}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    least = max(3, min_share * toxic)
    rows = labelled.select("text", "toxic").where("toxic is not null").mapInArrow(shown, "toxic long, shown array<string>")
    telling = (
        rows.select("toxic", F.explode("shown").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("hits"), F.count("*").alias("docs"))
        .where((F.col("hits") >= least) & (F.col("hits") >= min_precision * F.col("docs")))
    )
    telling = most_specific(telling.collect())
    precision = {r.feature: (r.hits + 0.5) / (r.docs + 1) for r in telling}
    common = {r.feature for r in telling if r.hits >= max(10, 10 * least)}

    def told(texts: pd.Series) -> pd.Series:
        features = Features(model, precision)
        return pd.Series([list(features.of(x)) for x in texts])

    open_docs = Counter()
    told_by = F.pandas_udf(told, "array<string>")
    for r in labelled.where("toxic = 1").select(told_by("text").alias("told")).collect():
        open_docs[frozenset(r.told)] += 1
    lexicon = {f: precision[f] for f in common}
    open_docs = Counter({fs: n for fs, n in open_docs.items() if not fs & common})
    while open_docs:
        gain = Counter()
        for features, n in open_docs.items():
            for f in features:
                gain[f] += n
        best = max(gain, key=lambda f: (gain[f], precision[f], f), default=None)
        if best is None or gain[best] < least:
            break
        lexicon[best] = precision[best]
        open_docs = Counter({fs: n for fs, n in open_docs.items() if best not in fs})
    return lexicon, min(0.49, (sum(open_docs.values()) + 0.5) / (sum(open_docs.values()) + clean + 1))


def split_words(labelled: DataFrame, lexicon: Iterable[str]) -> set[tuple[str, str]]:
    """The ways to write words of the lexicon in two parts of two letters or
    more, but for those whose parts are both words of documents that are not
    toxic ("worth less")."""
    ways = {(w[:i], w[i:]) for w in lexicon if w.isalpha() for i in range(2, len(w) - 1)}
    if not ways:
        return ways
    parts = labelled.sparkSession.createDataFrame([(p,) for p in sorted({p for way in ways for p in way})], "word string")
    words = labelled.where("toxic = 0").select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    plain = {r.word for r in words.join(F.broadcast(parts), "word").distinct().collect()}
    return {way for way in ways if not plain.issuperset(way)}


def toxicity(text: Column, model: np.ndarray, lexicon: dict[str, float], rest: float, halves: Iterable[tuple[str, str]] = ()) -> Column:
    """Chance that a text is toxic: that not all its telling words mislead."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = score.__dict__.setdefault("features", None) or Features(model, lexicon, halves)
        score.features = features
        return pd.Series([1 - (1 - rest) * float(np.prod([1 - lexicon[f] for f in features.of(x)])) for x in texts], dtype="float64")

    return score(text)


def toxicity_of(docs: DataFrame, corpus: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> Column:
    """A score column for ``docs``, learned from ``corpus`` and its labels.

    The character model counts all of ``docs``. The lexicon is learned from at
    most ``max_labelled`` labelled documents, chosen by a hash of their id, and
    never from those that ``held_out`` keeps for testing. Of equal texts with
    different labels, the toxic label counts. Null and empty texts get the
    score of texts without telling words.
    """
    model = character_model(docs.select("text"))
    chosen = (
        labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(max_labelled)
    )
    sample = corpus.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    lexicon, rest = learn_lexicon(sample, model)
    return toxicity(F.col("text"), model, lexicon, rest, split_words(sample, lexicon))


def held_out() -> Column:
    """Whether a document's label is kept for testing: one in five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted.

    Null and empty texts get the score of texts without telling words.
    Repeated rows stay; an empty table gives none.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    score = toxicity_of(docs, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
