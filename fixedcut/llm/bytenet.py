"""Quality of whole texts judged by a small convolutional network over bytes.

A text is read in chunks that overlap by one byte less than a filter spans, so
every stretch of the text meets every filter once. Each filter's strongest
answer in a chunk feeds a layer of hidden units, and their greatest and mean
values over all chunks combine into one probability, whatever the text's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes in a chunk, bytes that a filter spans, numbers that stand for a byte.
CHUNK, SPAN, CODE = 384, 5, 8
FILTERS, HIDDEN = 48, 24
#: The byte behind the end of a text's last chunk; text never holds it.
PADDING = 0xFF
#: Chunks that pass through the filters together.
TOGETHER = 8

STEP = CHUNK - SPAN + 1


def chunked(text: bytes) -> np.ndarray:
    """``text`` as rows of chunks; an empty text is one chunk of padding."""
    n = max(1, -(-(len(text) - SPAN + 1) // STEP))
    padded = np.full(n * STEP + SPAN - 1, PADDING, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteNetwork:
    """The network's weights, how it judges texts and how it learns."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.weights = {
            "codes": draw(0, 1, (256, CODE)),
            "filters": draw(0, (SPAN * CODE) ** -0.5, (SPAN * CODE, FILTERS)),
            "filter_bias": np.zeros(FILTERS),
            "hidden": draw(0, (FILTERS / 2) ** -0.5, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "out": draw(0, 0.1, 2 * HIDDEN),
            "out_bias": np.zeros(1),
        }
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _strongest(self, chunks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's greatest answer per chunk, and where it was given."""
        w, best, where = self.weights, [], []
        for at in range(0, len(chunks), TOGETHER):
            coded = np.take(w["codes"].T, chunks[at : at + TOGETHER], axis=1)
            spans = np.stack([coded[:, :, i : i + STEP] for i in range(SPAN)]).reshape(SPAN * CODE, -1)
            answers = (w["filters"].T @ spans).reshape(FILTERS, -1, STEP)
            best.append(answers.max(axis=2).T)
            if places:
                where.append(answers.argmax(axis=2).T)
        return np.concatenate(best) + w["filter_bias"], np.concatenate(where) if places else None

    def _pooled(self, hidden: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.concatenate((np.maximum.reduceat(hidden, firsts), np.add.reduceat(hidden, firsts) / sizes[:, None]), axis=1)

    def probability(self, text: bytes) -> float:
        """The chance that ``text`` is of high quality."""
        w, chunks = self.weights, chunked(text)
        answers, _ = self._strongest(chunks)
        hidden = np.maximum(np.maximum(answers, 0) @ w["hidden"] + w["hidden_bias"], 0)
        pooled = self._pooled(hidden, np.array([0]), np.array([len(chunks)]))
        return float(1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30))[0]))

    def gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """How each weight moves the log-loss of chunked ``texts``, on average.
        Only the places where filters answered strongest take part."""
        w, chunks = self.weights, np.concatenate(texts)
        sizes = np.array([len(t) for t in texts])
        firsts, of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
        answers, where = self._strongest(chunks, places=True)
        active = np.maximum(answers, 0)
        hidden = np.maximum(active @ w["hidden"] + w["hidden_bias"], 0)
        pooled = self._pooled(hidden, firsts, sizes)
        error = (1 / (1 + np.exp(-(pooled @ w["out"] + w["out_bias"]))) - labels) / len(texts)

        to_pool = error[:, None] * w["out"]
        greatest = ((hidden == pooled[of, :HIDDEN]) & (hidden > 0)).astype(np.float32)
        greatest /= np.maximum(np.add.reduceat(greatest, firsts), 1)[of]  # chunks that tie share alike
        to_hidden = greatest * to_pool[of, :HIDDEN] + (hidden > 0) * (to_pool[:, HIDDEN:] / sizes[:, None])[of]
        to_answers = (to_hidden @ w["hidden"].T) * (answers > 0)
        met = chunks[np.arange(len(chunks))[:, None, None], where[:, :, None] + np.arange(SPAN)]
        coded = w["codes"][met].reshape(len(chunks), FILTERS, SPAN * CODE)
        to_codes = (to_answers[:, :, None] * w["filters"].T).reshape(-1, CODE)
        met = met.ravel()
        return {
            "codes": np.stack([np.bincount(met, to_codes[:, i], 256) for i in range(CODE)], axis=1),
            "filters": np.einsum("cf,cfk->kf", to_answers, coded),
            "filter_bias": to_answers.sum(axis=0),
            "hidden": active.T @ to_hidden,
            "hidden_bias": to_hidden.sum(axis=0),
            "out": pooled.T @ error,
            "out_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: Sequence[bytes], labels: Sequence[int], steps: int = 300, batch: int = 32, rate: float = 0.004) -> ByteNetwork:
        """Learn from labelled texts by Adam's rule, in ``steps`` that meet each
        text about equally often, in an order that depends on their number alone."""
        if not len(texts):
            return self
        texts, labels = [chunked(t) for t in texts], np.asarray(labels, np.float32)
        draws, order = np.random.default_rng(len(texts)), np.array([], int)
        mean, square = ({name: np.zeros_like(x) for name, x in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            if len(order) < batch:
                order = np.concatenate((order, draws.permutation(len(texts))))
            chosen, order = order[:batch], order[batch:]
            for name, g in self.gradients([texts[i] for i in chosen], labels[chosen]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * (1 - 0.9 * step / steps) * move).astype(np.float32)
        return self


def held_out() -> Column:
    """Whether a document's label is kept for testing: one in four."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_quality(corpus: DataFrame, labels: DataFrame, max_labelled: int = 3000, max_bytes: int = 65_536) -> ByteNetwork:
    """A network fitted to a sample of labelled documents.

    ``max_labelled`` labels, chosen by a hash of their document's id, pick the
    documents; those of more than ``max_bytes`` bytes are left out, held-out
    ones are never picked. Rows without a label or an id don't count. Without
    any labels the network knows nothing and its scores mean nothing.
    """
    chosen = (
        labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )
    texts = corpus.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").where(F.octet_length("text") <= max_bytes)
    rows = sorted((r.doc_id, int(r.quality == 1), bytes(r.text)) for r in sample.collect())
    return ByteNetwork().fit([text for _, _, text in rows], [label for _, label, _ in rows])


def quality(text: Column, network: ByteNetwork) -> Column:
    """The chance that a text is of high quality; a null text is an empty one."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([network.probability((t or "").encode()) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")(text)


def score_documents(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, and predicted, which
    is 1 for a score of at least ``threshold``.

    Repeated rows stay; an empty table gives none.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = learned_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
