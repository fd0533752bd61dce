"""The byte network against its plain definition, and on held-out labels."""

import numpy as np
import pytest

from fixedcut.llm import bytenet
from fixedcut.llm.bytenet import CHUNK, HIDDEN, PADDING, SPAN, STEP, ByteNetwork


@pytest.mark.parametrize("size", [0, 1, SPAN, CHUNK - 1, CHUNK, CHUNK + 1, STEP * 3 + SPAN - 1, STEP * 3 + SPAN])
def test_chunks_hold_every_span_once(size):
    text = bytes(i % 251 for i in range(size))
    spans = [bytes(chunk[i : i + SPAN]) for chunk in bytenet.chunked(text) for i in range(STEP)]
    whole = max(0, size - SPAN + 1)
    assert spans[:whole] == [text[i : i + SPAN] for i in range(whole)]
    assert all(PADDING in span for span in spans[whole:])


def plain_probability(weights, text):
    """The definition, one span and one chunk at a time."""
    hidden = []
    for chunk in bytenet.chunked(text):
        spans = [weights["codes"][chunk[i : i + SPAN]].ravel() @ weights["filters"] for i in range(STEP)]
        answers = np.maximum(np.max(spans, axis=0) + weights["filter_bias"], 0)
        hidden.append(np.maximum(answers @ weights["hidden"] + weights["hidden_bias"], 0))
    pooled = np.concatenate((np.max(hidden, axis=0), np.mean(hidden, axis=0)))
    return 1 / (1 + np.exp(-(pooled @ weights["out"] + weights["out_bias"][0])))


TEXTS = [b"", b"short", b"some words " * 90, bytes(range(240)) * 20]


def test_probability_as_defined():
    network = ByteNetwork()
    for text in TEXTS:
        assert network.probability(text) == pytest.approx(plain_probability(network.weights, text), abs=1e-4)


def test_gradients_match_small_changes():
    network, labels = ByteNetwork(), np.array([1, 0, 1, 0])
    network.weights = {name: w.astype(np.float64) for name, w in network.weights.items()}
    assert len(network.weights["out"]) == 2 * HIDDEN

    def loss():
        p = np.array([plain_probability(network.weights, t) for t in TEXTS])
        return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))

    gradients = network.gradients([bytenet.chunked(t) for t in TEXTS], labels)
    for name, w in network.weights.items():
        place = np.unravel_index(np.argmax(np.abs(gradients[name])), w.shape)
        kept, sides = w[place], []
        for change in (1e-5, -1e-5):
            w[place] = kept + change
            sides.append(loss())
        w[place] = kept
        assert gradients[name][place] == pytest.approx((sides[0] - sides[1]) / 2e-5, rel=1e-3)


def test_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    scored = bytenet.score_documents(spark, sf01).join(labels, "doc_id").where("held_out and quality is not null").collect()
    right = [r.predicted == r.quality for r in scored]
    assert len(right) > 50 and np.mean(right) >= 0.93


def test_odd_rows(spark, odd_folder):
    given = spark.read.parquet(f"{odd_folder}/odd/documents.parquet")
    found = bytenet.score_documents(spark, f"{odd_folder}/odd").collect()
    assert sorted((r.doc_id for r in found), key=str) == sorted((r.doc_id for r in given.collect()), key=str)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert bytenet.score_documents(spark, f"{odd_folder}/empty").count() == 0
