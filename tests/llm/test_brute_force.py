"""Operators against plain statements of the same results."""

import hashlib
import os
import re
import time
from collections import Counter, defaultdict
from math import log10
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from fixedcut.llm import credentials, decontamination, perplexity, quality, sharding, simhash, toxicity
from fixedcut.llm.rows import staged

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return SPACE.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module", params=["odd rows", "sample"])
def folder(request, odd_folder, sf001):
    return f"{odd_folder}/odd" if request.param == "odd rows" else sf001


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_simhash(spark, folder, documents):
    prints = []
    for _, text, _ in documents:
        w = words(text)
        grams = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in range(len(prints)):
        before = list(group)
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    least = defaultdict(list)
    for (doc_id, *_), g in zip(documents, group):
        least[g] += [] if doc_id is None else [doc_id]
    wanted = [(d[0], f"{p:016x}", min(least[g], default=None)) for d, p, g in zip(documents, prints, group)]
    assert rows(simhash.document_groups(spark, folder), "doc_id", "fingerprint", "component_id") == sorted(wanted, key=str)


def test_quality_counts(spark, folder, documents):
    wanted = []
    for doc_id, text, _ in documents:
        text = text or ""
        w = SPACE.findall(text)
        times = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if times[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACE.search(x)]
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        wanted.append((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed))
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows(quality.document_quality(spark, folder), *names) == sorted(wanted, key=str)


def test_known_secrets(spark, folder, documents):
    key = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    wanted = []
    for doc_id, text, _ in documents:
        found = [(m.start(), 0, "assign", m.end()) for m in key.finditer(text or "") if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 24]
        listed = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))
        wanted.append((doc_id, *(sum(f[1] == i for f in found) for i in range(3)), hashlib.sha256(listed.encode()).hexdigest()))
    assert rows(credentials.secret_spans(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(wanted, key=str)


def test_unigram_scores(spark, folder, documents):
    held = {i: i is not None and crc32(str(i).encode()) % 7 == 2 for i, *_ in documents}
    counts = Counter(w for i, text, _ in documents if not held[i] for w in [*words(text), ""])
    n, v = sum(counts.values()), len(counts)
    wanted = defaultdict(list)
    for i, text, _ in documents:
        w = [*words(text), ""]
        wanted[i].append((held[i], len(w), sum(counts[x] > 0 for x in w), n, sum(log10((counts[x] + 1) / (n + v + 1)) for x in w)))
    total = base = 0.0
    for r in perplexity.document_scores(spark, folder).collect():
        exact = [x for x in wanted[r.doc_id] if x[:4] == (r.held_out, r.n_tokens, r.n_known, r.train_tokens) and abs(x[4] - r.base_score) < 1e-6 * len(words("x")) + 1e-9 * abs(x[4])]
        assert exact, r
        wanted[r.doc_id].remove(exact[0])
        if r.held_out:
            total, base = total + r.score, base + r.base_score
    assert not any(wanted.values())
    assert total >= base


def test_benchmark_items(spark, folder, documents):
    split = lambda t: [w for w in re.split(r"[\W_]+", (t or "").lower()) if w]
    items = [(r.item_id, split(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    wanted = set()
    for doc_id, text, _ in documents:
        w = split(text)
        for item_id, item in items:
            if len(item) >= 5 and any(sum(a == b for a, b in zip(item, w[i:])) >= 0.8 * len(item) for i in range(len(w) - len(item) + 1)):
                wanted.add((doc_id, item_id))
    assert rows(decontamination.benchmark_leaks(spark, folder), "doc_id", "item_id") == sorted(wanted, key=str)


def test_shards(spark, folder, documents):
    found = sharding.document_shards(spark, folder).collect()
    slots = defaultdict(list)
    for r in found:
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = sorted((i, len((t or "").encode()) + 1, crc32((t or "").encode())) if i is not None else (-1, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t, _ in documents)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r["size"], r.text_crc32) for r in found) == sizes


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    tested = toxicity.score_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in tested)
    toxic = [r for r in tested if r.toxic]
    assert right >= 0.97 * len(tested)
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic)


def test_word_uses_of_slices():
    """Texts cut from the middle of a batch give the same words and uses."""
    texts = pa.array(["Tide and wind", None, "wind\x0bAND Äther  ", "", "tide tide wind"])
    for start in range(5):
        hashes, uses, starts = perplexity._uses(texts.slice(start))
        expected = Counter()
        for doc, text in enumerate(texts.slice(start).to_pylist()):
            expected.update((xxh3_64_intdigest(w.encode()), doc) for w in [*words(text), ""])
        found = Counter()
        for word, a, b in zip(hashes.view("uint64").tolist(), starts, starts[1:]):
            for use in uses[a:b]:
                found[word, int(use["doc"])] += int(use["n"])
        assert found == expected


def test_samples_follow_three_sweeps(monkeypatch):
    calls = []

    def numbered(customers, *_):
        calls.append(customers)
        return np.full(len(customers), (len(calls) + 1) // 2)

    monkeypatch.setattr(perplexity, "seat", numbered)
    monkeypatch.setattr(perplexity.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    ones = np.ones(perplexity.SAMPLES)
    totals = perplexity.Totals(np.ones(perplexity.CONTEXTS), np.ones((perplexity.CONTEXTS, len(ones))), ones, ones, (0.5, 0.5), 1, 1)
    counts = pa.array([np.array([(7, 2)], perplexity.COUNT).tobytes()])
    batch = pa.RecordBatch.from_arrays([pa.array([1]), counts], ["word", "counts"])
    found = next(perplexity._sweeps(totals, 0)(iter([batch])))
    assert perplexity._unpacked(found.column(1), perplexity.SEATS)[0]["tables"].tolist() == [[4, 5, 6]]


def test_words_with_one_ending_keep_their_own_followers(spark):
    texts = ["rising tide", "falling leaf"] * 40 + ["rising leaf"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.text: r.score for r in perplexity.score_texts(docs, *perplexity.train(docs)).join(docs, "doc_id").collect()}
    assert found["rising tide"] > found["rising leaf"] + 1
    assert sum(10**score for score in found.values()) < 1


def test_chances_after_a_word_add_up_to_one():
    n, of = np.array([1, 1, 2, 90, 1, 7]), np.array([0, 1, 1, 1, 2, 2])
    tables, bonus, weight = perplexity.restaurant(n, np.full(6, 0.1), of, 3, np.random.default_rng(1))
    assert (tables >= 1).all() and (tables <= n).all() and (bonus > 0).all()
    assert np.allclose(weight * (np.bincount(of, bonus) + 1), 1)


def test_words_are_dealt_out_in_blocks():
    """Far fewer rows than words, and every pair of words is in one of them."""
    texts = pa.array([" ".join(f"w{i}" for i in range(40_000)), "w1 w2 w1 w2"])
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), texts], ["doc_id", "text"])
    found = list(perplexity._follow(iter([batch])))
    assert sum(b.num_rows for b in found) <= 10_000
    seen = np.concatenate([perplexity._unpacked(b.column(3), perplexity.SEEN)[0] for b in found])
    assert len(seen) == 40_004 and seen["n"].sum() == 40_006


def test_shuffled_rows_leave_the_disk_once_staged(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: str(files.getAllFiles().mkString(" ")).count("shuffle_")
    before = shuffled()
    found = staged(spark.range(1000).repartition(4, "id"), "numbers", free_shuffles=True)
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before and found.count() == 1000
