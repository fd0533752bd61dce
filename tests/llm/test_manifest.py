"""The dataset manifest against a plain statement of its rules."""

import zlib
from hashlib import sha256

import pytest

from fixedcut.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top node, and for each node the digests before and after its path."""
    sides, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            sides[i].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
            place[i] = at // 16
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], sides


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row, row.text), row))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[2] for x in sorted(by_source[s], key=lambda x: x[:3])]) for s in order}
    root, outer = tree([trees[s][0] for s in order])
    found = []
    for s, above in zip(order, outer):
        for (_, _, own, row), sides in zip(sorted(by_source[s], key=lambda x: x[:3]), trees[s][1]):
            changed = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and row.text is not None
            node = leaf(row, "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text)) if changed else own
            for before, after in sides + above:
                node = digest(before, node, after)
            proof = digest(*(b + a for b, a in sides + above))
            found.append((row.doc_id, own, trees[s][0], root, proof, node, node == root))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def many_docs(spark):
    """Made up for the test: one source of over two superblocks, some whose
    last run is a single row, one of a single row, and one without a name."""
    sizes = {"big": 8193, "b": 17, "ä": 1, None: 257, "": 16, **{f"s{i}": 1 + i % 3 for i in range(15)}}
    rows, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            n += 1
            rows.append((n * 7919 % 100_003, None if i % 50 == 3 else f"Text {'é' * (i % 4)} No {i}", "en", source, i))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")


def check(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    got = manifest.document_manifest(spark, str(folder)).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs.collect())


def test_every_row_as_stated(spark, many_docs, tmp_path):
    check(spark, many_docs, tmp_path)


def test_missing_and_repeated_rows(spark, odd_docs, tmp_path):
    check(spark, odd_docs, tmp_path)
