import pytest

#: Made up for the tests: ordinary, empty, missing, repeated and odd texts.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today"),
    (2, ""),
    (3, None),
    (4, "   \t\n "),
    (5, "word"),
    (5, "word"),
    (None, "a text without an id, of several words"),
    (None, None),
    (7, "ÄÖÜ Straße \U0001f642 日本語 ▁ \x00 tab\tand\x0bfeed"),
    (8, "again and again and again and again and again\nline\nline\n\nline"),
    (9, "x" * 5000),
    (10, "long " * 20000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(
        [(i, t, "en", f"host{n % 3}", n) for n, (i, t) in enumerate(ODD_TEXTS)],
        "doc_id long, text string, lang string, source string, n_chars int",
    )


@pytest.fixture(scope="session")
def odd_folder(spark, odd_docs, tmp_path_factory):
    """A table folder with odd rows, and one with the same tables empty."""
    tables = {
        "documents": odd_docs,
        "labels": spark.createDataFrame([(1, 1, 1), (5, 0, None), (None, 1, 0)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, "quick brown fox jumps over the"), (2, None), (None, "")], "item_id long, text string"),
        "pages": spark.createDataFrame(
            [(1, "http://a.example/", "<p>one<p>two"), (2, None, None), (None, "", ""), (4, "x", "<b>" * 3000)], "page_id long, url string, html string"
        ),
    }
    root = tmp_path_factory.mktemp("tables")
    for name, table in tables.items():
        table.write.parquet(f"{root}/odd/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root
