"""Every operator on tables with missing, empty, repeated and very long values,
and on empty tables."""

import corpus_pipeline
import pytest

from fixedcut.llm import (
    credentials, decontamination, pages, perplexity, pieces, quality, sharding, simhash, toxicity, warc,
)

PER_ROW = {
    "shards": sharding.document_shards,
    "toxicity": toxicity.score_documents,
    "perplexity": perplexity.document_scores,
    "quality": quality.document_quality,
    "secrets": credentials.secret_spans,
    "simhash": simhash.document_groups,
    "tokens": pieces.tokenized_documents,
    "archives": warc.archived_pages,
    "page texts": pages.page_texts,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_a_row_for_every_row(spark, odd_folder, odd_docs, name):
    key = "page_id" if name in ("archives", "page texts") else "doc_id"
    table = "pages" if key == "page_id" else "documents"
    given = spark.read.parquet(f"{odd_folder}/odd/{table}.parquet")
    found = PER_ROW[name](spark, f"{odd_folder}/odd")
    order = lambda df: sorted((r[0] for r in df.select(key).collect()), key=str)
    assert order(found) == order(given)
    assert PER_ROW[name](spark, f"{odd_folder}/empty").count() == 0


def test_leaks_and_pipeline(spark, odd_folder):
    leaks = decontamination.benchmark_leaks(spark, f"{odd_folder}/odd").collect()
    assert [(r.doc_id, r.item_id, r.start, r.matched) for r in leaks] == [(1, 1, 1, 1.0)]
    assert decontamination.benchmark_leaks(spark, f"{odd_folder}/empty").count() == 0
    assert corpus_pipeline.run(spark, f"{odd_folder}/empty").count() == 0
    kept = [r.doc_id for r in corpus_pipeline.run(spark, f"{odd_folder}/odd").collect()]
    assert 1 not in kept and kept.count(5) == 1 and {7, 8} <= set(kept)


def test_stages_keep_columns_of_any_name(spark, odd_folder, odd_docs):
    names = ["fp", "root", "first", "spans", "row_key", "bad_key", "words", "seed"]
    docs = odd_docs.selectExpr("*", *(f"n_chars as {n}" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, f"{odd_folder}/odd")
        assert found.columns == docs.columns and found.count() > 0
