"""Tests for the corpus pipeline on synthetic bad documents, and for all jobs on empty tables."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from cartwake.concurrency import run_concurrently
from cartwake.llm import queries, tables
from cartwake.llm.bpe import decode_tokens
from cartwake.workspace import materialize
from tests.llm.corpus import replace_words, generate_text, insert_words, write_corpus
from tests.shop import collect_sorted_rows

JOBS = [
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.license_notices,
    queries.near_duplicates,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.token_digests,
    queries.toxicity_scores,
    corpus_pipeline.run,
]
BENCHMARK_ITEM = generate_text(9000, 30)
CLEAN_DOCS = {n: generate_text(n) for n in range(100)} | {
    100: None,
    101: "",
    102: generate_text(102, 100_000),
}
BAD_DOCS_BY_STAGE = {
    "toxicity": {
        n: insert_words(generate_text(n), ["idiot", "stupid", "scum"], n)
        for n in range(200, 220)
    },
    "quality_classifier": {
        n: generate_text(n).upper().replace(" ", "!! ") for n in range(300, 320)
    },
    "near_duplicates": {
        400: generate_text(1),
        401: replace_words(generate_text(1), 50),
        402: replace_words(generate_text(2), 0),
    },
    "decontamination": {
        500: f"{generate_text(500)} {BENCHMARK_ITEM} {generate_text(501)}"
    },
    "byte_bpe": {},
}


@pytest.fixture
def corpus(tmp_path):
    documents = [
        row
        for texts in [CLEAN_DOCS, *BAD_DOCS_BY_STAGE.values()]
        for row in texts.items()
    ]
    low_quality = BAD_DOCS_BY_STAGE["quality_classifier"]
    toxic = BAD_DOCS_BY_STAGE["toxicity"]
    labels = [
        (n, int(n not in low_quality), int(n in toxic))
        for n, _ in documents
        if n % 2 == 0
    ]
    return write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(0, BENCHMARK_ITEM)]
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    extra_columns = {
        name: lit("extra") for name in ("score", "predicted", "quotes", "token_ids")
    }
    docs = tables.documents(spark, corpus).withColumns(extra_columns)
    for name, stage in corpus_pipeline.STAGES:
        output = materialize(stage(spark, docs, corpus))
        dropped_ids = set(collect_sorted_rows(docs, "doc_id")) - set(
            collect_sorted_rows(output, "doc_id")
        )
        assert dropped_ids == {(doc_id,) for doc_id in BAD_DOCS_BY_STAGE[name]}, name
        assert name == "byte_bpe" or set(collect_sorted_rows(output)) <= set(
            collect_sorted_rows(docs)
        )
        docs = output
    decoded = docs.select(
        "doc_id",
        decode_tokens(col("token_ids"), tables.load_tokenizer()).cast("string"),
    )
    assert collect_sorted_rows(decoded) == [
        (doc_id, text or "") for doc_id, text in CLEAN_DOCS.items()
    ]


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    results = run_concurrently(
        spark, *[lambda job=job: job(spark, data_dir).collect() for job in JOBS]
    )
    assert results == [[]] * len(JOBS)
