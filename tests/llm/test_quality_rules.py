"""Tests for text statistics and the likelihood ratio. The low-quality texts are synthetic."""

import math

import pytest
from pyspark.sql.functions import lit

from cartwake.llm import sql, tables
from cartwake.llm.quality_rules import LikelihoodRatio, evaluate_quality
from cartwake.llm.queries import quality_verdicts
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs_df,
    generate_text,
    write_corpus,
)
from tests.shop import get_final_plan, collect_sorted_rows

NO_EVIDENCE = LikelihoodRatio((0.0,))


def test_text_counts_match_hand_computed_values(spark):
    docs = make_docs_df(spark, ["a b c é|\n \n \nx a b c d\nx a b c d"])
    docs = docs.withColumn("n_words", lit("old"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert collect_sorted_rows(evaluate_quality(docs, NO_EVIDENCE), *count_columns) == [
        (14, 15, 1, 1, 13)
    ]


def test_thresholds_are_inclusive(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    docs = make_docs_df(
        spark,
        [make_text(50, 0), make_text(49, 0), make_text(30, 30), make_text(30, 31)],
    )
    assert collect_column(evaluate_quality(docs, NO_EVIDENCE), "kept") == [
        True,
        False,
        True,
        False,
    ]


def test_likelihood_ratio_matches_hand_computed_values(spark):
    # The raw corpus has twice as many n-grams, so each has an expected count of 1/2 in trusted text.
    raw = make_docs_df(spark, ["a b", "c !!", None])
    ratio = LikelihoodRatio.fit(make_docs_df(spark, ["a b"]), raw, smoothing=1)
    expected = [math.log(2 / 1.5), math.log(1 / 1.5), 0]
    assert collect_column(evaluate_quality(raw, ratio), "log_ratio") == pytest.approx(
        expected, abs=1e-6
    )
    assert set(LikelihoodRatio.fit(make_docs_df(spark, []), raw).log_ratios) == {0}


def test_uses_all_trusted_documents_with_small_blocks(spark, tmp_path):
    documents = [(n, generate_text(n)) for n in range(12)]
    labels = [(n, int(n < 8), 0) for n in [*range(10), 0]] + [(None, 1, 0), (99, 1, 0)]
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    docs = tables.documents(spark, data_dir)
    expected = evaluate_quality(
        docs, LikelihoodRatio.fit(docs.where("doc_id < 8"), docs)
    )
    assert collect_sorted_rows(
        quality_verdicts(spark, data_dir, 3)
    ) == collect_sorted_rows(expected)


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\na\r\na",
        "a b a b a",
        "z " * 100_000,
        generate_text(1, 100_000),
    ]
    documents = [*enumerate(texts), (3, "one"), (None, generate_text(2))]
    labels = [(3, 1, 0), (3, 1, 0), (4, None, 0)]
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    verdicts = quality_verdicts(spark, data_dir)
    assert_matches_sql(verdicts.drop("kept", "log_ratio"), sql.TEXT_COUNTS, data_dir)


def test_filters_sample_corpus_by_quality_in_jvm(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = tables.documents(spark, data_dir)
    labels = tables.labels(spark, data_dir, "quality")
    trusted = docs.join(labels.where("label = 1 AND doc_id % 2 = 0"), "doc_id")
    verdicts = evaluate_quality(docs, LikelihoodRatio.fit(trusted, docs))
    assert not any(
        node in get_final_plan(verdicts) for node in ("Python", "Arrow", "lambda")
    )
    held_out = verdicts.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    outcomes = {(row.label, row.kept) for row in held_out if not row.base_failed}
    assert outcomes == {(0, False), (1, True)}
