"""Tests for the FTRL optimizer and the quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartwake.llm import tables
from cartwake.llm.linear import FtrlOptimizer, SparseRows
from cartwake.llm.quality_classifier import train_quality_classifier
from cartwake.llm.queries import quality_scores
from cartwake.llm.ragged import Ragged
from cartwake.llm.samples import labeled_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs_df,
    make_labels_df,
    generate_text,
    table,
)
from tests.shop import get_final_plan, collect_sorted_rows


def text_for(seed):
    words = generate_text(seed).split()
    low_quality = {
        1: " | ".join(words),
        3: " ".join(word for word in words[:9] for _ in range(12)),
    }
    return low_quality.get(seed % 4, " ".join(words))


def test_single_ftrl_step_matches_hand_computed_weights():
    # Zero weights predict probability 1/2, so the gradients are -1, -0.05 and, for the bias, -1/2.
    row = SparseRows(Ragged(np.array([0, 1]), np.array([0, 2])), np.array([2.0, 0.1]))
    weights = FtrlOptimizer(alpha=0.5, beta=1, l1=0.1, l2=1, epochs=1).weights(
        [row], np.array([1.0]), 3
    )
    assert weights.tolist() == pytest.approx([0.9 / 5, 0, 0, 0.4 / 4])


def test_sharded_training_is_partition_independent_and_generalizes(spark):
    docs = make_docs_df(spark, map(text_for, range(160)))
    labels = make_labels_df(spark, [(n, 1 - n % 2) for n in range(100)])
    scored, scored_repartitioned = (
        train_quality_classifier(
            df, labels, optimizer=FtrlOptimizer(shard_bytes=20_000)
        ).score(docs)
        for df in (docs, docs.repartition(3))
    )
    assert "Exchange" not in get_final_plan(scored)
    assert collect_column(scored, "predicted") == [1, 0] * 80
    assert collect_column(scored, "score") == pytest.approx(
        collect_column(scored_repartitioned, "score")
    )


def test_sample_is_bounded_and_skips_null_and_unmatched_labels(spark):
    docs = table(
        spark, "doc_id long, text string", [(1, "a"), (1, "b"), (2, None), (None, "c")]
    )
    labels = make_labels_df(
        spark, [(1, 1), (1, 0), (1, None), (2, 0), (None, 1), (9, 1)]
    )
    assert collect_sorted_rows(labeled_texts(docs, labels, 10)) == [
        ("", 0.0),
        ("b", 0.5),
    ]
    assert labeled_texts(docs, labels, 1).count() == 1


def test_scores_edge_case_rows_and_overwrites_existing_score_column(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    docs = make_docs_df(spark, texts).withColumns(
        {"score": lit("old"), "label": lit("extra")}
    )
    scored = train_quality_classifier(
        docs, make_labels_df(spark, [(0, 0), (4, 1), (18, 1)])
    ).score(docs)
    scores = collect_column(scored, "score")
    assert scored.columns == [*docs.columns, "predicted"]
    assert all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] and scores[:9] == scores[9:18]


def test_accepts_all_texts_when_labels_are_empty(spark):
    docs = make_docs_df(spark, ["a", None])
    scored = train_quality_classifier(docs, make_labels_df(spark, [])).score(docs)
    assert collect_sorted_rows(scored, "score", "predicted") == [(0.5, 1)] * 2


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored = quality_scores(spark, data_dir).join(
        tables.labels(spark, data_dir, "quality"), "doc_id"
    )
    is_correct = [
        row.predicted == row.label for row in scored.where("held_out").collect()
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
