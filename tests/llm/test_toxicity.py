"""Tests for voters, the label model and the toxicity classifier. All toxic texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cartwake.llm import tables
from cartwake.llm.label_model import LabelModel
from cartwake.llm.queries import toxicity_scores
from cartwake.llm.toxicity import train_toxicity_model
from cartwake.llm.voters import VoteCollector, Lexicon, RegexVoter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs_df,
    make_labels_df,
    generate_text,
    insert_words,
    table,
)

SYNTHETIC_INSULTS = ["grolxa", "grolxen", "grolxit", "wyrkt"]


def test_lexicons_match_words_and_stems_and_regexes_match_substrings():
    voters = [
        Lexicon.of("any", "fool idiot*"),
        Lexicon.of("dense", "fool", min_hits=2, min_share=0.5),
        RegexVoter("loud", "!!"),
    ]
    texts = ["Fool!", "foolproof", "IDIOTIC!!", "fool, fool", "a fool and a fool", ""]
    assert VoteCollector(voters)(pa.array(texts)).to_pylist() == [
        0b001,
        0,
        0b101,
        0b011,
        0b001,
        0,
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.01, 0.10, 0.40], [0.70, 0.60, 0.50, 0.40, 0.05]]
    )
    votes = rng.random((len(is_toxic), 5)) < vote_rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(is_toxic)) < 0.01)])
    voter_labels = np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.zeros((2, len(counts))), voter_labels)

    true_accuracies = [
        np.mean(is_toxic[votes[:, v]] == voter_labels[v]) for v in range(6)
    ]
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies.tolist() == pytest.approx(true_accuracies, abs=0.03)
    assert model.correlations[3, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    correlated_votes = np.array([[False, False, False, True, False, True]])
    true_posterior = is_toxic[(votes == correlated_votes).all(axis=1)].mean()
    assert model.posterior(correlated_votes)[0] == pytest.approx(
        true_posterior, abs=0.02
    )


def test_generalizes_beyond_voter_coverage_without_labels(spark):
    texts = [generate_text(seed) for seed in range(300)]
    known_insults = ["idiot", "moron", "stupid", "pathetic"]
    for seed in range(300, 340):
        texts.append(
            insert_words(
                insert_words(generate_text(seed), known_insults, seed),
                SYNTHETIC_INSULTS,
                seed,
            )
        )
    model = train_toxicity_model(make_docs_df(spark, texts))
    unseen_docs = make_docs_df(
        spark,
        [
            generate_text(900),
            insert_words(generate_text(901), SYNTHETIC_INSULTS, 0, count=12),
        ],
    )
    assert (
        collect_column(model.score(make_docs_df(spark, texts)), "predicted")
        == [0] * 300 + [1] * 40
    )
    assert collect_column(model.score(unseen_docs), "predicted") == [0, 1]
    assert model.accuracies()["name_calling"] > 0.9


def test_learns_out_of_lexicon_insults_from_labels(spark):
    texts = [
        (
            generate_text(n)
            if n % 8
            else insert_words(generate_text(n), SYNTHETIC_INSULTS, n)
        )
        for n in range(400)
    ]
    labels = make_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(200)])
    docs = make_docs_df(spark, texts)
    assert (
        collect_column(train_toxicity_model(docs, labels).score(docs), "predicted")
        == [1, *[0] * 7] * 50
    )


def test_edge_case_rows_are_scored_as_non_toxic(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = table(spark, "doc_id long, text string", rows)
    docs = docs.withColumns(
        {name: lit("extra") for name in ("votes", "label", "score")}
    )
    labels = make_labels_df(spark, [(0, None), (None, 1), (3, 0), (3, 0), (99, 1)])
    scored = train_toxicity_model(docs, labels).score(docs).collect()
    assert len(scored) == len(rows) and all(0 <= row.score < 0.5 for row in scored)


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = toxicity_scores(spark, data_dir).join(
        tables.labels(spark, data_dir, "toxic"), "doc_id"
    )
    predicted, label = np.array(
        scored.where("held_out").select("predicted", "label").collect()
    ).T
    assert label[predicted == 1].mean() >= 0.9 and predicted[label == 1].mean() >= 0.9
