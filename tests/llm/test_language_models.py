"""Tests for PPM and the unigram baseline against dictionary-based reference implementations."""

import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import lit

from cartwake.llm.lookups import DocumentBlocks
from cartwake.llm.ppm import PpmModel
from cartwake.llm.ppm_adaptive import with_adaptive_code_length
from cartwake.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs_df,
    generate_text,
    write_corpus,
)
from tests.shop import get_final_plan

END_BYTE = 255
TRAINING_TEXTS = [
    *(generate_text(seed, 60) for seed in range(8)),
    "abracadabra",
    "abracadabra",
    None,
]


def steps(text, order):
    padded = [*[END_BYTE] * order, *(text or "").encode().lower(), END_BYTE]
    return [
        (tuple(padded[i - order : i]), padded[i]) for i in range(order, len(padded))
    ]


def update_context_counts(context_counts, context, byte):
    for start in range(len(context) + 1):
        context_counts[context[start:]][byte] += 1


def chance(context_counts, context, byte, escape):
    escape_prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {
            b: n
            for b, n in context_counts[context[start:]].items()
            if b not in excluded
        }
        discount = 0.5 if escape == "D" else 0
        total = sum(counts.values()) + (len(counts) if escape == "C" else 0)
        if byte in counts:
            return escape_prob * (counts[byte] - discount) / total
        escape_prob *= len(counts) * (1 - discount) / total if counts else 1
        excluded |= counts.keys()
    return escape_prob / (256 - len(excluded))


def reference_ppm(training_texts, text, order, escape):
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for step in steps(training_text, order):
            update_context_counts(context_counts, *step)
    return sum(
        math.log10(chance(context_counts, *step, escape)) for step in steps(text, order)
    )


def reference_adaptive_ppm(text, order, escape, restart_bytes):
    score = 0.0
    for position, step in enumerate(steps(text, order)):
        if position % restart_bytes == 0:
            context_counts = defaultdict(Counter)
        score += math.log10(chance(context_counts, *step, escape))
        update_context_counts(context_counts, *step)
    return score


@pytest.mark.parametrize(("order", "escape"), [(1, "C"), (4, "D"), (5, "C")])
def test_ppm_matches_reference_across_blocks(spark, order, escape):
    texts = [
        *TRAINING_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(99, 3000),
        "ABRACADABRA cadabrab",
    ]
    model = PpmModel.train(make_docs_df(spark, TRAINING_TEXTS), order, escape)
    scores = DocumentBlocks(make_docs_df(spark, texts), block_bytes=4000).look_up(
        model.lookup()
    )
    expected = [reference_ppm(TRAINING_TEXTS, text, order, escape) for text in texts]
    assert collect_column(scores, "score") == pytest.approx(expected, rel=1e-10)


def test_escape_and_exclusion_match_hand_computed_values(spark):
    # Only "a" was seen in the start context, so the escape probability is 1/2. With "a" excluded,
    # P("b") = 1 / (2 counts + 2 escapes). The end byte was seen after "b": probability 1/2.
    model = PpmModel.train(make_docs_df(spark, ["ab"]), order=1, escape="C")
    (row,) = model.score(
        make_docs_df(spark, ["b"]).withColumn("score", lit("extra"))
    ).collect()
    assert (10**row.score, row.bits_per_byte) == pytest.approx((1 / 16, 2))


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores = PpmModel.train(make_docs_df(spark, [])).score(
        make_docs_df(spark, ["", "é" * 700_000])
    )
    assert collect_column(scores, "bits_per_byte") == pytest.approx([8, 8])


@pytest.mark.parametrize(
    ("order", "escape", "restart_bytes"),
    [(1, "C", 7), (4, "D", 1 << 20), (5, "C", 30_000)],
)
def test_adaptive_ppm_matches_reference(spark, order, escape, restart_bytes):
    texts = [
        *TRAINING_TEXTS,
        generate_text(99, 15_000),
        *EDGE_CASE_TEXTS,
        "".join(map(chr, range(3000))),
    ]
    docs = make_docs_df(spark, texts).coalesce(1)
    scores = with_adaptive_code_length(docs, order, escape, restart_bytes=restart_bytes)
    expected = [
        reference_adaptive_ppm(text, order, escape, restart_bytes) for text in texts
    ]
    assert collect_column(scores, "score") == pytest.approx(expected, rel=1e-10)


def test_adaptive_ppm_matches_hand_computed_values(spark):
    # The first "a" has probability 1/256, the second 1 / (1 count + 1 escape) in the empty context.
    # The end byte escapes from "a" with probability 1/2. After exclusion the empty context has
    # no symbols left, so it falls back to a uniform 1/255.
    docs = make_docs_df(spark, ["aa", None]).withColumn("score", lit("extra"))
    scores = with_adaptive_code_length(docs, order=1, escape="C")
    assert [10**-score for score in collect_column(scores, "score")] == pytest.approx(
        [256 * 4 * 255, 256]
    )
    assert "Exchange" not in get_final_plan(scores)
    assert with_adaptive_code_length(make_docs_df(spark, [])).collect() == []


def test_query_trains_without_held_out_fold_and_scores_all_rows(spark, tmp_path):
    def tokenize(text):
        return [
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            END_BYTE,
        ]

    def is_held_out(doc_id):
        return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1

    rows = [
        *enumerate([*TRAINING_TEXTS, *EDGE_CASE_TEXTS] * 2),
        *[(3, "same id")] * 2,
        (None, "no id"),
    ]
    training_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id, text):
        freqs = [counts[token] for token in tokenize(text)]
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in freqs)
        exact_fields = (
            doc_id,
            is_held_out(doc_id),
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        return (
            *exact_fields,
            round(base_score, 5),
            round(reference_ppm(training_texts, text, 4, "D"), 5),
        )

    actual = language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    actual = [
        (*row[:5], round(row.base_score, 5), round(row.score, 5)) for row in actual
    ]
    assert Counter(actual) == Counter(build_expected_row(*row) for row in rows)
