"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from cartwake.llm import jaccard, sql, tables
from cartwake.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_components,
)
from cartwake.llm.queries import near_duplicates
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    replace_words,
    generate_text,
    table,
    write_corpus,
)
from tests.shop import collect_sorted_rows


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def make_overlapping_texts():
    """Build incrementally edited copies, a long near-duplicate chain and boilerplate-heavy texts."""
    rng = random.Random(0)
    texts = [generate_text(1), generate_text(2, 60)]
    for i in range(150):
        texts.append(
            replace_words(rng.choice(texts), rng.randrange(130), word=f"edit{i}")
        )
    texts += [make_numbered_words(start, start + 50) for start in range(0, 160, 4)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, seed % 14)}"
        for seed in range(100, 160)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(4)] * 30,
        generate_text(4).upper(),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(group_size=3, block_bytes=20_000)]
)
@pytest.mark.usefixtures("as_if_large")
def test_finds_all_edges_regardless_of_group_and_block_size(spark, tmp_path, join):
    data_dir = write_corpus(
        tmp_path, documents=list(enumerate(make_overlapping_texts()))
    )
    components = near_duplicate_components(tables.documents(spark, data_dir), join)
    assert_matches_sql(components, sql.NEAR_DUPLICATES, data_dir)


@pytest.mark.usefixtures("as_if_large")
def test_skipping_intra_cluster_edges_preserves_components(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=list(enumerate(make_overlapping_texts()))
    )
    deduplicated = drop_near_duplicates(
        tables.documents(spark, data_dir), JaccardJoin(group_size=3)
    )
    expected_sql = (
        f"SELECT DISTINCT component_id AS doc_id FROM ({sql.NEAR_DUPLICATES})"
    )
    assert_matches_sql(deduplicated.select("doc_id"), expected_sql, data_dir)


def test_large_cluster_avoids_comparing_all_group_pairs(spark, monkeypatch):
    original_links, input_counts = jaccard._links, []

    def spy_on_links(matrix, group_pairs, min_percent):
        input_counts.append((matrix.count(), group_pairs.count()))
        return original_links(matrix, group_pairs, min_percent)

    monkeypatch.setattr(jaccard, "_links", spy_on_links)
    texts = [
        replace_words(make_numbered_words(0, 200), *positions)
        for positions in combinations(range(0, 200, 3), 2)
    ]
    deduplicated = drop_near_duplicates(
        make_docs_df(spark, texts), JaccardJoin(group_size=16)
    )
    assert collect_sorted_rows(deduplicated, "doc_id") == [(0,)]
    group_counts, pair_counts = zip(*input_counts, strict=True)
    assert max(group_counts) > 130 and sum(pair_counts) < 5 * max(group_counts)


def test_matches_brute_force_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(near_duplicates(spark, data_dir), sql.NEAR_DUPLICATES, data_dir)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    # The first pair shares 80 of 100 shingles and the second 79 of 100. The two longest texts
    # differ only in their last third.
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(200, 304),
        make_numbered_words(200, 283),
    ]
    prefix = make_numbered_words(1000, 101_000)
    texts += [f"{prefix} {generate_text(seed, 50_000)}" for seed in (1, 2)] + [
        prefix,
        f"{prefix} more",
    ]
    rows = collect_sorted_rows(
        near_duplicate_components(make_docs_df(spark, texts)), "doc_id", "component_id"
    )
    assert [component_id for _, component_id in rows] == [0, 0, 2, 3, 4, 5, 6, 6]


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    expected_rows = [
        (1, text_a),
        (1, text_b),
        (5, None),
        (6, ""),
        (7, ""),
        (None, text_c),
    ]
    duplicate_rows = [
        (1, text_a),
        (2, replace_words(text_a, 0)),
        (None, text_b),
        (5, None),
        (None, text_c),
    ]
    docs = table(spark, "doc_id long, text string", duplicate_rows + expected_rows)
    docs = docs.withColumns(
        {name: lit("extra") for name in ("row", "identity", "n_links")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == collect_sorted_rows(
        table(spark, "id long, text string", expected_rows)
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="percentage"):
        JaccardJoin(min_percent=0)
