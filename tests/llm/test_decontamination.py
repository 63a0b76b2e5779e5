"""Tests for sliding-window SimHash, Hamming distance search and benchmark quote detection."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartwake.llm.decontamination import (
    QuoteSearchConfig,
    drop_contaminated,
    with_benchmark_quotes,
)
from cartwake.llm.queries import benchmark_contamination
from cartwake.llm.ragged import Ragged, lengths_to_offsets
from cartwake.llm.simhash import HammingIndex, WindowShape, sliding_simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs_df,
    replace_words,
    generate_text,
    table,
)
from tests.shop import get_final_plan, read_table, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def random_hashes(count):
    return np.random.default_rng(count).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize(
    "shapes",
    [
        [WindowShape(1, 5), WindowShape(4, 16), WindowShape(4, 20)],
        [WindowShape(64, 256)],
    ],
)
def test_simhash_is_bitwise_majority_of_word_hashes(shapes):
    word_hashes = Ragged(random_hashes(433), lengths_to_offsets([30, 0, 3, 400]))
    for (stride, size), starts, fingerprints in sliding_simhash(word_hashes, shapes):
        assert starts.tolist() == [
            *range(0, 31 - size, stride),
            *range(33, 434 - size, stride),
        ]
        for start, fingerprint in zip(starts, fingerprints, strict=True):
            window = word_hashes.values[start : start + size]
            majority_bits = [
                bit for bit in range(64) if 2 * (window >> bit & 1).sum() > size
            ]
            assert fingerprint == sum(1 << bit for bit in majority_bits)


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    fingerprints = random_hashes(600)
    rng = np.random.default_rng(0)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 12]) for n in range(600)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    actual = HammingIndex(fingerprints, radius).search(queries)
    assert set(zip(*actual, strict=True)) == set(zip(*expected, strict=True))


@pytest.mark.parametrize(
    "search", [QuoteSearchConfig(), QuoteSearchConfig(index_words=1200)]
)
def test_detects_quotes_of_any_length_at_any_offset(spark, search):
    items = [(length, generate_text(length, length)) for length in [*range(5, 70), 700]]
    cases = [(item_id, text, offset) for item_id, text in items for offset in range(9)]
    texts = [
        f"{generate_text(900, offset)} {text.upper()}, {generate_text(901, offset % 3)}"
        for _, text, offset in cases
    ]
    result = with_benchmark_quotes(
        make_docs_df(spark, texts), table(spark, ITEMS_SCHEMA, items), search
    )
    assert collect_column(result, "quotes") == [
        [(item_id, 1.0, offset)] for item_id, _, offset in cases
    ]


def test_detects_nearly_all_edited_quotes_and_ignores_reversed_word_order(spark):
    items = [generate_text(seed, 60 + seed % 40) for seed in range(200)]
    texts = [
        f"{generate_text(900, seed % 9)} {replace_words(item, 30)}"
        for seed, item in enumerate(items)
    ]
    texts += [" ".join(reversed(item.split())) for item in items]
    result = with_benchmark_quotes(
        make_docs_df(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    quotes = collect_column(result, "quotes")
    assert np.mean([len(doc_quotes) for doc_quotes in quotes[:200]]) >= 0.95
    assert not any(quotes[200:])
    for (quote,) in filter(None, quotes):
        n_shingles = 56 + quote.item_id % 40
        assert quote.similarity == pytest.approx((n_shingles - 5) / (n_shingles + 5))


def test_surrounding_text_does_not_lower_truncated_quote_similarity(spark):
    item = generate_text(1, 40)
    cases = [
        (offset, " ".join(item.split()[start:][:34]))
        for offset in range(9)
        for start in range(7)
    ]
    docs = make_docs_df(
        spark,
        [
            f"{'x ' * offset}{quote} x {generate_text(901, 30)}"
            for offset, quote in cases
        ],
    )
    result = with_benchmark_quotes(docs, table(spark, ITEMS_SCHEMA, [(1, item)]))
    assert collect_column(result, "quotes") == [
        [(1, 30 / 36, offset)] for offset, _ in cases
    ]


def test_edited_quote_similarity_matches_brute_force(spark):
    def make_shingles(words):
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    rng = random.Random(0)
    items = [generate_text(n, 15 + n) for n in range(70)]
    texts = []
    expected = []
    for item_id, item in [*enumerate(items)] * 6:
        words = item.split()[rng.randrange(4) :]
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = ["changed"] * rng.randrange(
                3
            )
        words = [
            *generate_text(900, rng.randrange(9)).split(),
            *words,
            *generate_text(901, 9).split(),
        ]
        item_shingles, doc_shingles = set(make_shingles(item.split())), make_shingles(
            words
        )
        passages = (
            set(doc_shingles[start:end])
            for start, end in combinations(range(len(doc_shingles) + 1), 2)
        )
        max_similarity = max(
            len(item_shingles & passage) / len(item_shingles | passage)
            for passage in passages
        )
        texts.append(" ".join(words))
        expected.append([(item_id, max_similarity)] if max_similarity >= 0.8 else [])
    result = with_benchmark_quotes(
        make_docs_df(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert [
        [quote[:2] for quote in doc_quotes]
        for doc_quotes in collect_column(result, "quotes")
    ] == expected


def test_downweights_phrases_shared_by_many_items(spark):
    boilerplate = "which of the following is true"
    items = [(n, f"{boilerplate} {generate_text(n, 40)}") for n in range(3)]
    docs = make_docs_df(spark, [items[0][1].removeprefix("which ")])
    ((quote,),) = collect_column(
        with_benchmark_quotes(docs, table(spark, ITEMS_SCHEMA, items)), "quotes"
    )
    boilerplate_weight = math.log(2) / math.log(4)
    assert quote.similarity == pytest.approx(
        (40 + boilerplate_weight) / (40 + 2 * boilerplate_weight)
    )


def test_keeps_edge_case_rows_and_drops_long_document_ending_in_quote(spark):
    item = generate_text(1, 20)
    items = table(
        spark,
        ITEMS_SCHEMA,
        [(None, item), (None, item), (2, None), (3, ""), (4, "two words")],
    )
    docs = make_docs_df(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"{generate_text(2, 300_000)} {item}"],
    )
    docs = docs.withColumns({"quotes": lit("extra"), "others": lit(1)})
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and "Exchange" not in get_final_plan(
        clean_docs
    )
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(docs)[:-1]
    assert (
        drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [])).count() == docs.count()
    )


def test_matches_substring_search_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = [item["text"] for item in read_table(data_dir, "benchmark")]
    docs = read_table(data_dir, "documents")
    expected = sorted(
        (doc["doc_id"], any(item in doc["text"] for item in items)) for doc in docs
    )
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
