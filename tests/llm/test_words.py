"""Tests for batch tokenization and hashing, using regular expressions as the reference."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwake.llm.batches import iter_chunks
from cartwake.llm.words import Words, shingle_sets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXTS = st.lists(st.text("aAb \t\n\x0c\x00\x1c\xa0é😀", max_size=60), max_size=6)


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = [word.decode() for word in words.spellings().to_pylist()]
    return [flat_words[start:end] for start, end in pairwise(words.offsets)]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_whitespace_tokens_match_regex_and_hash_uniquely(texts):
    words = Words.between_spaces(pa.array(texts, pa.string()))
    assert to_word_lists(words) == [re.findall(WORD_PATTERN, text) for text in texts]
    pairs = set(zip(words.spellings().to_pylist(), words.hashes().values, strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({hashed for _, hashed in pairs})
    )


def test_alphanumeric_tokenizer_ignores_case_and_symbols_and_splits_ideographs():
    texts = pa.array(["“Été,” Kim said—42x!", "ab漢字cd😀ef", "..."])
    expected = [["été", "kim", "said", "42x"], ["ab", "漢", "字", "cd", "ef"], []]
    assert to_word_lists(Words.alphanumeric(texts)) == expected


def test_short_text_has_one_shingle_and_blank_text_has_none():
    shingles = shingle_sets(
        pa.array(["A b", "a\nB", "b a", " ", "a a a a a a a", "a b c d e f"]), 5
    )
    assert shingles.lengths.tolist() == [1, 1, 1, 0, 1, 2]
    assert shingles[0] == shingles[1] != shingles[2]


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["", "a" * 25, "b", "c" * 9, ""]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 10)]
    assert chunks == [texts[:2], texts[2:4], texts[4:]]
