"""Tests that the tree-based BPE encoder matches tiktoken and round-trips losslessly."""

import base64
import os
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartwake.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_tokens, with_token_ids
from cartwake.llm.queries import token_digests
from cartwake.llm.tables import RANK_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs_df,
    generate_text,
)
from tests.shop import get_final_plan, read_table, collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def encode(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def deep_tree(ranks):
    return ByteBpe(ranks, leaf_bytes=3)


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text("the 's\n\r\t\x1c\x85\xa0é漢😀1=.", max_size=80), max_size=4)
)
def test_matches_tiktoken_for_any_split_point(deep_tree, encode, texts):
    ids = deep_tree.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(encode, texts))
    assert deep_tree.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), max_size=25, unique=True),
    text=st.text("ab", min_size=5, max_size=90),
    leaf_bytes=st.integers(1, 100),
)
def test_matches_tiktoken_for_any_rank_order(tokens, text, leaf_bytes):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    ids = ByteBpe(ranks, leaf_bytes=leaf_bytes).encode(pa.array([text, text[::-1]]))
    assert ids.to_pylist() == list(
        map(make_tiktoken_encoder(ranks), [text, text[::-1]])
    )


def test_merging_leaves_can_retokenize_an_entire_leaf():
    ids = ByteBpe(BYTE_RANKS | {b"aa": 256}, leaf_bytes=101).encode(
        pa.array(["a" * 202])
    )
    assert ids.to_pylist() == [[256] * 101]


def test_null_list_or_unknown_id_decodes_to_null():
    ids = pa.array(
        [None, [], [97, 300], [-1], [97, None], [97] * 200], pa.list_(pa.int32())
    )
    assert ByteBpe(BYTE_RANKS).decode(ids).to_pylist() == [
        None,
        b"",
        None,
        None,
        None,
        b"a" * 200,
    ]


def test_edge_case_and_long_texts_round_trip_without_shuffle(spark, ranks, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|>",
        "=" * 9001,
        "nd" * 4001,
        generate_text(0, 500_000),
    ]
    tokenizer = ByteBpe(ranks)
    encoded = with_token_ids(
        make_docs_df(spark, texts).withColumn("token_ids", lit("old")), tokenizer
    )
    result = encoded.withColumn(
        "both", F.struct("token_ids", decode_tokens(col("token_ids"), tokenizer))
    )
    assert "Exchange" not in get_final_plan(result)
    assert collect_column(result, "both") == [
        (encode(text or ""), (text or "").encode()) for text in texts
    ]


def test_token_digests_match_tiktoken_on_sample_corpus(spark, data_root, encode):
    def build_expected_row(doc):
        ids = encode(doc["text"])
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        text_bytes = doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            sha256(packed_ids).hexdigest(),
            sha256(text_bytes).hexdigest(),
        )

    data_dir = str(data_root / "sf0.01")
    docs = read_table(data_dir, "documents")
    assert collect_sorted_rows(token_digests(spark, data_dir)) == sorted(
        map(build_expected_row, docs)
    )
