"""Byte-level byte pair encoding (BPE) implemented as a tree reduction.

Encodings form a monoid: a text's encoding can be derived from the encodings of its two halves. Each
text is recursively halved into short leaves, which are encoded independently and joined bottom-up.

Joins rely on this property: a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes. (The first merge to cross a token boundary would
also occur if the two tokens were encoded in isolation.) A join therefore re-encodes a token-aligned
window around the split point. If its first and last tokens are unchanged, all pairs inside and
outside the window are valid and the result is final. Otherwise, the window size is doubled.

Each step is vectorized across all texts in a batch.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from cartwake.llm.batches import map_column_batches, map_texts
from cartwake.llm.ragged import Ragged, is_new, lengths_to_offsets, concat_ranges

# Pre-tokenizes text into pieces: contractions, words, numbers, symbols and whitespace.
# Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_INSIDE_TOKEN = -1
_NO_MERGE = np.iinfo(np.int32).max
_BATCH_BYTES = 2 << 20
_LEAF_TOKENS = 64


class ByteBpe:
    """Byte-level BPE tokenizer that merges the lowest-ranked pair first, leftmost on a tie.

    A piece that is already in the vocabulary skips merging. There are no special tokens.

    Args:
        ranks: Mapping from token to ID, which is also its merge rank. Must include all 256 bytes.
        pattern: Pre-tokenization regex without capturing groups. Each match is one piece.
        leaf_bytes: Maximum span length to encode without splitting. Does not affect the output.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_bytes: int = 512,
    ):
        self._splitter = regex.compile(pattern)
        self._leaf_bytes = leaf_bytes
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._merger = _SpanEncoder(ranks)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a tokenizer from a local file with one Base64 token and its rank per line."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        piece_lists = [
            self._splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        piece_lists = pa.array(piece_lists, pa.list_(pa.binary()))
        pieces = Ragged.from_binary(piece_lists.values)
        piece_ids = (
            pc.index_in(piece_lists.values, self._tokens)
            .fill_null(_INSIDE_TOKEN)
            .to_numpy()
        )
        text_starts = pieces.offsets[piece_lists.offsets.to_numpy()]
        tree = _MergeTree(pieces, piece_ids, self._merger, self._leaf_bytes)
        tree.encode(text_starts)
        token_at = tree.token_at[:-1]
        return Ragged(token_at, text_starts).where(token_at != _INSIDE_TOKEN).to_lists()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, or null for a null list or an unknown ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        parts = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        counts = ids.value_lengths().fill_null(0).to_numpy()
        fan_in = _LEAF_TOKENS
        while (counts != 1).any():
            parent_counts = np.maximum(-(-counts // fan_in), 1)
            offsets = np.append(
                concat_ranges(lengths_to_offsets(counts)[:-1], parent_counts, fan_in),
                len(parts),
            )
            parts = pc.binary_join(pa.LargeListArray.from_arrays(offsets, parts), b"")
            counts, fan_in = parent_counts, 2
        return pc.if_else(ids.is_valid(), parts, None)


def with_token_ids(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``token_ids`` column without a shuffle. Null text produces an empty array."""
    return docs.withColumn("token_ids", encode_text(tokenizer))


def encode_text(tokenizer: ByteBpe) -> Column:
    """Encode the ``text`` column as an array of token IDs."""
    return map_texts(tokenizer.encode, "array<int>", _BATCH_BYTES)


def decode_tokens(token_ids: Column, tokenizer: ByteBpe) -> Column:
    """Decode ``token_ids`` to bytes, or return null if the array is null or has an unknown ID."""
    return map_column_batches(token_ids, tokenizer.decode, "binary")


class _SpanEncoder:
    """Standard BPE, vectorized over independent byte spans."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._border = max(ranks.values()) + 1
        merges = {
            ranks[token[:split]] * (self._border + 1) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    def encode(self, spans: Ragged) -> np.ndarray:
        """Return the ID of the token starting at each byte. Duplicate spans are encoded once."""
        dict_array = spans.to_binary().dictionary_encode()
        unique_spans = Ragged.from_binary(dict_array.dictionary)
        gather_idx = concat_ranges(
            unique_spans.offsets[dict_array.indices.to_numpy()], spans.lengths
        )
        return self._encode_each(unique_spans)[gather_idx]

    def _encode_each(self, spans: Ragged) -> np.ndarray:
        ids = np.insert(self._byte_ids[spans.values], spans.offsets[1:], self._border)
        positions = np.insert(
            np.arange(len(spans.values)), spans.offsets[1:], len(spans.values)
        )
        ranks = self._rank(ids, np.roll(ids, -1))
        token_at = np.full(len(spans.values) + 1, _INSIDE_TOKEN, np.int32)
        while len(ids):
            active_spans = Ragged(
                ranks, np.append(0, np.flatnonzero(ids == self._border) + 1)
            )
            min_ranks = np.repeat(active_spans.reduce(np.minimum), active_spans.lengths)
            is_active = min_ranks != _NO_MERGE
            done_idx = np.flatnonzero(~is_active)
            token_at[positions[done_idx]] = ids[done_idx]
            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            is_active[self._merge(ids, ranks, merge_idx, active_spans.offsets) + 1] = (
                False
            )
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
        return token_at[:-1]

    def _merge(
        self,
        ids: np.ndarray,
        ranks: np.ndarray,
        merge_idx: np.ndarray,
        span_starts: np.ndarray,
    ) -> np.ndarray:
        """Merge each span's lowest-ranked pairs from left to right and return their indices.

        A span stops early if a merge creates an even lower-ranked pair, which must be merged next.
        """
        run_start = np.maximum.accumulate(
            np.where(is_new(merge_idx - np.arange(len(merge_idx))), merge_idx, 0)
        )
        merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
        merged_ids, follows_merge = (
            ranks[merge_idx],
            np.diff(merge_idx, prepend=-3) == 2,
        )
        left_ranks = self._rank(
            np.where(follows_merge, merged_ids, ids[merge_idx - 1]), merged_ids
        )
        right_ranks = self._rank(merged_ids, ids[merge_idx + 2])
        if (
            creates_lower_rank := np.minimum(left_ranks, right_ranks) < merged_ids
        ).any():
            last_stop_idx = np.maximum.accumulate(
                np.where(creates_lower_rank, merge_idx, -1)
            )
            merge_span_starts = span_starts[
                np.searchsorted(span_starts, merge_idx, "right") - 1
            ]
            can_merge = np.append(-1, last_stop_idx[:-1]) < merge_span_starts
            merge_idx, merged_ids, follows_merge, left_ranks, right_ranks = (
                values[can_merge]
                for values in (
                    merge_idx,
                    merged_ids,
                    follows_merge,
                    left_ranks,
                    right_ranks,
                )
            )
        ids[merge_idx], ranks[merge_idx] = merged_ids, right_ranks
        ranks[merge_idx - 1 - follows_merge] = left_ranks
        return merge_idx

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) * (self._border + 1) + right_ids
        return self._merged[self._pairs.get_indexer(pair_keys)]


class _MergeTree:
    """Encoding state for one batch. ``token_at`` holds the ID of the token starting at each byte.

    ``piece_ids`` holds the token ID of each piece found in the vocabulary. These need no merging.
    """

    def __init__(
        self,
        pieces: Ragged,
        piece_ids: np.ndarray,
        encoder: _SpanEncoder,
        leaf_bytes: int,
    ):
        self._data = pieces.values
        self._walls = pieces.offsets
        self._needs_merges = piece_ids == _INSIDE_TOKEN
        self._merger = encoder
        self._leaf_bytes = leaf_bytes
        self.token_at = np.full(len(self._data) + 1, _INSIDE_TOKEN, np.int32)
        self.token_at[self._walls] = np.append(piece_ids, 0)

    def encode(self, offsets: np.ndarray) -> None:
        """Encode each span between consecutive offsets as an independent text."""
        oversized_idx = np.flatnonzero(np.diff(offsets) > self._leaf_bytes)
        if len(oversized_idx):
            starts = offsets[oversized_idx]
            ends = offsets[oversized_idx + 1]
            midpoints = (starts + ends) // 2
            self.encode(np.insert(offsets, oversized_idx + 1, midpoints))
            self._join(starts, midpoints, ends)
        else:
            self._encode_leaves(offsets[offsets < len(self._data)])

    def _encode_leaves(self, offsets: np.ndarray) -> None:
        offsets = offsets[self._cut_pieces(offsets)[0]]
        starts = np.sort(np.append(self._walls[:-1][self._needs_merges], offsets))
        ends = np.sort(np.append(self._walls[1:][self._needs_merges], offsets))
        positions, tokens = self._encode_alone(starts, ends)
        self.token_at[positions] = tokens.values

    def _join(
        self, starts: np.ndarray, midpoints: np.ndarray, ends: np.ndarray
    ) -> None:
        """Combine the encodings on both sides of each midpoint into the full span's encoding."""
        is_pending, piece_idx = self._cut_pieces(midpoints)
        starts = np.maximum(starts, self._walls[piece_idx])
        ends = np.minimum(ends, self._walls[piece_idx + 1])
        radius = 4
        while is_pending.any():
            starts = starts[is_pending]
            midpoints = midpoints[is_pending]
            ends = ends[is_pending]
            left = self._token_start(np.maximum(midpoints - radius, starts), -1)
            right = self._token_start(np.minimum(midpoints + radius, ends), 1)
            last_start = self._token_start(right - 1, -1)
            positions, window = self._encode_alone(left, right)
            first_matches = window.values[window.offsets[:-1]] == self.token_at[left]
            last_matches = (
                window.values[window.offsets[:-1] + last_start - left]
                == self.token_at[last_start]
            )
            is_stable = (first_matches | (left == starts)) & (
                last_matches | (right == ends)
            )
            update_mask = np.repeat(is_stable, window.lengths)
            self.token_at[positions[update_mask]] = window.values[update_mask]
            is_pending, radius = ~is_stable, 2 * radius

    def _cut_pieces(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether a merge could cross each offset, and the index of its containing piece."""
        piece_idx = np.searchsorted(self._walls, offsets, "right") - 1
        return (self._walls[piece_idx] != offsets) & self._needs_merges[
            piece_idx
        ], piece_idx

    def _token_start(self, positions: np.ndarray, direction: int) -> np.ndarray:
        while (inside_token := self.token_at[positions] == _INSIDE_TOKEN).any():
            positions = positions + direction * inside_token
        return positions

    def _encode_alone(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, Ragged]:
        positions = concat_ranges(starts, ends - starts)
        offsets = lengths_to_offsets(ends - starts)
        return positions, Ragged(
            self._merger.encode(Ragged(self._data[positions], offsets)), offsets
        )
