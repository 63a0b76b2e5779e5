"""Tokenize batches of texts and hash the words. The 64-bit hashes collide only by chance."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Kana and Chinese characters, which are written without spaces.
_IDEOGRAPH_RANGE = (0x3040, 0x9FFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def whole(cls, texts: pa.Array) -> "Words":
        """Treat each text as a single word."""
        text_bytes = Ragged.from_binary(texts)
        data = np.pad(text_bytes.values, (0, 8))
        return cls(
            data,
            text_bytes.offsets[:-1],
            text_bytes.lengths,
            np.arange(len(text_bytes) + 1),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, text_starts = _concat_padded_bytes(texts)
        boundaries = _word_boundaries(
            (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
        )
        return cls._from_edges(data, boundaries, text_starts)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words. Each ideograph is a separate word."""
        data, text_starts = _concat_padded_bytes(pc.utf8_lower(texts))
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10)
        starts, widths, code_points = _find_multibyte_word_chars(data)
        in_word[concat_ranges(starts, widths)] = True
        boundaries = _word_boundaries(in_word)
        if len(
            ideograph_starts := starts[
                (code_points >= _IDEOGRAPH_RANGE[0])
                & (code_points <= _IDEOGRAPH_RANGE[1])
            ]
        ):
            is_split_point = np.zeros(len(data), bool)
            is_split_point[ideograph_starts] = is_split_point[ideograph_starts + 3] = (
                True
            )
            split_points = np.flatnonzero(
                is_split_point & in_word & np.roll(in_word, 1)
            )
            boundaries = np.sort(
                np.concatenate([boundaries, split_points, split_points])
            )
        return cls._from_edges(data, boundaries, text_starts)

    @classmethod
    def _from_edges(
        cls, data: np.ndarray, boundaries: np.ndarray, text_starts: np.ndarray
    ) -> "Words":
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_starts),
        )

    def take(self, indices: np.ndarray) -> "Words":
        """Select the words at ``indices``, which must be in ascending order."""
        offsets = np.searchsorted(indices, self.offsets)
        return Words(self.data, self.starts[indices], self.lengths[indices], offsets)

    def stems(self, length: int) -> "Words":
        """Return the first ``length`` bytes of each word, dropping shorter words."""
        long_words = self.take(np.flatnonzero(self.lengths >= length))
        return Words(
            self.data,
            long_words.starts,
            np.full(len(long_words.starts), length),
            long_words.offsets,
        )

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        word_bytes = self.data[concat_ranges(self.starts, self.lengths)]
        return Ragged(word_bytes, lengths_to_offsets(self.lengths)).to_binary()

    def hashes(self) -> Ragged:
        """Return the hash of each word, grouped by text. Words are read in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_indices = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_tail_blocks)
        byte_offsets = concat_ranges(
            np.full(len(long_indices), 8), n_tail_blocks, step=8
        )
        tail_blocks = blocks[self.starts[word_indices] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - byte_offsets, 8)
        ]
        tail_blocks = mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64))
        hashes[long_indices] += np.add.reduceat(
            tail_blocks, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        hashes += self.lengths.view(np.uint64) * _GOLDEN_RATIO_64
        return Ragged(hashes, self.offsets)


def ngrams(word_hashes: Ragged, size: int) -> Ragged:
    """Combine word hashes into a hash for each n-gram of ``size`` words in each text."""
    count = max(len(word_hashes.values) - size + 1, 0)
    hashes = word_hashes.values[:count].copy()
    for offset in range(1, size):
        hashes ^= hashes >> 29
        hashes *= _MIX_1
        hashes += word_hashes.values[offset : offset + count]
    lengths = np.maximum(word_hashes.lengths - size + 1, 0)
    return Ragged(
        hashes[concat_ranges(word_hashes.offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )


def shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the distinct hashes of each text's shingles of ``size`` words.

    Texts are ASCII-lowercased and split on whitespace. A text with fewer than ``size`` words yields
    a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes = Words.between_spaces(pc.ascii_lower(texts)).hashes()
    pad_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(size - word_hashes.lengths, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    return ngrams(
        Ragged(padded, lengths_to_offsets(word_hashes.lengths + pad_lengths)), size
    ).sets()


def _concat_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a space before each and eight at the end; return bytes and offsets."""
    text_bytes = Ragged.from_binary(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
    )
    return (
        np.pad(text_bytes.values, (0, 8), constant_values=ord(" ")),
        text_bytes.offsets,
    )


def _word_boundaries(in_word: np.ndarray) -> np.ndarray:
    return np.flatnonzero(in_word[1:] != in_word[:-1]) + 1


def _find_multibyte_word_chars(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, width and code point of each 2- or 3-byte UTF-8 letter, mark or digit."""
    starts = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
    first, second, third = (
        data[starts + offset].astype(np.int64) for offset in range(3)
    )
    widths = np.where(first < 0xE0, 2, 3)
    code_points = (first & 0x1F) << 6 | second & 0x3F
    code_points = np.where(widths == 2, code_points, code_points << 6 | third & 0x3F)
    is_word_char = np.bincount(code_points) > 0
    for code_point in np.flatnonzero(is_word_char):
        is_word_char[code_point] = unicodedata.category(chr(code_point))[0] in "LMN"
    mask = is_word_char[code_points]
    return starts[mask], widths[mask], code_points[mask]
