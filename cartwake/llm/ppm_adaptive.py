"""Score each text with adaptive PPM, predicting from its own earlier bytes as a compressor would.

No training corpus is needed. Repetitive text takes few bits per byte, and noise takes many.

The trie is not built incrementally. A node's count at a given position equals the number of earlier
positions with the same context, which a single sort computes for all positions at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwake.llm.batches import iter_chunks, map_texts
from cartwake.llm.columns import with_struct_fields
from cartwake.llm.ppm_coding import (
    CODE_LENGTH_SCHEMA,
    EscapeMethod,
    ContextCounts,
    byte_grams,
    validate_model_params,
    code_lengths,
    compute_log_probs,
)
from cartwake.llm.ragged import Ragged, is_new, lengths_to_offsets, concat_ranges

# A node ID, a byte and a position must fit into one 64-bit integer.
MAX_RESTART_BYTES = 1 << 26

_BATCH_BYTES = 1 << 16


def with_adaptive_code_length(
    docs: DataFrame,
    order: int = 4,
    escape: EscapeMethod = "D",
    fold_case: bool = True,
    restart_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``score`` (the text's log10 probability) and ``bits_per_byte``, without a shuffle.

    The end-of-text marker is encoded as a byte, so null or empty text takes 8 bits. Rows are scored
    independently, and existing columns with either name are overwritten.

    Args:
        docs: A DataFrame with a ``text`` column.
        order: Maximum context length in bytes, from 1 to 5.
        escape: Method ``C`` counts one escape per distinct byte in a context. ``D`` splits
            that byte's first count with the escape.
        fold_case: Whether to lowercase ASCII letters.
        restart_bytes: Number of bytes after which the trie is reset to bound memory usage.
            Encoding then continues with an empty trie.
    """
    validate_model_params(order, escape)
    if not 1 <= restart_bytes <= MAX_RESTART_BYTES:
        raise ValueError(f"A trie must restart after 1 to {MAX_RESTART_BYTES} bytes")

    def score_batch(texts: pa.Array) -> pa.Array:
        grams = byte_grams(texts, order, fold_case)
        restarts = concat_ranges(
            grams.offsets[:-1], -(-grams.lengths // restart_bytes), restart_bytes
        )
        segments = Ragged(
            grams.values, np.append(restarts, len(grams.values))
        ).to_lists()
        log_probs = [
            compute_log_probs(reversed(list(_visits(chunk, order))), escape)
            for chunk in iter_chunks(segments, _BATCH_BYTES)
        ]
        columns = code_lengths(grams, np.concatenate(log_probs))
        return pa.StructArray.from_arrays(columns, ["score", "bits_per_byte"])

    return with_struct_fields(
        docs, map_texts(score_batch, f"struct<{CODE_LENGTH_SCHEMA}>")
    )


class _OccurrenceIndex:
    """An index over a key sequence for counting a key's occurrences before any position.

    Attributes:
        places: All positions, sorted by key and then by position.
        ids: The zero-based dense rank of the key at each position.
    """

    def __init__(self, keys: np.ndarray):
        self._bits = len(keys).bit_length()
        self._keys = keys << self._bits
        self._sorted = np.sort(self._keys | np.arange(len(keys)))
        is_first = is_new(self._sorted >> self._bits)
        self._firsts = np.flatnonzero(is_first)
        self._sorted_ids = np.cumsum(is_first) - 1
        self.places = self._sorted & (1 << self._bits) - 1
        self.ids = self._by_place(self._sorted_ids)

    def earlier(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Count earlier occurrences of each position's key, restricted to ``mask`` if given."""
        prefix_counts = (
            np.arange(len(self.ids))
            if mask is None
            else lengths_to_offsets(mask[self.places])
        )
        return self._by_place(
            prefix_counts[: len(self.ids)]
            - prefix_counts[self._firsts][self._sorted_ids]
        )

    def count(self, like: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Count occurrences of the key at position ``like[i]`` before position ``before[i]``."""
        ends = np.searchsorted(self._sorted, self._keys[like] | before)
        return ends - self._firsts[self.ids[like]]

    def _by_place(self, values: np.ndarray) -> np.ndarray:
        result = np.empty_like(values)
        result[self.places] = values
        return result


def _visits(segments: pa.Array, order: int) -> Iterator[ContextCounts]:
    """Yield each n-gram's prior counts in its segment, from the empty context to the longest."""
    grams = Ragged(
        segments.flatten().to_numpy(), lengths_to_offsets(segments.value_lengths())
    )
    nodes, parent_index = grams.owners, None
    for depth in range(order + 1):
        context_index = _OccurrenceIndex(nodes)
        gram_index = _OccurrenceIndex(context_index.ids << 8 | grams.values & 0xFF)
        count = gram_index.earlier()
        symbols = context_index.earlier(count == 0)
        excluded = np.zeros_like(count)
        if parent_index:
            escapes = context_index.places[count[context_index.places] == 0]
            excluded[escapes] = _excluded_counts(
                escapes, symbols[escapes], parent_index
            )
        yield ContextCounts(count, context_index.earlier(), symbols, excluded)
        nodes = context_index.ids << 8 | grams.values >> 8 * (depth + 1) & 0xFF
        parent_index = gram_index


def _excluded_counts(
    escapes: np.ndarray, symbols: np.ndarray, parent_index: _OccurrenceIndex
) -> np.ndarray:
    """For each escape, sum the prior counts of its excluded bytes in the parent context.

    ``escapes`` holds positions, sorted by context and then by position. Each escape introduces a
    new byte, so the ``symbols[i]`` entries just before escape ``i`` identify its excluded bytes.
    """
    excluded = np.zeros_like(escapes)
    active = np.arange(len(escapes))
    for lag in range(1, symbols.max() + 1):
        active = active[symbols[active] >= lag]
        excluded[active] += parent_index.count(
            like=escapes[active - lag], before=escapes[active]
        )
    return excluded
