"""Score texts with a prediction by partial matching (PPM) model trained on a corpus.

The context trie is pretrained and stays distributed. It is partitioned into subtrees by context
suffix, so each escape chain is evaluated within one task. Only the levels above the split depth are
shared. The alphabet size bounds the size of both the shared levels and each subtree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from cartwake.llm.lookups import DocumentBlocks, KeyLookupFn, Lookup, count_keys
from cartwake.llm.ppm_coding import (
    CODE_LENGTH_SCHEMA,
    EscapeMethod,
    ContextCounts,
    byte_grams,
    validate_model_params,
    code_lengths,
    low_bytes_mask,
    compute_log_probs,
)
from cartwake.llm.ragged import Ragged, lengths_to_offsets, sum_by_key
from cartwake.operators.skew import max_chunks
from cartwake.workspace import materialize

_GRAMS_PER_TASK = 250_000


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model.

    Attributes:
        counts: The trie's leaves. Each ``key`` packs ``order`` context bytes and the next byte, and
            ``count`` is its frequency. Save this table to reuse the model.
        order: Maximum context length in bytes, from 1 to 5.
        escape: How to estimate the probability of an unseen byte. Method ``C`` counts one escape
            per distinct byte in a context. ``D`` splits that byte's first count with the escape.
        fold_case: Whether to lowercase ASCII letters.
    """

    counts: DataFrame
    order: int = 4
    escape: EscapeMethod = "D"
    fold_case: bool = True

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 4,
        escape: EscapeMethod = "D",
        fold_case: bool = True,
    ) -> "PpmModel":
        """Count contexts in all rows, including duplicates. Empty input gives a uniform model."""
        validate_model_params(order, escape)
        counts = count_keys(
            docs, lambda texts: byte_grams(texts, order, fold_case).values
        )
        return cls(materialize(counts), order, escape, fold_case)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (log10 probability) and ``bits_per_byte`` for each row.

        The end-of-text marker is encoded as a byte, so null or empty text also scores below 0.
        """
        return DocumentBlocks(docs).look_up(self.lookup()).drop("text_hash")

    def lookup(self) -> Lookup:
        """Return the scoring step as a lookup, so models can share one pass over the documents."""
        order, fold_case = self.order, self.fold_case

        def summarize(texts: pa.Array, get_log_probs: KeyLookupFn) -> list[np.ndarray]:
            grams = byte_grams(texts, order, fold_case)
            return code_lengths(grams, get_log_probs(grams.values))

        return Lookup(
            keys_of=lambda texts: byte_grams(texts, order, fold_case).values,
            key_bits=8 * (order + 1),
            table=self._log_chances,
            value_type=np.float64,
            summarize=summarize,
            columns=CODE_LENGTH_SCHEMA,
        )

    def _log_chances(self, query_keys: DataFrame) -> DataFrame:
        """Compute the log10 probability of the last byte of each ``key``, given its context."""
        order = self.order
        escape = self.escape
        key = col("key")
        split_depth = max(1, order - 2)
        shared_counts = (
            self.counts.groupBy(key.bitwiseAND(low_bytes_mask(split_depth)))
            .sum("count")
            .toArrow()
        )
        shared_levels = _build_trie_levels(
            *(column.to_numpy() for column in shared_counts.columns),
            range(split_depth),
            [],
        )

        def score_subtrees(rows: pa.Table) -> pa.Table:
            grams = rows["key"].to_numpy()
            counts = rows["count"].to_numpy()
            is_query = counts == 0
            trie = _build_trie_levels(
                grams[~is_query],
                counts[~is_query],
                range(split_depth, order + 1),
                shared_levels,
            )
            log_probs = compute_log_probs(_visits(grams[is_query], trie), escape)
            return pa.table({"key": grams[is_query], "value": log_probs})

        num_tasks = self.counts.count() // _GRAMS_PER_TASK + max_chunks(
            query_keys.sparkSession
        )
        subtree = shiftright(key, 8).bitwiseAND(low_bytes_mask(split_depth))
        rows = self.counts.union(query_keys.select("key", lit(0)))
        rows = rows.withColumn("task", pmod(xxhash64(subtree), lit(num_tasks)))
        return rows.groupBy("task").applyInArrow(
            score_subtrees, "key long, value double"
        )


def _lookup_sorted(
    keys: np.ndarray, query_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Find each query key in the sorted ``keys`` and return its column values, or 0 if missing."""
    positions = np.searchsorted(keys, query_keys)
    positions[np.append(keys, -1)[positions] != query_keys] = len(keys)
    return [np.append(column, 0)[positions] for column in columns]


@dataclass(frozen=True)
class _TrieLevel:
    """The trie nodes for all contexts of one length.

    Attributes:
        grams: Sorted n-grams, each a context and the byte that followed it.
        counts: Frequency of each n-gram.
        contexts: Sorted contexts.
        totals: Frequency of each context.
        symbols: Number of distinct bytes that followed each context.
        excluded: Total count of those bytes in the parent context, which is one byte shorter.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    excluded: np.ndarray


def _build_trie_levels(
    leaves: np.ndarray,
    leaf_counts: np.ndarray,
    depths: range,
    upper_levels: list[_TrieLevel],
) -> list[_TrieLevel]:
    """Return ``upper_levels`` extended with one level per depth, aggregated from the leaves."""
    trie = list(upper_levels)
    for depth in depths:
        grams, counts = sum_by_key(leaves & low_bytes_mask(depth + 1), leaf_counts)
        parent_counts = counts
        if trie:
            (parent_counts,) = _lookup_sorted(
                trie[-1].grams, grams & low_bytes_mask(depth), trie[-1].counts
            )
        contexts, symbols = sum_by_key(grams >> 8)
        by_context = Ragged(grams, lengths_to_offsets(symbols))
        totals = by_context.sums(counts)
        excluded = by_context.sums(parent_counts)
        trie.append(_TrieLevel(grams, counts, contexts, totals, symbols, excluded))
    return trie


def _visits(grams: np.ndarray, trie: list[_TrieLevel]) -> Iterator[ContextCounts]:
    """Yield the trie's counts for each n-gram, from its longest context to the empty context."""
    for depth, level in reversed(list(enumerate(trie))):
        suffixes = grams & low_bytes_mask(depth + 1)
        yield ContextCounts(
            *_lookup_sorted(level.grams, suffixes, level.counts),
            *_lookup_sorted(
                level.contexts,
                suffixes >> 8,
                level.totals,
                level.symbols,
                level.excluded,
            ),
        )
