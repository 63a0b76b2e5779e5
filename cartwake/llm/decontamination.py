"""Detect benchmark contamination by finding documents that quote a benchmark item.

Each document is split into overlapping windows of roughly each item's length, and each window's
SimHash is looked up in an index of the items. A hit gives the item's approximate position in the
document. Edits or truncation can push a fingerprint outside the Hamming radius, so each item's
rarest shingles are looked up too. Passages around a hit are verified against the item using the
exact weighted Jaccard similarity of their shingles. A passage starts and ends with a shingle of
the item, so surrounding text does not lower its score.

Text is tokenized into lowercase alphanumeric words, ignoring case, punctuation and layout. Every
quote that meets the similarity threshold is found, whether it is complete, truncated or edited.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    log1p,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cartwake.functions.measures import alias_columns, total
from cartwake.llm.batches import map_texts
from cartwake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from cartwake.llm.simhash import HammingIndex, WindowShape, sliding_simhash
from cartwake.llm.words import Words, ngrams
from cartwake.workspace import materialize

_SCAN_BYTES = 1 << 18
_PREFILTER_MASK = (1 << 18) - 1
# Prevents floating-point rounding from dropping a quote that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class QuoteSearchConfig:
    """Settings for benchmark quote detection.

    Attributes:
        shingle_words: Number of words per shingle. Shorter items have no shingles and never match.
        min_similarity: Minimum weighted Jaccard similarity between an item and a passage. Shingles
            found in more items get lower weights, since common phrases are weak evidence.
        radius: Maximum Hamming distance between the 64-bit fingerprints of a candidate match.
        index_words: Approximate number of benchmark words sent to the executors at once. A larger
            benchmark takes multiple passes over the corpus, with the same result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    index_words: int = 500_000


def with_benchmark_quotes(
    docs: DataFrame,
    benchmark: DataFrame,
    config: QuoteSearchConfig = QuoteSearchConfig(),
) -> DataFrame:
    """Add ``quotes``: the ``item_id``, ``similarity`` and ``first_word`` of each quoted item.

    ``benchmark`` is deduplicated on its ``item_id`` and ``text`` columns. Quotes are sorted by
    item. Each is the item's best match in the text, with ties broken by earliest position. The
    array is empty for null or empty text, or an empty benchmark. The documents are not shuffled.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    quotes_type = (
        f"array<struct<item_id {item_type}, similarity double, first_word long>>"
    )
    docs = docs.withColumn("quotes", array().cast(quotes_type))
    for pass_number, index in enumerate(_build_item_indexes(benchmark, config)):
        docs = materialize(docs) if pass_number else docs
        new_quotes = map_texts(index.quotes, quotes_type, _SCAN_BYTES)
        docs = docs.withColumn("quotes", sort_array(concat("quotes", new_quotes)))
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: QuoteSearchConfig = QuoteSearchConfig(),
) -> DataFrame:
    """Drop rows that quote a benchmark item, preserving the input columns."""
    other_cols = [name for name in docs.columns if name != "text"]
    packed_df = docs.select("text", struct("*").dropFields("text").alias("others"))
    clean_df = with_benchmark_quotes(packed_df, benchmark, config).where(
        size("quotes") == 0
    )
    return clean_df.select(
        [col("others")[c].alias(c) if c in other_cols else c for c in docs.columns]
    )


def _build_item_indexes(
    benchmark: DataFrame, config: QuoteSearchConfig
) -> Iterator["_ItemIndex"]:
    """Index the benchmark in chunks of about ``index_words``, using global shingle weights."""

    def ngram_hashes(n: int) -> Column:
        def hash_batch(texts: pa.Array) -> pa.Array:
            hashes = ngrams(Words.alphanumeric(texts).hashes(), n)
            return Ragged(hashes.values.view(np.int64), hashes.offsets).to_lists()

        return map_texts(hash_batch, "array<long>")

    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        "item_id",
        *alias_columns(
            words=ngram_hashes(1), shingles=ngram_hashes(config.shingle_words)
        ),
    )
    items = materialize(items.where(size("shingles") > 0))
    n_items, n_words = items.agg(count("*"), total(size("words"))).first()
    n_parts = math.ceil(n_words / config.index_words)
    items = items.withColumn("part", pmod(xxhash64("item_id", "words"), lit(n_parts)))
    occurrences = items.select(
        "part", explode(array_distinct("shingles")).alias("shingle")
    )
    frequencies = occurrences.groupBy("shingle").agg(
        *alias_columns(items=count("*"), parts=collect_set("part"))
    )
    idf_weight = log1p(n_items / col("items")) / math.log1p(n_items)
    for part in range(n_parts):
        part_items = (
            items.where(col("part") == part).select("item_id", "words").toArrow()
        )
        shared_shingles = frequencies.where(
            (col("items") > 1) & array_contains("parts", part)
        )
        if len(part_items):
            yield _ItemIndex(
                part_items,
                dict(shared_shingles.select("shingle", idf_weight).collect()),
                config,
            )


def _select_window_shape(n_words: int) -> WindowShape:
    """Select the largest supported shape that guarantees a full window inside any quote."""
    stride = 1 << max(((n_words + 1) // 5).bit_length() - 1, 0)
    return WindowShape(stride, ((n_words + 1) // stride - 1) * stride)


class _ItemIndex:
    """Index of benchmark item windows by shape. Shingles not in ``weights`` have weight 1."""

    def __init__(
        self, items: pa.Table, weights: dict[int, float], config: QuoteSearchConfig
    ):
        self._ids = items["item_id"].combine_chunks()
        self._weights = weights
        self._search = config
        word_lists = items["words"].combine_chunks()
        words = Ragged(
            word_lists.values.to_numpy().view(np.uint64),
            lengths_to_offsets(word_lists.value_lengths()),
        )
        self._shingles = self._shingles_of(words)
        items_by_shape = defaultdict(list)
        for item_idx, length in enumerate(words.lengths.tolist()):
            items_by_shape[_select_window_shape(length)].append(item_idx)
        self._windows = {}
        for shape, item_indices in items_by_shape.items():
            item_words = np.concatenate([words[item_idx] for item_idx in item_indices])
            item_words = Ragged(
                item_words, lengths_to_offsets(words.lengths[item_indices])
            )
            ((_, starts, fingerprints),) = sliding_simhash(
                item_words, [WindowShape(1, shape.size)]
            )
            rows = item_words.owners[starts]
            index = HammingIndex(fingerprints, config.radius)
            self._windows[shape] = (
                index,
                np.array(item_indices)[rows],
                starts - item_words.offsets[rows],
            )
        anchors = sorted(
            anchor for i in range(len(words)) for anchor in self._anchors_of(i)
        )
        self._anchors = np.array(anchors, np.int64).reshape(-1, 2).T.copy()
        self._sieve = np.zeros(_PREFILTER_MASK + 1, bool)
        self._sieve[self._anchors[0] & _PREFILTER_MASK] = True

    def quotes(self, texts: pa.Array) -> pa.Array:
        """Return the verified quotes in each text."""
        words = Words.alphanumeric(texts).hashes()
        shingles = self._shingles_of(words)
        best_matches = {}
        hits = {*self._candidates(words), *self._anchor_hits(shingles)}
        scanned_until = {}
        for text_idx, item_idx, position in sorted(hits):
            best_similarity = best_matches.get((text_idx, item_idx), (0.0,))[0]
            if best_similarity < 1 and position >= scanned_until.get(
                (text_idx, item_idx), 0
            ):
                item_shingles = set(self._shingles[item_idx].tolist())
                start, end = self._reach(shingles[text_idx], item_shingles, position)
                scanned_until[text_idx, item_idx] = end
                similarity, offset = self._verify(
                    shingles[text_idx][start:end].tolist(), item_shingles
                )
                if (
                    similarity > best_similarity
                    and similarity >= self._search.min_similarity
                ):
                    best_matches[text_idx, item_idx] = similarity, start + offset
        text_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        similarities, starts = (
            np.array(list(best_matches.values()), float).reshape(-1, 2).T
        )
        fields = [self._ids.take(item_indices), similarities, starts.astype(np.int64)]
        quotes = pa.StructArray.from_arrays(
            fields, ["item_id", "similarity", "first_word"]
        )
        return Ragged(
            quotes, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ).to_lists()

    def _candidates(self, words: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated start word) for each SimHash match."""
        for shape, starts, fingerprints in sliding_simhash(words, list(self._windows)):
            index, item_indices, item_starts = self._windows[shape]
            window, entry = index.search(fingerprints)
            text_indices = np.searchsorted(words.offsets, starts[window], "right") - 1
            positions = np.maximum(
                starts[window] - words.offsets[text_indices] - item_starts[entry], 0
            )
            yield from zip(
                text_indices.tolist(),
                item_indices[entry].tolist(),
                positions.tolist(),
                strict=True,
            )

    def _shingles_of(self, words: Ragged) -> Ragged:
        shingles = ngrams(words, self._search.shingle_words)
        return Ragged(shingles.values.view(np.int64), shingles.offsets)

    def _weight(self, shingles: set[int]) -> float:
        return math.fsum(self._weights.get(shingle, 1.0) for shingle in shingles)

    def _anchors_of(self, item_idx: int) -> Iterator[tuple[int, int]]:
        """Yield the item's rarest shingles until the rest cannot meet the similarity threshold."""
        item_shingles = set(self._shingles[item_idx].tolist())
        weight_budget = (1 - self._search.min_similarity + _EPSILON) * self._weight(
            item_shingles
        )
        for shingle in sorted(
            item_shingles, key=lambda shingle: -self._weights.get(shingle, 1.0)
        ):
            if weight_budget < 0:
                return
            yield shingle, item_idx
            weight_budget -= self._weights.get(shingle, 1.0)

    def _anchor_hits(self, shingles: Ragged) -> Iterator[tuple[int, int, int]]:
        """Return (text index, item index, word position) for each anchor shingle match."""
        anchors, item_indices = self._anchors
        positions = np.flatnonzero(self._sieve[shingles.values & _PREFILTER_MASK])
        starts = np.searchsorted(anchors, shingles.values[positions])
        counts = np.searchsorted(anchors, shingles.values[positions], "right") - starts
        positions = np.repeat(positions, counts)
        item_indices = item_indices[concat_ranges(starts, counts)]
        text_indices = np.searchsorted(shingles.offsets, positions, "right") - 1
        positions -= shingles.offsets[text_indices]
        return zip(
            text_indices.tolist(),
            item_indices.tolist(),
            positions.tolist(),
            strict=True,
        )

    def _reach(
        self, text_shingles: np.ndarray, item_shingles: set[int], position: int
    ) -> tuple[int, int]:
        """Return the span around ``position``, bounded by gaps whose weight rules out a match."""
        threshold = self._search.min_similarity - _EPSILON
        item_weight = self._weight(item_shingles)

        def find_last_match(positions: range, last_match: int) -> int:
            gap, union_weight = set(), item_weight
            for i in positions:
                if (shingle := int(text_shingles[i])) in item_shingles:
                    gap = set()
                    union_weight = item_weight
                    last_match = i
                elif shingle not in gap:
                    gap.add(shingle)
                    union_weight += self._weights.get(shingle, 1.0)
                    if item_weight < threshold * union_weight:
                        break
            return last_match

        position = min(position, len(text_shingles))
        start = find_last_match(range(position - 1, -1, -1), position)
        return (
            start,
            find_last_match(range(position, len(text_shingles)), position - 1) + 1,
        )

    def _verify(
        self, text_shingles: list[int], item_shingles: set[int]
    ) -> tuple[float, int]:
        """Return the best passage's similarity and start, if any passage can meet the threshold.

        Adding a matching shingle never lowers the similarity, so only complete runs are checked.
        """
        is_match = [
            False,
            *(shingle in item_shingles for shingle in text_shingles),
            False,
        ]
        runs = np.flatnonzero(np.diff(is_match)).reshape(-1, 2).tolist()
        item_weight = self._weight(item_shingles)
        max_overlap = self._weight(item_shingles.intersection(text_shingles))
        best = 0.0, 0
        for i, (start, _) in enumerate(runs):
            intersection = set()
            union = set(item_shingles)
            cursor = start
            for j in range(i, len(runs)):
                run_start, run_end = runs[j]
                union.update(text_shingles[cursor:run_start])
                union_weight = self._weight(union)
                cursor = run_end
                if (
                    max_overlap / union_weight < self._search.min_similarity
                    or max_overlap / union_weight <= best[0]
                ):
                    break
                intersection.update(text_shingles[run_start:run_end])
                if (similarity := self._weight(intersection) / union_weight) > best[0]:
                    best = similarity, start
        return best
