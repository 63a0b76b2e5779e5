"""Classify text quality using logistic regression on hashed word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwake.llm.linear import (
    FtrlOptimizer,
    LinearClassifier,
    SparseRows,
    fit_classifier,
)
from cartwake.llm.ragged import Ragged, is_new
from cartwake.llm.samples import labeled_texts
from cartwake.llm.words import Words, mix64, ngrams

# Word shapes map lowercase, uppercase and digits to one class each. Punctuation maps to itself.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[0x80:] = ord("a")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class HashedNgrams:
    """Featurizer that hashes n-grams of 1 to ``max_words`` words into ``2 ** bits`` features.

    N-grams are built from both the words and their shapes. A shape encodes the first and last
    character classes and whether the word repeats the previous one, so it generalizes to unseen
    words.
    """

    max_words: int = 2
    bits: int = 20

    def __call__(self, texts: pa.Array) -> SparseRows:
        words = Words.between_spaces(texts)
        word_hashes = words.hashes()
        occurrences = [
            Ragged((grams.values >> (64 - self.bits)).view(np.int64), grams.offsets)
            for hashes in (word_hashes, _word_shape_hashes(words, word_hashes))
            for grams in [ngrams(hashes, size + 1) for size in range(self.max_words)]
        ]
        return SparseRows.from_occurrences(occurrences, scale=word_hashes.lengths)


def _word_shape_hashes(words: Words, word_hashes: Ragged) -> Ragged:
    first_class = _SHAPE_OF_BYTE[words.data[words.starts]]
    last_class = _SHAPE_OF_BYTE[words.data[words.starts + words.lengths - 1]]
    differs_from_prev = is_new(word_hashes.values) | is_new(word_hashes.owners)
    return Ragged(
        mix64(first_class << 9 | last_class << 1 | differs_from_prev),
        word_hashes.offsets,
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    featurizer: HashedNgrams = HashedNgrams(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    max_training_rows: int = 20_000,
) -> LinearClassifier:
    """Train on a sample of up to ``max_training_rows`` labeled documents, using their full text.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality, 0 for low). Null labels and labels
    with no matching document are ignored, and multiple labels for the same text are averaged. If no
    labels remain, every text scores 0.5 and is predicted to be high quality.
    """
    examples = labeled_texts(docs, labels, max_training_rows)
    return fit_classifier(examples, featurizer, 2**featurizer.bits, optimizer)
