"""A unigram model, used as the baseline for language model scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cartwake.functions.measures import total
from cartwake.llm.lookups import KeyLookupFn, Lookup, count_keys
from cartwake.llm.ragged import Ragged, lengths_to_offsets
from cartwake.llm.words import Words
from cartwake.workspace import materialize

_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over whitespace-separated, ASCII-lowercased words plus an end token per text.

    Attributes:
        counts: The hash of each token as ``key``, and its ``count``.
        smoothing: Pseudocount added to each token, including a single unknown token.
    """

    counts: DataFrame
    smoothing: float = 0.5

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramModel":
        """Count tokens across all rows. If ``docs`` is empty, the model scores every text as 0."""
        return cls(materialize(count_keys(docs, lambda texts: _tokens(texts).values)))

    def lookup(self) -> Lookup:
        """Build a lookup for ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

        ``base_score`` is the log10 probability of the text.
        """
        train_tokens, vocab_size = self.counts.agg(total("count"), count("*")).first()
        smoothing = self.smoothing
        smoothed_total = train_tokens + smoothing * (vocab_size + 1)

        def summarize(texts: pa.Array, lookup_counts: KeyLookupFn) -> list[np.ndarray]:
            tokens = _tokens(texts)
            counts = lookup_counts(tokens.values)
            score = tokens.sums(np.log10((counts + smoothing) / smoothed_total))
            return [
                tokens.lengths,
                tokens.sums(counts > 0),
                [train_tokens] * len(texts),
                score,
            ]

        return Lookup(
            keys_of=lambda texts: _tokens(texts).values,
            key_bits=63,
            table=lambda _: self.counts.withColumnRenamed("count", "value"),
            value_type=np.int64,
            summarize=summarize,
            columns="n_tokens long, n_known long, train_tokens long, base_score double",
        )


def _tokens(texts: pa.Array) -> Ragged:
    word_hashes = Words.between_spaces(pc.ascii_lower(texts)).hashes()
    keys = np.insert(
        (word_hashes.values >> 1).view(np.int64), word_hashes.offsets[1:], _END_TOKEN
    )
    return Ragged(keys, lengths_to_offsets(word_hashes.lengths + 1))
