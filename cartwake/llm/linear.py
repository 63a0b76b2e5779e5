"""Logistic regression on sparse text features using FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, octet_length, pmod, xxhash64

from cartwake.llm.batches import iter_chunks, map_texts
from cartwake.llm.ragged import Ragged, sum_by_key
from cartwake.workspace import materialize


@dataclass(frozen=True)
class SparseRows:
    """One sparse feature vector per text, stored as feature ``indices`` and their ``values``."""

    indices: Ragged
    values: np.ndarray

    @classmethod
    def from_occurrences(
        cls, occurrences: Sequence[Ragged], scale: np.ndarray
    ) -> "SparseRows":
        """Build vectors with values ``sqrt(count / scale)``, using each text's ``scale``."""
        packed_keys, counts = sum_by_key(
            np.concatenate([part.owners << 32 | part.values for part in occurrences])
        )
        rows = packed_keys >> 32
        indices = Ragged(
            packed_keys.astype(np.int32),
            np.searchsorted(rows, np.arange(len(scale) + 1)),
        )
        return cls(indices, np.sqrt(counts / scale[rows], dtype=np.float32))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each vector's dot product with the dense ``weights``."""
        return self.indices.sums(
            weights[self.indices.values] * self.values.astype(np.float64)
        )


Featurizer = Callable[[pa.Array], SparseRows]


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -logit))


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader (FTRL) optimizer with per-feature learning rates.

    Attributes:
        alpha: Learning rate scale.
        beta: Smoothing term that limits a feature's learning rate during its early updates.
        l1: L1 regularization strength. Accumulated gradients below it give a weight of exactly 0.
        l2: L2 regularization strength.
        epochs: Number of passes over the examples.
        shard_bytes: Approximate bytes of text per training task. Weights are averaged across tasks.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 6
    shard_bytes: int = 12 << 20

    def weights(
        self, batches: list[SparseRows], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Fit to labels in [0, 1] and return ``num_features`` weights followed by the bias."""
        examples = [
            (batch.indices[row], Ragged(batch.values, batch.indices.offsets)[row])
            for batch in batches
            for row in range(len(batch.indices))
        ]
        linear_terms = np.zeros(num_features + 1)
        sq_grad_sums = np.zeros(num_features + 1)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples)):
                indices, values = examples[example_idx]
                indices = np.append(indices, num_features)
                values = np.append(values, 1.0)
                linear_term = linear_terms[indices]
                sq_grad_sum = sq_grad_sums[indices]
                weights = self._leader(linear_term, sq_grad_sum)
                gradient = (sigmoid(weights @ values) - labels[example_idx]) * values
                sq_grad_sums[indices] = new_sq_grad_sum = sq_grad_sum + gradient**2
                sigma = (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum)) / self.alpha
                linear_terms[indices] = linear_term + gradient - sigma * weights
        return self._leader(linear_terms, sq_grad_sums)

    def _leader(self, linear_terms: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(linear_terms) * np.maximum(
            np.abs(linear_terms) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LinearClassifier:
    """A trained binary classifier. Its size depends on the feature count, not on the corpus."""

    features: Featurizer
    weights: np.ndarray
    bias: float

    def chance(self) -> Column:
        """Return the probability of label 1 for ``text``. Null or empty text uses only the bias."""
        return map_texts(self._chances, "double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the probability as ``score``, and ``predicted`` (1 if >= 0.5), without a shuffle."""
        scored = docs.withColumn("score", self.chance())
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def _chances(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.features(texts).dot(self.weights) + self.bias))


def fit_classifier(
    examples: DataFrame,
    featurizer: Featurizer,
    num_features: int,
    optimizer: FtrlOptimizer,
    prior: float = 0.5,
) -> LinearClassifier:
    """Train a classifier on ``text`` and ``label``, with feature indices below ``num_features``.

    Tasks train on separate shards and their weights are averaged (Zinkevich et al., 2010). Shard
    assignment and row order are derived from text hashes, so retries are deterministic. If there
    are no examples, the model scores every text as ``prior``.
    """
    examples = materialize(
        examples.select("text", "label", xxhash64("text").alias("draw"))
    )
    text_bytes = examples.agg(F.sum(octet_length("text") + 1)).first()[0]
    weights = np.zeros(num_features + 1, np.float32)
    if not text_bytes:
        return LinearClassifier(featurizer, weights[:-1], math.log(prior / (1 - prior)))
    num_shards = math.ceil(text_bytes / optimizer.shard_bytes)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        batches = list(map(featurizer, iter_chunks(shard["text"].combine_chunks())))
        shard_weights = optimizer.weights(
            batches, shard["label"].to_numpy(), num_features
        )
        nonzero = np.flatnonzero(shard_weights)
        return pa.table(
            {"index": nonzero, "weight": shard_weights[nonzero] * len(shard)}
        )

    # Deduplicate so that a heavily repeated text cannot skew a shard or bias the weights.
    deduplicated = examples.groupBy("draw", "text").agg(avg("label").alias("label"))
    sharded = deduplicated.withColumn(
        "shard", pmod("draw", lit(num_shards)).cast("int")
    )
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    weights_df = by_shard.applyInArrow(train_shard, "index long, weight double")
    indices, sums = weights_df.groupBy("index").sum("weight").toArrow().columns
    weights[indices.to_numpy()] = (
        sums.to_numpy() / examples.select("draw").distinct().count()
    )
    return LinearClassifier(featurizer, weights[:-1], float(weights[-1]))
