"""A generative model that combines noisy labeling function (LF) votes into probabilistic labels.

Whether an LF fires depends on the latent class and on at most one other LF. These dependencies
form a maximum-likelihood forest (Chow and Liu, 1968), so redundant LFs are not double-counted. The
forest and the firing rates are learned jointly by expectation maximization (EM).
"""

import math
from dataclasses import dataclass

import numpy as np

from cartwake.llm.linear import sigmoid

_MAX_STEPS = 200
_TOLERANCE = 1e-7
# Pseudocounts for an LF firing on its target class and on the other class.
_PRIOR_RIGHT, _PRIOR_WRONG = 0.5, 0.05


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    Attributes:
        prior: Prior probability of class 1.
        parents: Index of each LF's parent in the dependency forest, or -1 for a root.
        rates: Firing probabilities, indexed by LF, class, and whether the parent fired.
        accuracies: Fraction of each LF's votes that are correct.
        correlations: Pairwise within-class correlations between LFs, from -1 to 1.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        fired: np.ndarray,
        unlabeled: np.ndarray,
        labeled: np.ndarray,
        polarities: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to distinct vote patterns. Labels improve the fit but are optional.

        Args:
            fired: Boolean matrix with one row per pattern, indicating which LFs fired.
            unlabeled: Number of unlabeled documents per pattern.
            labeled: Number of labeled documents per pattern, with one row each for class 0 and 1.
            polarities: The class that each LF votes for.
        """
        posterior = sigmoid(3.0 * (fired @ (2 * polarities - 1)) - 2)
        posterior[~fired.any(axis=1)] = 0.0
        for _ in range(_MAX_STEPS):
            expected_counts = labeled + unlabeled * [1 - posterior, posterior]
            model = cls._maximize(fired, expected_counts, polarities)
            posterior, prev_posterior = model.posterior(fired), posterior
            if np.allclose(posterior, prev_posterior, rtol=0, atol=_TOLERANCE):
                break
        return model

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        lf_indices = np.arange(len(self.parents))
        rates = self.rates[
            lf_indices, :, _parent_fired(fired, self.parents).astype(int)
        ]
        log_lik = np.log(np.where(fired[..., None], rates, 1 - rates)).sum(axis=1)
        return sigmoid(
            math.log(self.prior / (1 - self.prior)) + log_lik[:, 1] - log_lik[:, 0]
        )

    @classmethod
    def _maximize(
        cls, fired: np.ndarray, counts: np.ndarray, polarities: np.ndarray
    ) -> "LabelModel":
        """Run the M-step, given the expected document ``counts`` per class and pattern."""
        states = np.stack([~fired, fired], axis=-1).astype(float)
        joint = np.einsum("cp,pia,pjb->cijab", counts, states, states, optimize=True)
        parents = _max_spanning_forest(
            _mutual_information(joint), min_gain=math.log(counts.sum() + 2)
        )

        parent_fired = _parent_fired(fired, parents)
        parent_states = np.stack([~parent_fired, parent_fired], axis=-1)
        trials = np.einsum("cp,pia->ica", counts, parent_states)
        firings = np.einsum("cp,pia->ica", counts, parent_states & fired[..., None])
        is_correct = polarities[:, None] == np.arange(2)
        pseudocounts = np.where(is_correct, _PRIOR_RIGHT, _PRIOR_WRONG)
        firings_by_class = firings.sum(axis=2) + pseudocounts
        return cls(
            prior=(counts[1].sum() + _PRIOR_WRONG) / (counts.sum() + 1),
            parents=parents,
            rates=(firings + pseudocounts[..., None]) / (trials + 1),
            accuracies=firings_by_class[is_correct] / firings_by_class.sum(axis=1),
            correlations=_correlations(joint),
        )


def _parent_fired(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return fired[:, parents] & (parents >= 0)


def _expected_if_independent(joint: np.ndarray) -> np.ndarray:
    row_totals = joint.sum(axis=4, keepdims=True)
    col_totals = joint.sum(axis=3, keepdims=True)
    return (
        row_totals
        * col_totals
        / np.maximum(joint.sum(axis=(3, 4), keepdims=True), 1e-12)
    )


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from adding a dependency between each pair of LFs."""
    ratio = (joint + 1e-12) / (_expected_if_independent(joint) + 1e-12)
    return (joint * np.log(ratio)).sum(axis=(0, 3, 4))


def _correlations(joint: np.ndarray) -> np.ndarray:
    covariance = (joint - _expected_if_independent(joint))[..., 1, 1].sum(axis=0)
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(std, std)


def _max_spanning_forest(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of edges above ``min_gain``."""
    parents = np.full(len(gains), -1)
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
