"""Detect toxic texts using weak supervision (Ratner et al., 2016).

1. Mine lexicons for the corpus's languages from any manual labels and add them to the voters.
2. Apply every voter (labeling function) to every document and count the vote patterns.
3. Fit a label model on those counts to estimate voter accuracies and correlations.
4. Train a linear classifier on the label model's posteriors. It also learns terms that co-occur
   with the voters' terms, so it generalizes to texts on which no voter fires.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, struct

from cartwake.functions.measures import total
from cartwake.llm.batches import map_texts
from cartwake.llm.label_model import LabelModel
from cartwake.llm.linear import (
    FtrlOptimizer,
    LinearClassifier,
    SparseRows,
    fit_classifier,
)
from cartwake.llm.ragged import Ragged
from cartwake.llm.samples import labeled_texts, mean_labels
from cartwake.llm.voters import (
    DEFAULT_VOTERS,
    STEM_WILDCARD,
    VoteCollector,
    Lexicon,
    Vocabulary,
    Voter,
    mine_terms,
)
from cartwake.llm.words import Words, shingle_sets
from cartwake.operators.skew import skew_join
from cartwake.workspace import materialize

# With the four mined voters, this bounds the table of vote patterns at about a million rows.
MAX_VOTERS = 16

_WORDS_PER_UNIT = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity ``classifier`` with the ``voters`` and ``label_model`` used to train it."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``predicted`` (1 if ``score`` >= 0.5)."""
        return self.classifier.score(docs)

    def accuracies(self) -> dict[str, float]:
        """Return each voter's estimated accuracy on the texts where it fires."""
        names = [voter.name for voter in self.voters]
        return dict(zip(names, self.label_model.accuracies.tolist(), strict=True))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_training_rows: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train a toxicity model from the votes on all of ``docs``.

    Null or empty texts get no votes. Rows with a null id count toward the votes but are not used
    as classifier examples. If there are no examples, every text scores the label model's prior.

    Args:
        docs: The corpus.
        labels: ``doc_id`` and ``label`` (1 for toxic) for any subset of the corpus. Null labels are
            ignored, and multiple labels for the same id are averaged.
        voters: At most :data:`MAX_VOTERS` lexicon and regex voters.
        max_training_rows: Maximum number of labeled documents used to mine lexicons and to train
            the classifier.
        max_terms: Maximum number of terms in a mined lexicon.
    """
    if len(voters) > MAX_VOTERS:
        raise ValueError(f"At most {MAX_VOTERS} voters can take part")
    if labels is None:
        labels = docs.select("doc_id", lit(0).alias("label")).limit(0)
    mined_terms = mine_terms(
        _sample_deduplicated_examples(docs, labels, max_training_rows), max_terms
    )
    voters = (*voters, *_build_mined_voters(mined_terms))

    doc_votes = docs.select(
        "doc_id", map_texts(VoteCollector(voters), "long").alias("votes")
    )
    doc_votes = materialize(
        skew_join(doc_votes, mean_labels(labels), ["doc_id"], "left")
    )
    label_model, posteriors = _fit_label_model(doc_votes, voters)
    soft_labels = doc_votes.join(broadcast(posteriors), "votes").select(
        "doc_id", coalesce("label", "posterior").alias("label")
    )

    examples = _sample_deduplicated_examples(docs, soft_labels, max_training_rows)
    cooccurring_terms = Lexicon("companions", tuple(mine_terms(examples, max_terms)))
    featurizer = _TermRateFeaturizer(
        [*(voter for voter in voters if isinstance(voter, Lexicon)), cooccurring_terms]
    )
    classifier = fit_classifier(
        examples, featurizer, featurizer.size, FtrlOptimizer(), label_model.prior
    )
    return ToxicityModel(voters, label_model, classifier)


def _sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labeled texts, keeping one per MinHash and rounded label.

    Without deduplication, every word in a heavily duplicated text would look predictive.
    """
    min_hash = map_texts(
        lambda texts: pa.array(
            shingle_sets(texts, 5).reduce(np.minimum).view(np.int64)
        ),
        "long",
    )
    sample = labeled_texts(docs, labels, max_rows).withColumn("min_hash", min_hash)
    duplicate_groups = sample.groupBy("min_hash", F.round("label"))
    return materialize(
        duplicate_groups.agg(F.max(struct("text", "label")).alias("one")).select(
            "one.*"
        )
    )


def _build_mined_voters(toxic_rates: dict[bytes, float]) -> list[Lexicon]:
    high_precision_terms = [term for term, rate in toxic_rates.items() if rate >= 0.9]
    words = tuple(
        term for term in high_precision_terms if not term.endswith(STEM_WILDCARD)
    )
    stems = tuple(term for term in high_precision_terms if term.endswith(STEM_WILDCARD))
    return [
        Lexicon("mined_words", words, min_share=0.002),
        Lexicon("mined_stems", stems, min_share=0.002),
        Lexicon(
            "frequent_mined_terms", tuple(toxic_rates), min_hits=2, min_share=0.005
        ),
        Lexicon("dense_mined_terms", tuple(toxic_rates), min_hits=3, min_share=0.015),
    ]


def _fit_label_model(
    doc_votes: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each observed ``votes`` pattern."""
    label = col("label")
    counts = doc_votes.groupBy("votes").agg(
        count_if(label.isNull()), total(1 - label), total(label)
    )
    votes, unlabeled_counts, *labeled_counts = map(
        np.asarray, counts.toArrow().sort_by("votes").columns
    )
    vote_matrix = (votes[:, None] >> np.arange(len(voters)) & 1).astype(bool)
    voter_labels = np.array([voter.stands_for for voter in voters])
    model = LabelModel.fit(
        vote_matrix, unlabeled_counts, np.array(labeled_counts), voter_labels
    )
    posteriors = pa.table({"votes": votes, "posterior": model.posterior(vote_matrix)})
    return model, doc_votes.sparkSession.createDataFrame(posteriors)


class _TermRateFeaturizer:
    """Computes the frequency of each term, and of each lexicon as a whole, per hundred words."""

    def __init__(self, lexicons: Sequence[Lexicon]):
        self._vocabulary = Vocabulary(lexicons)
        self.size = len(self._vocabulary.terms) + len(lexicons)

    def __call__(self, texts: pa.Array) -> SparseRows:
        words = Words.alphanumeric(texts)
        term_matches = self._vocabulary.find(words)
        lexicon_matches = [
            Ragged(np.full(len(term_ids.values), feature_id), term_ids.offsets).where(
                in_lexicon[term_ids.values]
            )
            for feature_id, in_lexicon in enumerate(
                self._vocabulary.members, len(self._vocabulary.terms)
            )
            for term_ids in term_matches
        ]
        length_norms = np.maximum(np.diff(words.offsets) / _WORDS_PER_UNIT, 1)
        return SparseRows.from_occurrences(
            term_matches + lexicon_matches, scale=length_norms
        )
