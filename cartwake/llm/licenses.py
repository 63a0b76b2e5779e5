"""Detect license notices with a trained paragraph classifier.

A multinomial logistic regression on word unigrams and bigrams assigns each paragraph a license
family or ``unknown``. Positive examples are templates augmented by truncation, word dropout and
concatenation with corpus text. Negative examples are corpus paragraphs and hard negatives. The
temperature and the ``unknown`` bias are then calibrated on a held-out set. A prediction is
confirmed only if the paragraph is similar enough to a template of the predicted family.

Training uses Spark ML, and inference uses only Spark SQL expressions.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cartwake.functions.measures import alias_columns
from cartwake.llm.columns import (
    collection_literal,
    let,
    sanitize_text,
    with_struct_fields,
    map_adjacent_pairs,
)
from cartwake.llm.license_texts import HARD_NEGATIVES, TEMPLATES
from cartwake.llm.samples import bounded_sample
from cartwake.workspace import materialize

UNKNOWN = "unknown"

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_VARIANTS_PER_TEXT = 40
_CALIBRATION_GRID = list(
    product([0.4, 0.5, 0.7, 1.0, 1.4, 2.0], [-2.0, -1.0, 0.0, 1.0, 2.0, 3.0])
)


@dataclass(frozen=True)
class LicenseModel:
    """A trained license classifier. Its size depends on the templates, not on the corpus.

    Attributes:
        templates: Template texts by family. The classes are ``unknown`` followed by these families.
        weights: Per-class coefficients for each n-gram, in descending order of n-gram frequency.
        intercepts: Per-class logits for a paragraph with no in-vocabulary n-grams.
    """

    templates: Mapping[str, Sequence[str]]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        max_paragraphs: int = 3_000,
    ) -> "LicenseModel":
        """Train on the templates and up to ``max_paragraphs`` from ``docs``, which may be empty."""
        examples = materialize(_build_examples(docs, templates, max_paragraphs))
        is_held_out = pmod("draw", lit(4)) == 0
        train_df = examples.where(~is_held_out).coalesce(1).sortWithinPartitions("draw")
        vectorizer = CountVectorizer(inputCol="grams", outputCol="features").fit(
            train_df
        )
        regression = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=30
        )
        lr_model = regression.fit(vectorizer.transform(train_df))
        coefficients = lr_model.coefficientMatrix.toArray().T.tolist()
        weights = dict(zip(vectorizer.vocabulary, coefficients, strict=True))
        model = cls(templates, weights, lr_model.interceptVector.toArray().tolist())
        return model._calibrated(examples.where(is_held_out))

    def scan(
        self, docs: DataFrame, min_similarity: float = 0.7, paragraph_break: str = r"\n"
    ) -> DataFrame:
        """Classify each paragraph and add ``notices`` and ``licenses`` columns, without a shuffle.

        ``notices`` lists the paragraphs not classified as ``unknown``, with their zero-based
        ``paragraph`` index, ``family``, ``probability``, ``similarity`` to the family's closest
        template, and a ``confirmed`` flag set when that is at least ``min_similarity``.
        ``licenses`` holds the confirmed families, sorted and deduplicated. Both are empty for null
        or empty text. Ties are broken in favor of ``unknown``, then the family listed first.
        """
        families = collection_literal([UNKNOWN, *self.templates], "array<string>")
        template_bigrams = collection_literal(
            _template_bigrams(self.templates), "map<string, array<array<string>>>"
        )

        def featurize(paragraph: Column, index: Column) -> Column:
            grams = _ngrams_in_vocabulary(
                _tokenize_column(paragraph), list(self.weights)
            )
            return struct(*alias_columns(number=index, text=paragraph, grams=grams))

        def add_logits(paragraph: Column) -> Column:
            return paragraph.withField("logits", self._logits(paragraph["grams"]))

        def build_notice(paragraph: Column) -> Column:
            logits = paragraph["logits"]
            max_logit = array_max(logits)
            family = families[array_position(logits, max_logit).cast("int") - 1]
            similarity = _template_similarity(
                _tokenize_column(paragraph["text"]), template_bigrams[family]
            )
            return struct(
                *alias_columns(paragraph=paragraph["number"], family=family),
                *alias_columns(
                    probability=_softmax(logits, max_logit), similarity=similarity
                ),
            )

        def flag_confirmed(notice: Column) -> Column:
            return notice.withField("confirmed", notice["similarity"] >= min_similarity)

        def summarize(notices: Column) -> Column:
            confirmed = F.filter(notices, lambda notice: notice["confirmed"])["family"]
            licenses = sort_array(array_distinct(confirmed))
            return struct(*alias_columns(licenses=licenses, notices=notices))

        featurized = transform(split(sanitize_text(), paragraph_break), featurize)
        candidates = F.filter(featurized, lambda p: self._largest_lead(p["grams"]) >= 0)
        scored = transform(candidates, add_logits)
        matches = F.filter(scored, lambda p: array_max(p["logits"]) > p["logits"][0])
        return with_struct_fields(
            docs,
            let(transform(transform(matches, build_notice), flag_confirmed), summarize),
        )

    def _largest_lead(self, grams: Column) -> Column:
        """Upper-bound any family's logit margin over ``unknown`` in one sum, not one per class."""

        def max_margin(logits: Sequence[float]) -> float:
            return max(logits[1:]) - logits[0]

        margin_by_gram = {gram: max_margin(row) for gram, row in self.weights.items()}
        margins = collection_literal(margin_by_gram, "map<string, double>")
        return aggregate(
            grams, lit(max_margin(self.intercepts)), lambda acc, g: acc + margins[g]
        )

    def _logits(self, grams: Column) -> Column:
        weights = collection_literal(dict(self.weights), "map<string, array<double>>")
        return aggregate(
            grams,
            collection_literal(list(self.intercepts), "array<double>"),
            lambda logits, gram: zip_with(logits, weights[gram], lambda a, b: a + b),
        )

    def _calibrated(self, held_out: DataFrame) -> "LicenseModel":
        """Return a copy using the temperature and ``unknown`` shift that minimize log loss."""
        known_grams = array_intersect(
            "grams", collection_literal(list(self.weights), "array<string>")
        )
        scored = held_out.select("label", self._logits(known_grams).alias("logits"))
        grid = collection_literal(_CALIBRATION_GRID, "array<array<double>>")
        temperature, shift = col("setting")[0], col("setting")[1]
        logits = transform(
            "logits",
            lambda logit, index: logit / temperature + shift * (index == 0).cast("int"),
        )
        loss = -log(let(logits, lambda scaled: _softmax(scaled, scaled[col("label")])))
        trials = scored.withColumn("setting", explode(grid)).withColumn("loss", loss)
        losses = trials.groupBy("setting").agg(F.round(F.sum("loss"), 6))
        _, (temperature, shift) = min(
            (loss, setting) for setting, loss in losses.collect()
        )
        unknown_bias, *family_biases = [
            logit / temperature for logit in self.intercepts
        ]
        weights = {
            gram: [w / temperature for w in row] for gram, row in self.weights.items()
        }
        return replace(
            self, weights=weights, intercepts=[unknown_bias + shift, *family_biases]
        )


def _build_examples(
    docs: DataFrame, templates: Mapping[str, Sequence[str]], max_paragraphs: int
) -> DataFrame:
    """Build examples with ``grams``, ``label`` and a ``draw`` hash for splitting and ordering."""
    sources = [
        {"label": label, "words": _tokenize_string(text)}
        for label, texts in enumerate([HARD_NEGATIVES, *templates.values()])
        for text in texts
    ]
    vocabulary = sorted(
        {g for src in sources for g in [*src["words"], *_pairs(src["words"])]}
    )
    source_array = collection_literal(
        sources, "array<struct<label int, words array<string>>>"
    )
    source = source_array[pmod("seed", lit(len(sources))).cast("int")]
    variant = _augment_words(source["words"], col("seed"))

    background = _sample_background_paragraphs(docs, templates, max_paragraphs)
    seeds = docs.sparkSession.range(
        _VARIANTS_PER_TEXT * len(sources), numPartitions=1
    ).toDF("seed")
    examples = (
        background.select("seed", lit(0).alias("label"), "words")
        .union(background.select("seed", source["label"], concat("words", variant)))
        .union(seeds.select("seed", source["label"], variant))
    )
    grams = _ngrams_in_vocabulary(col("words"), vocabulary)
    return examples.select(
        "label", *alias_columns(grams=grams, draw=xxhash64("seed", "label"))
    )


def _sample_background_paragraphs(
    docs: DataFrame, templates: Mapping[str, Sequence[str]], max_paragraphs: int
) -> DataFrame:
    """Tokenize one paragraph per sampled document, excluding those similar to a template."""
    seed = xxhash64(sanitize_text())
    paragraph = let(
        split(sanitize_text(), "\n"),
        lambda lines: lines[pmod(F.hash(seed), size(lines))],
    )
    paragraphs = docs.select(*alias_columns(seed=seed, paragraph=paragraph))
    sample = bounded_sample(paragraphs, col("seed"), max_paragraphs)
    sample = sample.select(
        alias_columns(seed=xxhash64("seed"), words=_tokenize_column(col("paragraph")))
    )
    template_bigrams = [
        bigrams
        for family in _template_bigrams(templates).values()
        for bigrams in family
    ]
    similarity = _template_similarity(
        col("words"), collection_literal(template_bigrams, "array<array<string>>")
    )
    return materialize(sample).where(similarity < 0.5)


def _augment_words(words: Column, seed: Column) -> Column:
    """Trim up to a fifth of ``words`` from each end and drop about one in twelve of the rest."""

    def trim_length(side: str) -> Column:
        return pmod(F.hash(seed, lit(side)), floor(size(words) / 5) + 1)

    def should_keep(_: Column, index: Column) -> Column:
        in_range = (index >= trim_length("start")) & (
            index < size(words) - trim_length("end")
        )
        return in_range & (pmod(F.hash(seed, index), lit(12)) > 0)

    return F.filter(words, should_keep)


def _tokenize_column(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    return map_adjacent_pairs(
        words, lambda first, second: concat(first, lit(" "), second)
    )


def _ngrams_in_vocabulary(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct unigrams and bigrams of ``words`` that are in the vocabulary."""
    known_words = {gram.split()[0] for gram in vocabulary}

    def build_candidates(tokens: Column) -> Column:
        def ngrams_at(word: Column, index: Column) -> Column:
            grams = array(word, concat_ws(" ", word, get(tokens, index + 1)))
            return when(word.isin(known_words), grams).otherwise(array())

        return array_distinct(flatten(transform(tokens, ngrams_at)))

    return F.filter(let(words, build_candidates), lambda gram: gram.isin(*vocabulary))


def _softmax(logits: Column, target_logit: Column) -> Column:
    return 1 / aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - target_logit)
    )


def _template_similarity(words: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams contained in ``words``.

    A line may contain only part of a long template, so the denominator is capped at the line's
    distinct bigram count or ten, whichever is larger.
    """

    def max_overlap(bigrams: Column) -> Column:
        def overlap_ratio(template: Column) -> Column:
            denominator = least(size(template), greatest(size(bigrams), lit(10)))
            return try_divide(size(array_intersect(bigrams, template)), denominator)

        return array_max(transform(templates, overlap_ratio))

    return let(array_distinct(let(words, _bigrams)), max_overlap)


def _tokenize_string(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _pairs(words: list[str]) -> list[str]:
    return sorted({" ".join(pair) for pair in pairwise(words)})


def _template_bigrams(
    templates: Mapping[str, Sequence[str]],
) -> dict[str, list[list[str]]]:
    return {
        family: [_pairs(_tokenize_string(t)) for t in texts]
        for family, texts in templates.items()
    }
