"""Filter documents by heuristic text statistics and by similarity to a trusted corpus.

Similarity is the log-likelihood ratio between two bag-of-hashed-n-grams models, one fitted on
trusted documents and one on the raw corpus (Xie et al., 2023).

Everything runs in Spark SQL. Per-word logic uses generators and aggregates, which support codegen,
instead of higher-order functions, which are interpreted. Each document's exploded rows are
aggregated before any shuffle.
"""

import math
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    bit_count,
    bit_or,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from cartwake.functions.measures import alias_columns, null_as_zero, total
from cartwake.llm.columns import collection_literal, repeated, sanitize_text
from cartwake.workspace import materialize

# A token is a run of ASCII punctuation or a run of other non-whitespace characters. Punctuation is
# kept because it is often enough to identify low-quality text.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_NONBLANK_LINE_PATTERN = r"(?<![^\n])[ \t\x0B\f\r]*+[^\n]++"
_WINDOW_WORDS = 3

# Grouping key: rows with the same id and text hash are aggregated together.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive thresholds, all of which a document must meet to be kept.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by repeated three-word windows.
        min_log_ratio: Minimum mean log ratio per n-gram. At the default, a typical n-gram of the
            document is 25% less likely in trusted text than in the raw corpus. This allows for
            good text in a language or genre that is somewhat rarer in the trusted corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = math.log(3 / 4)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of trusted to raw relative frequency for each unigram and bigram hash bucket."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        trusted: DataFrame | Iterable[DataFrame],
        raw: DataFrame,
        num_buckets: int = 1 << 14,
        smoothing: float = 10.0,
    ) -> "LikelihoodRatio":
        """Fit on all n-grams of both corpora. Each task shuffles at most one row per bucket.

        ``smoothing`` is added to each bucket's trusted count, and proportionally to its raw count,
        so sparse buckets have a ratio near 1. If either corpus is empty, every ratio is exactly 1.
        ``trusted`` may be a DataFrame or an iterable of blocks, which are counted sequentially.
        """

        def count_by_bucket(docs: DataFrame, count_col: str) -> DataFrame:
            ngrams = _hash_ngrams(
                docs.select(sanitize_text().alias("text")), num_buckets
            )
            buckets = ngrams.select(
                explode(array("unigram", "bigram")).alias("bucket")
            ).dropna()
            return buckets.groupBy("bucket").agg(count("*").alias(count_col))

        def merge_counts(acc: DataFrame, block_counts: DataFrame) -> DataFrame:
            by_bucket = materialize(acc).union(block_counts).groupBy("bucket")
            return by_bucket.agg(F.sum("trusted").alias("trusted"))

        blocks = [trusted] if isinstance(trusted, DataFrame) else trusted
        trusted_counts = reduce(
            merge_counts, (count_by_bucket(block, "trusted") for block in blocks)
        )
        counts = materialize(
            trusted_counts.join(count_by_bucket(raw, "raw"), "bucket", "full")
        )
        trusted_total, raw_total = counts.agg(F.sum("trusted"), F.sum("raw")).first()
        log_ratios = {}
        if trusted_total and raw_total:
            expected = col("raw") * (trusted_total / raw_total)
            log_ratio = log((col("trusted") + smoothing) / (expected + smoothing))
            log_ratios = dict(
                counts.fillna(0).select("bucket", F.round(log_ratio, 6)).collect()
            )
        return cls(tuple(log_ratios.get(bucket, 0.0) for bucket in range(num_buckets)))

    def of(self, bucket: Column) -> Column:
        """Look up the log ratio for a bucket."""
        return collection_literal(list(self.log_ratios), "array<double>")[bucket]


def evaluate_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and filter flags for each row.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the number of code points in words;
    ``n_symbols``, the number of ``#*$%&|<>`` characters; ``n_dup_lines``, the number of non-blank
    lines that duplicate an earlier line; ``n_repeat_words``, the number of words covered by a
    repeated three-word window; ``base_failed``, true if the text is too short or too repetitive;
    ``kept``; and ``log_ratio``, the mean over the text's n-grams.

    Words are split on ASCII whitespace and compared case-sensitively. Null or empty text gets 0
    for every metric and fails. Duplicate rows are preserved, a null id is treated like any other
    id, and extra columns are ignored.
    """
    texts = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), sanitize_text().alias("text")
    )
    partials = _text_counts(texts).unionByName(
        _log_ratios(texts, model), allowMissingColumns=True
    )
    agg_exprs = [total(name).alias(name) for name in partials.drop(*_ROW_KEY).columns]
    metrics = repeated(partials.groupBy(_ROW_KEY).agg(*agg_exprs), col("copies"))

    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    failed = (n_words < limits.min_words) | (
        100 * n_repeats > limits.max_repeat_percent * n_words
    )
    flag_cols = alias_columns(
        base_failed=failed, kept=~failed & (col("log_ratio") >= limits.min_log_ratio)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return metrics.select("doc_id", *count_cols, *flag_cols, "log_ratio")


def _drop_first(array_col: str, n: int) -> Column:
    return F.slice(array_col, 1 + n, size(array_col))


def _hash_ngrams(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Return one row per token, with hash buckets for the ``unigram`` and ``bigram`` it starts."""
    tokenized = texts.withColumn(
        "token", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    )
    pairs = inline(arrays_zip("token", _drop_first("token", 1))).alias("token", "next")
    unigram = pmod(F.hash("token"), lit(num_buckets))
    bigram = pmod(F.hash("token", "next"), lit(num_buckets))
    return tokenized.select(*texts.drop("text").columns, pairs).withColumns(
        {"unigram": unigram, "bigram": when(isnotnull("next"), bigram)}
    )


def _log_ratios(texts: DataFrame, model: LikelihoodRatio) -> DataFrame:
    token_score = model.of(col("unigram")) + null_as_zero(model.of(col("bigram")))
    mean = F.sum(token_score) / (count("unigram") + count("bigram"))
    ngrams = _hash_ngrams(texts, len(model.log_ratios))
    return ngrams.groupBy(_ROW_KEY).agg(F.round(mean, 9).alias("log_ratio"))


def _text_counts(texts: DataFrame) -> DataFrame:
    """Compute partial word, symbol and repetition counts, to be summed per document.

    Windows are sorted so that duplicates are adjacent. The word positions they cover are tracked
    in bitsets.
    """
    normalized_text = regexp_replace("text", r"[\t-\r]", " ")
    tokenized = texts.withColumns(
        {
            "words": array_remove(split(normalized_text, " "), ""),
            "lines": regexp_extract_all("text", lit(_NONBLANK_LINE_PATTERN), 0),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    offsets = range(_WINDOW_WORDS)
    start_field = str(_WINDOW_WORDS)
    starts = sequence(lit(0), size("words"))
    windows = arrays_zip(*[_drop_first("words", offset) for offset in offsets], starts)
    adjacent_windows = arrays_zip("windows", _drop_first("windows", 1))
    pairs = tokenized.select(
        *_ROW_KEY, *alias_columns(**counts, windows=sort_array(windows))
    ).select(*_ROW_KEY, *counts, inline(adjacent_windows).alias("own", "next"))

    # Windows that extend past the end of the text contain nulls, so they never compare equal.
    current, following = col("own"), col("next")
    is_repeat = reduce(
        and_, [current[str(offset)] == following[str(offset)] for offset in offsets]
    )
    positions = array(
        *[
            window[start_field] + offset
            for window in (current, following)
            for offset in offsets
        ]
    )
    is_last = current[start_field] == col("n_words")
    repeat_positions = pairs.where(is_repeat | is_last).withColumn(
        "place", explode_outer(when(is_repeat, positions))
    )
    bit = call_function("shiftleft", lit(1).cast("long"), col("place") % 64)
    bitsets = repeat_positions.groupBy(*_ROW_KEY, *counts, shiftright("place", 6)).agg(
        *alias_columns(bits=bit_or(bit), copies=count_if(isnull("place")))
    )
    deduped_counts = [when(col("copies") > 0, col(name)).alias(name) for name in counts]
    return bitsets.select(
        *_ROW_KEY, *deduped_counts, bit_count("bits").alias("n_repeat_words"), "copies"
    )
