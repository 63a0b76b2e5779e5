"""Probability calculations for prediction by partial matching (Cleary and Witten, 1984).

Each byte is predicted from the longest preceding context in the model. If the byte never followed
that context, an escape is encoded and the model backs off to the next shorter context, excluding
the bytes already seen in the longer one. After the empty context, it falls back to a uniform
distribution over the remaining bytes.
"""

import math
from collections.abc import Iterable
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

MAX_ORDER = 5
CODE_LENGTH_SCHEMA = "score double, bits_per_byte double"

EscapeMethod = Literal["C", "D"]

# This byte never occurs in UTF-8. It ends each text and pads the context before the first byte.
_END_OF_TEXT = b"\xff"


class ContextCounts(NamedTuple):
    """Trie node counts at one context length, for each byte to be encoded.

    Attributes:
        count: Number of times the byte followed the context.
        total: Number of times the context occurred.
        symbols: Number of distinct bytes that followed the context.
        excluded: Total count of those bytes in the parent context, which is one byte shorter. Only
            used where ``count`` is 0.
    """

    count: np.ndarray
    total: np.ndarray
    symbols: np.ndarray
    excluded: np.ndarray


def validate_model_params(order: int, escape: EscapeMethod) -> None:
    """Raise ``ValueError`` if the order or escape method is unsupported."""
    if not 1 <= order <= MAX_ORDER or escape not in ("C", "D"):
        raise ValueError(
            f"Need an order from 1 to {MAX_ORDER} and escape method C or D"
        )


def low_bytes_mask(num_bytes: int) -> int:
    """Return a bit mask that selects the lowest ``num_bytes`` bytes of an integer."""
    return (1 << 8 * num_bytes) - 1


def byte_grams(texts: pa.Array, order: int, fold_case: bool) -> Ragged:
    """Pack each byte, including end-of-text, into an integer with its context in higher bytes."""
    texts = (pc.ascii_lower(texts) if fold_case else texts).cast(pa.binary())
    padded = Ragged.from_binary(
        pc.binary_join_element_wise(_END_OF_TEXT * 7, texts, _END_OF_TEXT, b"")
    )
    windows = np.ndarray(len(padded.values) - 7, ">i8", padded.values, strides=1)
    lengths = padded.lengths - 7
    grams = (windows & low_bytes_mask(order + 1))[
        concat_ranges(padded.offsets[:-1], lengths)
    ]
    return Ragged(grams, lengths_to_offsets(lengths))


def compute_log_probs(
    contexts: Iterable[ContextCounts], escape: EscapeMethod
) -> np.ndarray:
    """Return each byte's log10 probability, including escapes. Pass ``contexts`` longest first."""
    log_probs = 0.0
    unseen = True
    excluded_count = 0
    excluded_symbols = 0
    for count, total, symbols, excluded in contexts:
        total = total - excluded_count
        num_candidates = symbols - excluded_symbols
        if escape == "C":
            weight = np.where(count > 0, count, num_candidates)
            total = total + num_candidates
        else:
            weight = np.where(count > 0, count - 0.5, num_candidates / 2)
        # Escaping from a context with no candidate bytes left costs no bits.
        should_encode = unseen & (num_candidates > 0)
        log_probs += np.log10(
            np.divide(weight, total, out=np.ones(len(count)), where=should_encode)
        )
        unseen &= count == 0
        excluded_count = excluded
        excluded_symbols = symbols
    log_probs[unseen] -= np.log10(256 - excluded_symbols[unseen])
    return log_probs


def code_lengths(grams: Ragged, log_probs: np.ndarray) -> list[np.ndarray]:
    """Compute each text's :data:`CODE_LENGTH_SCHEMA` columns from per-byte log10 probabilities."""
    score = grams.sums(log_probs)
    return [score, -score * math.log2(10) / grams.lengths]
