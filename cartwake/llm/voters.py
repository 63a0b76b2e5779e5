"""Lexicon and regex voters (labeling functions) for toxicity. Individual voters may be noisy."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when

from cartwake.llm.batches import iter_chunks
from cartwake.llm.ragged import Ragged
from cartwake.llm.words import Words, mix64
from cartwake.workspace import materialize

TOXIC, CLEAN = 1, 0

# A term is either a whole word or a stem: a byte prefix followed by this wildcard.
STEM_WILDCARD = b"*"
_MINED_STEM_BYTES = range(4, 9)


@dataclass(frozen=True)
class Lexicon:
    """A voter that fires when term matches reach both ``min_hits`` and ``min_share`` of the words."""

    name: str
    terms: tuple[bytes, ...]
    stands_for: int = TOXIC
    min_hits: int = 1
    min_share: float = 0.0

    @classmethod
    def of(cls, name: str, terms: str, **options: float) -> "Lexicon":
        """Build a lexicon from whitespace-separated lowercase words and stems like ``idiot*``."""
        return cls(name, tuple(terms.encode().split()), **options)


@dataclass(frozen=True)
class RegexVoter:
    """A voter that fires when an RE2 regular expression matches anywhere in the text."""

    name: str
    expression: str
    stands_for: int = TOXIC


Voter = Lexicon | RegexVoter

# Common abusive English terms by category, followed by indicators of non-toxic text.
_NAME_CALLING = """
    buffoon* clown clowns coward cowards creep cretin* dimwit* dumbass* fool fools freak idiot*
    imbecil* jerk jerks loser losers moron* nitwit* scum scumbag* twit
"""
_CONTEMPT = """
    brainless despicable disgusting dumb filthy garbage pathetic repulsive revolting stupid trash
    ugly useless vile worthless
"""
_PROFANITY = "arsehole* asshole* bastard* bitch* bullshit dickhead* fuck* motherfuck* shit* wanker*"
_DEHUMANIZING = "cockroaches degenerates lowlife* parasites savages subhuman* vermin"
_COURTESY = "appreciate grateful kindly please regards sincerely thank thanks welcome"
_EXPOSITION = (
    "according analysis furthermore however hypothesis moreover therefore whereas"
)

DEFAULT_VOTERS: tuple[Voter, ...] = (
    Lexicon.of("name_calling", _NAME_CALLING),
    Lexicon.of("contempt", _CONTEMPT),
    Lexicon.of("profanity", _PROFANITY),
    Lexicon.of("dehumanizing", _DEHUMANIZING),
    Lexicon.of(
        "dense_abuse",
        _NAME_CALLING + _CONTEMPT + _PROFANITY,
        min_hits=2,
        min_share=0.005,
    ),
    Lexicon.of("courtesy", _COURTESY, stands_for=CLEAN, min_hits=2),
    Lexicon.of("exposition", _EXPOSITION, stands_for=CLEAN, min_hits=2),
    RegexVoter(
        "direct_insult",
        r"(?i)\byou(?:'re| are)?(?: such)?(?: an?| so)? (?:dumb|fool|idiot|loser|moron|stupid)",
    ),
    RegexVoter(
        "threat", r"(?i)\b(?:beat|hurt|kill|shoot|stab) you\b|\bkill yourself\b"
    ),
    RegexVoter(
        "dismissal",
        r"(?i)\b(?:drop dead|get lost|go to hell|nobody likes you|shut up)\b",
    ),
    RegexVoter(
        "masked_word",
        r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|1d[i1]ot|st[*0]pid|m0r[o0]n)",
    ),
    RegexVoter("shouting", r"[A-Z]{3}!{2}"),
    RegexVoter("citation", r"\bet al\.|\bdoi:|\[\d{1,3}\]", stands_for=CLEAN),
)


class Vocabulary:
    """Assigns ids to lexicon terms and indexes them by hash for matching against texts."""

    def __init__(self, lexicons: Iterable[Lexicon]):
        term_sets = [set(lexicon.terms) for lexicon in lexicons]
        self.terms = sorted(set().union(*term_sets))
        self.members = [
            np.array([t in terms for t in self.terms], bool) for terms in term_sets
        ]
        ids_by_stem_length = {0: []}
        for term_id, term in enumerate(self.terms):
            length = len(term) - 1 if term.endswith(STEM_WILDCARD) else 0
            ids_by_stem_length.setdefault(length, []).append(term_id)
        term_bytes = pa.array(
            [term.removesuffix(STEM_WILDCARD) for term in self.terms], pa.binary()
        )
        hashes = Words.whole(term_bytes).hashes().values
        self._tables = {
            length: (pd.Index(hashes[term_ids]), np.array(term_ids, np.int64))
            for length, term_ids in ids_by_stem_length.items()
        }

    def find(self, words: Words) -> list[Ragged]:
        """Return the matched term ids per text: one array for whole words and one per stem length."""
        term_matches = []
        for length, (index, term_ids) in self._tables.items():
            hashes = (words.stems(length) if length else words).hashes()
            positions = index.get_indexer(hashes.values)
            hits = Ragged(positions, hashes.offsets).where(positions >= 0)
            term_matches.append(Ragged(term_ids[hits.values], hits.offsets))
        return term_matches


class VoteCollector:
    """Applies voters to a batch, returning a bitmask per text with bit ``i`` set if voter ``i`` fired."""

    def __init__(self, voters: Sequence[Voter]):
        self._lexicons = {
            bit: v for bit, v in enumerate(voters) if isinstance(v, Lexicon)
        }
        self._patterns = {
            bit: v for bit, v in enumerate(voters) if isinstance(v, RegexVoter)
        }
        self._vocabulary = Vocabulary(self._lexicons.values())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.alphanumeric(texts)
        term_matches = self._vocabulary.find(words)
        n_words = np.diff(words.offsets)
        votes = np.zeros(len(texts), np.int64)
        for bit, in_lexicon in zip(
            self._lexicons, self._vocabulary.members, strict=True
        ):
            voter = self._lexicons[bit]
            hits = sum(
                term_ids.sums(in_lexicon[term_ids.values]) for term_ids in term_matches
            )
            votes[(hits >= voter.min_hits) & (hits >= voter.min_share * n_words)] |= (
                1 << bit
            )
        for bit, voter in self._patterns.items():
            votes[np.asarray(pc.match_substring_regex(texts, voter.expression))] |= (
                1 << bit
            )
        return pa.array(votes)


def mine_terms(examples: DataFrame, max_terms: int) -> dict[bytes, float]:
    """Return words and stems that indicate toxicity, with the toxic fraction of their occurrences.

    ``examples`` has ``text`` and a ``label`` from 0 to 1. Each word counts at most once per text.
    A term must occur mostly in toxic texts, in at least two of them, and be significantly
    overrepresented there given the number of terms tested. The top ``max_terms`` by log-likelihood
    ratio are returned.
    """
    schema = "term binary, uses long, toxic double, toxic_texts double"
    partial_counts = examples.select("text", "label").mapInArrow(_count_terms, schema)
    term_counts = materialize(
        partial_counts.groupBy("term").sum().toDF(*partial_counts.columns)
    )
    n_terms, total_uses, total_toxic = term_counts.agg(
        count("*"), F.sum("uses"), F.sum("toxic")
    ).first()
    if not n_terms or not 0 < total_toxic < total_uses:
        return {}
    base_rate = total_toxic / total_uses
    toxic_rate = col("toxic") / col("uses")
    log_likelihood_ratio = sum(
        when(observed > 0, col("uses") * observed * log(observed / expected)).otherwise(
            0
        )
        for observed, expected in [
            (toxic_rate, base_rate),
            (1 - toxic_rate, 1 - base_rate),
        ]
    )
    is_candidate = (toxic_rate > (1 + base_rate) / 2) & (col("toxic_texts") > 1.5)
    significant_terms = term_counts.where(
        is_candidate & (log_likelihood_ratio > np.log(n_terms))
    )
    rows = (
        significant_terms.orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", toxic_rate)
        .take(max_terms)
    )
    return {bytes(term): rate for term, rate in rows}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in iter_chunks(batch["text"], 4 << 20):
            chunk_labels = labels[: len(texts)]
            labels = labels[len(texts) :]
            words = Words.alphanumeric(texts)
            words = words.take(np.flatnonzero(_is_first_in_text(words.hashes())))
            yield _term_counts(words, chunk_labels, b"")
            for length in _MINED_STEM_BYTES:
                yield _term_counts(words.stems(length), chunk_labels, STEM_WILDCARD)


def _is_first_in_text(hashes: Ragged) -> np.ndarray:
    return ~pd.Index(hashes.values + mix64(hashes.owners.view(np.uint64))).duplicated()


def _term_counts(words: Words, labels: np.ndarray, suffix: bytes) -> pa.RecordBatch:
    hashes = words.hashes()
    term_ids, _ = pd.factorize(hashes.values)
    term_bytes = words.take(
        np.flatnonzero(~pd.Index(term_ids).duplicated())
    ).spellings()
    word_labels = labels[hashes.owners]
    columns = {
        "term": pc.binary_join_element_wise(term_bytes, suffix, b""),
        "uses": np.bincount(term_ids),
        "toxic": np.bincount(term_ids, word_labels).astype(float),
        "toxic_texts": np.bincount(
            term_ids, word_labels * _is_first_in_text(hashes)
        ).astype(float),
    }
    return pa.record_batch(columns)
