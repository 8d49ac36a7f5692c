"""Labelling functions: cheap, noisy heuristics that either label a text toxic or abstain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moundwork.llm.toxicity.terms import STEM_LENGTHS, Terms, TermTable, stem_length

# Common abusive terms in English. A trailing + marks a stem, which matches longer words.
LEXICONS = {
    "name_calling": "idiot idiot+ moron moron+ imbecile cretin loser losers jerk fool dumbass scum scumbag".split(),
    "contempt": "stupid stupid+ dumb pathetic worthless disgusting vile ugly trash garbage filth".split(),
    "profanity": "fuck fuck+ shit shitty bitch bitch+ asshole bastard bullshit crap damn".split(),
}
# Regular expressions for hostile language, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\b(you(['’]re| are) (such an?|nothing but|a waste)|shut up|nobody (likes|wants) you)\b",
    "threat": r"(?i)\b((kill|hurt|punch) (you|yourself)|hope you die|go to hell|drop dead)\b",
    "masked_profanity": r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
}

# Minimum hit count and hits per word for a lexicon's strict labelling function to fire.
_STRICT_MIN_HITS = 2
_STRICT_MIN_DENSITY = 0.005
# Stem lengths allowed in each mined lexicon; 0 means whole words.
_MINED_LEXICON_STEM_LENGTHS = {
    "words": [0],
    "short_stems": range(3, 6),
    "long_stems": range(6, 11),
    "terms": [0, *STEM_LENGTHS],
}
# Hit count and hits per word that lexicon mining aims for in each toxic document.
_TARGET_HITS = 2
_TARGET_DENSITY = 0.02
_MAX_LABELLING_FUNCTIONS = 20


@dataclass(frozen=True)
class LabellingFunctions:
    """A set of labelling functions: a lenient and a strict one per lexicon, and one per pattern.

    At most 20 are allowed, which bounds the number of distinct vote bitmasks.
    """

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if len(self.names) > _MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There are {len(self.names)} voters; merge some to get down to {_MAX_LABELLING_FUNCTIONS}."
            )

    @property
    def names(self) -> list[str]:
        return [
            f"{name}_{rule}" for name in self.lexicons for rule in ("lenient", "strict")
        ] + list(self.patterns)

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask for each text, where bit i is the vote of labelling function i."""
        vocabulary = sorted(
            {term for lexicon in self.lexicons.values() for term in lexicon}
        )
        terms = Terms(texts)
        text_idx, term_idx, counts = terms.occurrences(vocabulary)
        votes = []
        for lexicon in self.lexicons.values():
            hits = np.bincount(
                text_idx, counts * np.isin(vocabulary, lexicon)[term_idx], len(texts)
            )
            votes += [
                hits > 0,
                hits
                >= np.maximum(
                    _STRICT_MIN_HITS, _STRICT_MIN_DENSITY * terms.word_counts
                ),
            ]
        for pattern in self.patterns.values():
            votes.append(
                pc.match_substring_regex(texts, pattern)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        return np.column_stack(votes) @ (1 << np.arange(len(votes)))


def mine_lexicons(labelled: TermTable) -> dict[str, list[str]]:
    """Mine lexicons of abusive terms from a labelled sample in any language."""
    return {
        f"mined_{name}": _cover_toxic_rows(labelled, lengths)
        for name, lengths in _MINED_LEXICON_STEM_LENGTHS.items()
    }


def _cover_toxic_rows(table: TermTable, stem_lengths: Sequence[int]) -> list[str]:
    """Select terms by greedy set cover, which skips harmless terms that merely co-occur with abusive ones."""
    is_clean = table.labels < 0.5
    target_hits = np.maximum(_TARGET_HITS, _TARGET_DENSITY * table.word_counts)
    uncovered, lexicon = np.ones(len(target_hits)), []

    def marginal_coverage(term_idx: int) -> np.ndarray:
        """Return the fraction of each row that the term would newly cover, negated for clean rows."""
        rows = table.rows[term_idx]
        return np.minimum(
            uncovered[rows], table.counts[term_idx] / target_hits[rows]
        ) * np.where(is_clean[rows], -1, 1)

    candidates = [
        term_idx
        for term_idx, term in enumerate(table.terms)
        if stem_length(term) in stem_lengths
    ]
    # Require a larger gain than any single document can contribute.
    while gains := {
        term_idx: gain
        for term_idx in candidates
        if (gain := marginal_coverage(term_idx).sum()) > 1
    }:
        best = max(gains, key=gains.get)
        uncovered[table.rows[best]] -= np.maximum(marginal_coverage(best), 0)
        lexicon.append(table.terms[best])
        candidates = [term_idx for term_idx in gains if term_idx != best]
    return lexicon
