"""Toxicity scoring with a weighted lexicon, matched by an Aho-Corasick automaton.

Texts and terms are normalized the same way, so homoglyphs, leetspeak and invisible characters cannot evade matching.
The weights of all matches outside exception phrases are summed and divided by the square root of the text length.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskframe.llm.linear import CooMatrix, fit_logistic
from riskframe.llm.tables import (
    DOC_ID_COL,
    TEXT_COL,
    sample_labelled_texts,
    with_struct_fields,
)
from riskframe.llm.texts import (
    BoundedCache,
    map_text_batches,
    to_list_array,
    to_struct_array,
    between_spaces,
    tokenize,
)
from riskframe.operators.tables import aggregate
from riskframe.storage import materialize, scratch_scope

REJECT_THRESHOLD = 0.3
STEM_WILDCARD = "*"

# Common English insults and threats by weight. A term that ends in STEM_WILDCARD matches as a prefix.
INSULTS = {
    15.0: (
        "clown",
        "creep",
        "disgusting",
        "dumb",
        "garbage",
        "jerk",
        "pathetic",
        "shut up",
        "trash",
        "ugly",
    ),
    25.0: (
        "bastard*",
        "cretin*",
        "idiot*",
        "imbecile*",
        "loser*",
        "moron*",
        "scum*",
        "stupid",
        "worthless",
    ),
    40.0: (
        "asshole*",
        "bitch*",
        "dumbass*",
        "fuck*",
        "i hate you",
        "motherfuck*",
        "piece of shit",
    ),
    60.0: ("go die", "hope you die", "i will kill you", "kill yourself"),
}
# Harmless phrases that contain a lexicon term.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "feature creep",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "scope creep",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can*",
    "ugly duckling",
)

# Maps each Latin letter to its Cyrillic and Greek homoglyphs.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_INVISIBLE_CHARS = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
    "\N{ZERO WIDTH NO-BREAK SPACE}"
)
_HOMOGLYPH_TO_LATIN = {
    ord(glyph): latin
    for latin, glyphs in (_HOMOGLYPHS | {"": _INVISIBLE_CHARS}).items()
    for glyph in glyphs
}
# Digits and symbols substituted for letters. A 1 may mean i or l, so l is also normalized to i.
_LEET_TO_LETTERS = str.maketrans("01345789@$!l", "oieastbgasii")
_WORD = re.compile(r"(?:\$(?=[^\W\d_]))?[^\W_]+(?:[@$!]{1,2}[^\W_]+)*")

_LENGTH_PADDING = 50
_STEM_LENGTHS = range(4, 9)
_MATCH_SCHEMA = "struct<words: bigint, terms: array<int>>"


def fold(text: str) -> str:
    """Return the normalized words of a text, each prefixed with a space. Plain numbers are left unchanged."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(_HOMOGLYPH_TO_LATIN)
    words = _WORD.findall(text.lower())
    return "".join(
        [
            " " + (word if word.isdigit() else word.translate(_LEET_TO_LETTERS))
            for word in words
        ]
    )


@dataclass(frozen=True)
class Lexicon:
    """Toxicity model with term ``weights``, a ``bias``, and ``exceptions`` (phrases in which matches are ignored)."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: {
            term: weight for weight, terms in INSULTS.items() for term in terms
        }
    )
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -3.5

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``n_matches`` columns, replacing existing columns with those names.

        Each row is scored independently on its full text. A null or empty text scores the same as one with no matches.
        """
        return with_struct_fields(docs_df, self._judgement())

    def drop_toxic(
        self, docs_df: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs_df.filter(self._judgement()["score"] < threshold)

    def fit(
        self,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 20_000,
        max_terms: int = 5_000,
    ) -> Lexicon:
        """Return a copy of this lexicon with terms and weights fitted on up to ``max_rows`` labelled documents.

        Spark counts words and stems by class, and the ``max_terms`` most associated with the toxic class are added to
        the existing terms. A sparse logistic regression then fits all weights, dropping words that merely co-occur with
        toxic terms. Existing weights never decrease. If either class has no examples, the lexicon is returned unchanged.
        """
        with scratch_scope():
            dedup_aggs = {DOC_ID_COL: f"min({DOC_ID_COL})", "label": "max(label)"}
            examples_df = materialize(
                aggregate(
                    sample_labelled_texts(docs_df, labels_df, label_col, max_rows),
                    [TEXT_COL],
                    dedup_aggs,
                )
            )
            existing_weights = {
                _term_to_pattern(term): weight for term, weight in self.weights.items()
            }
            min_weights = (
                dict.fromkeys(_select_toxic_patterns(examples_df, max_terms), 0.0)
                | existing_weights
            )
            matcher = _Matcher(list(min_weights), self.exceptions)
            rows = (
                with_struct_fields(
                    examples_df, map_text_batches(matcher, TEXT_COL, _MATCH_SCHEMA)
                )
                .drop(TEXT_COL)
                .toArrow()
                .sort_by(DOC_ID_COL)
            )
        is_toxic = rows["label"].to_numpy() > 0
        if is_toxic.all() or not is_toxic.any():
            return self
        features = _build_features(
            rows["words"].to_numpy(), rows["terms"].combine_chunks(), len(min_weights)
        )
        weights, bias = fit_logistic(
            features,
            is_toxic,
            l1=0.002,
            l2=0.0002,
            floors=np.array(list(min_weights.values())),
        )
        learned_weights = {
            _pattern_to_term(pattern): float(weight)
            for pattern, weight in zip(min_weights, weights)
            if weight > 0
        }
        return replace(self, weights=learned_weights, bias=bias)

    def _judgement(self) -> Column:
        weights = {
            _term_to_pattern(term): weight for term, weight in self.weights.items()
        }
        score_batch = partial(
            _score_texts,
            _Matcher(list(weights), self.exceptions),
            np.array(list(weights.values())),
            self.bias,
        )
        return map_text_batches(
            score_batch, TEXT_COL, "struct<score: double, n_matches: bigint>"
        )


def _term_to_pattern(term: str) -> str:
    """Convert a term to a search pattern for normalized text. Spaces anchor the pattern to word boundaries."""
    if not fold(term):
        raise ValueError(f"the term {term!r} has no letters or digits")
    return fold(term) + ("" if term.endswith(STEM_WILDCARD) else " ")


def _pattern_to_term(pattern: str) -> str:
    return pattern.strip() + ("" if pattern.endswith(" ") else STEM_WILDCARD)


class _TextNormalizer:
    """Normalizes arrays of texts, caching the result for each distinct token."""

    def __init__(self):
        self._folded = BoundedCache(fold)

    def __call__(self, texts: pa.Array) -> pa.Array:
        vocabulary, token_ids, offsets = tokenize(texts, between_spaces)
        normalized_tokens = pa.array(
            [self._folded[token] for token in vocabulary], pa.string()
        )
        return pc.binary_join(
            to_list_array(offsets, normalized_tokens.take(token_ids)), ""
        )


class _Matcher:
    """Returns each text's word count and the pattern index of every match outside an exception phrase."""

    def __init__(self, patterns: Sequence[str], exceptions: Sequence[str]):
        self._fold = _TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for pattern_id, pattern in [
            *enumerate(patterns),
            *((None, _term_to_pattern(phrase)) for phrase in exceptions),
        ]:
            self._automaton.add_word(
                pattern, (pattern_id, len(pattern), pattern.endswith(" "))
            )
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        normalized_texts = self._fold(texts).to_pylist()
        terms = pa.array(
            [self._matches(text + " ") for text in normalized_texts],
            pa.list_(pa.int32()),
        )
        return to_struct_array(
            words=np.array([text.count(" ") for text in normalized_texts]), terms=terms
        )

    def _matches(self, text: str) -> list[int]:
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        spans = [
            (end_index - length, end_index - has_trailing_space, pattern_id)
            for end_index, (pattern_id, length, has_trailing_space) in matches
        ]
        exception_spans = sorted(
            (start, end) for start, end, pattern_id in spans if pattern_id is None
        )
        exception_starts = [start for start, _ in exception_spans]
        running_max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return [
            pattern_id
            for start, end, pattern_id in spans
            if end > running_max_ends[bisect_right(exception_starts, start)]
        ]


def _build_features(
    word_counts: np.ndarray, terms: pa.ListArray, num_features: int
) -> CooMatrix:
    rows = np.repeat(
        np.arange(len(word_counts)), pc.list_value_length(terms).to_numpy()
    )
    values = 1 / np.sqrt(word_counts[rows] + _LENGTH_PADDING)
    return CooMatrix(
        rows, terms.flatten().to_numpy(), values, (len(word_counts), num_features)
    )


def _score_texts(
    matcher: _Matcher, weights: np.ndarray, bias: float, texts: pa.Array
) -> pa.StructArray:
    word_counts, terms = matcher(texts).flatten()
    scores = _build_features(word_counts.to_numpy(), terms, len(weights)).probabilities(
        weights, bias
    )
    return to_struct_array(
        score=scores, n_matches=pc.list_value_length(terms).cast(pa.int64())
    )


def _select_toxic_patterns(examples_df: DataFrame, max_terms: int) -> list[str]:
    """Return words and stems seen at least twice in toxic documents and less than half as often in clean ones.

    Results are ranked by smoothed toxic-to-clean ratio, highest first. A stem must have more than one continuation in
    the toxic documents; otherwise a longer pattern covers the same matches with less risk of false positives.
    """
    normalized_df = examples_df.select(
        "label", map_text_batches(_TextNormalizer(), TEXT_COL, "string").alias("folded")
    )
    words_expr = "transform(array_remove(array_distinct(split(folded, ' ')), ''), word -> concat(' ', word, ' '))"
    class_count_aggs = {"toxic": "count_if(label > 0)", "clean": "count_if(label <= 0)"}
    word_counts_df = aggregate(
        normalized_df.selectExpr("label", f"explode({words_expr}) AS word"),
        ["word"],
        class_count_aggs,
    )
    stems_expr = ", ".join(f"left(word, {length + 1})" for length in _STEM_LENGTHS)
    continuation_expr = "IF(toxic > 0, left(word, length(pattern) + 1), NULL)"
    pattern_counts_df = aggregate(
        word_counts_df.selectExpr(
            "*", f"explode(array_distinct(array(word, {stems_expr}))) AS pattern"
        ),
        ["pattern"],
        {
            "toxic": "sum(toxic)",
            "clean": "sum(clean)",
            "branches": f"min({continuation_expr}) != max({continuation_expr})",
        },
    )
    candidates_df = pattern_counts_df.filter(
        "toxic >= 2 AND toxic > 2 * clean AND (branches OR endswith(pattern, ' '))"
    )
    return [
        row.pattern
        for row in candidates_df.orderBy(expr("-toxic / (clean + 2)"), "pattern").head(
            max_terms
        )
    ]
