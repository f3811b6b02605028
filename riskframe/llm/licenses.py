"""Detect licence notices with a positional inverted index of rare words, using only Spark SQL.

Each notice is indexed by a few anchor words with the highest inverse document frequency (IDF), along with their
offsets. A document's words are looked up in the index. Where all anchors of a notice imply the same start position, its
key phrases are verified at that position, and its remaining words determine the score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    explode,
    expr,
    flatten,
    forall,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskframe.functions.text import literal
from riskframe.llm.tables import TEXT_COL, ascii_lower, let, with_struct_fields

WORD_REGEX = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseNotice(NamedTuple):
    """Text that identifies a licence, with its required key phrases in braces. A full match scores ``strength``."""

    label: str
    wording: str
    strength: float = 1.0

    def terms(self) -> list[tuple[str, bool]]:
        """Return the words in order, each with a flag for whether it belongs to a key phrase."""
        parts = re.split("[{}]", self.wording.encode().lower().decode())
        return [
            (word, i % 2 == 1)
            for i, part in enumerate(parts)
            for word in re.findall(WORD_REGEX, part)
        ]


# Names of licence families. A name alone is weaker evidence than a full notice.
LICENSE_NAMES = (
    LicenseNotice("mit", "{MIT License}", 0.6),
    LicenseNotice("apache", "{Apache License}", 0.6),
    LicenseNotice("gpl", "{General Public License}", 0.6),
)
# Standard notices of common open licences.
LICENSE_NOTICES = (
    *LICENSE_NAMES,
    LicenseNotice("mit", "released {under the MIT License}"),
    LicenseNotice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy} of this software",
    ),
    LicenseNotice("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    LicenseNotice("gpl-2.0", "under the {GNU General Public License, version 2}"),
    LicenseNotice("gpl-3.0", "under the {GNU General Public License, version 3}"),
    LicenseNotice(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    LicenseNotice(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    LicenseNotice("lgpl", "the GNU {Lesser General Public License}"),
    LicenseNotice("agpl", "the GNU {Affero General Public License}"),
    LicenseNotice("gfdl", "the {GNU Free Documentation License}"),
    LicenseNotice("mpl", "subject to the terms of the {Mozilla Public License}"),
    LicenseNotice("epl", "under the terms of the {Eclipse Public License}"),
    LicenseNotice(
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, are permitted",
    ),
    LicenseNotice(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software {for any purpose}",
    ),
    LicenseNotice("boost", "Distributed under the {Boost Software License}"),
    LicenseNotice(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseNotice("cc0", "{CC0 1.0} Universal"),
    LicenseNotice("cc-by", "licensed {under CC BY 4.0}"),
    *(
        LicenseNotice(f"cc-by-{terms}", f"licensed under {{CC BY-{terms}}}")
        for terms in ("sa", "nd", "nc", "nc-sa", "nc-nd")
    ),
    LicenseNotice("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseNotice("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseNotice("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    *(
        LicenseNotice(name, f"{{SPDX-License-Identifier: {name}}}")
        for name in ("mit", "apache-2.0", "gpl-2.0", "gpl-3.0")
    ),
    LicenseNotice("all-rights-reserved", "{All rights reserved}", 0.4),
)


def tokenize_words(text: Column | str) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing A-Z. Null gives an empty array."""
    return regexp_extract_all(ascii_lower(coalesce(text, lit(""))), lit(WORD_REGEX), 0)


@dataclass(frozen=True)
class LicenseIndex:
    """An inverted index of ``notices``, each keyed by its top ``anchors`` key-phrase words by ``idf``.

    Anchors are required words, so the choice of anchors affects lookup cost but never the results.
    """

    notices: Sequence[LicenseNotice]
    idf: Mapping[str, float]
    anchors: int = 2

    @classmethod
    def fit(
        cls, docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
    ) -> LicenseIndex:
        """Build an index by computing the IDF of each notice word over all documents."""
        if not notices or not all(
            any(is_key for _, is_key in notice.terms()) for notice in notices
        ):
            raise ValueError("there must be notices, and each must have a key phrase")
        vocabulary = sorted({word for notice in notices for word, _ in notice.terms()})
        # Append an empty-string sentinel to every document, so its count is the total number of documents.
        doc_terms = array_append(
            array_distinct(
                F.filter(tokenize_words(TEXT_COL), lambda word: word.isin(vocabulary))
            ),
            "",
        )
        doc_freqs = dict(
            docs.select(explode(doc_terms).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
        idf = {
            word: 1
            + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
            for word in vocabulary
        }
        return cls(tuple(notices), idf)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``n_words`` and ``matches`` columns of ``docs``, without a shuffle.

        Each match has the ``notice`` index, its ``label``, the zero-based word position where the notice would
        ``start``, and a ``score``: its strength times the IDF-weighted fraction of its words found at their expected
        positions. Null and empty texts have no words and no matches.
        """

        def find_matches(words: Column) -> Column:
            matches = transform(
                self._candidates(words),
                lambda candidate: self._verified(words, candidate),
            )
            return struct(
                size(words).cast("long").alias("n_words"),
                array_compact(matches).alias("matches"),
            )

        return with_struct_fields(docs, let(tokenize_words(TEXT_COL), find_matches))

    def _anchors_of(self, notice: LicenseNotice) -> list[tuple[str, int]]:
        key_terms = [
            (word, offset)
            for offset, (word, is_key) in enumerate(notice.terms())
            if is_key
        ]
        return sorted(key_terms, key=lambda anchor: -self.idf[anchor[0]])[
            : self.anchors
        ]

    def _candidates(self, words: Column) -> Column:
        """Return the start positions that all anchors of a notice vote for. Sorting makes equal votes adjacent."""
        postings = defaultdict(list)
        for notice_id, anchors in enumerate(map(self._anchors_of, self.notices)):
            for word, offset in anchors:
                postings[word].append(
                    f"struct({notice_id} AS notice, {offset} AS offset, {len(anchors)} AS needed)"
                )
        index = expr(
            f"map({', '.join(f'{literal(word)}, {_array_sql(posting_list)}' for word, posting_list in postings.items())})"
        )

        def get_votes(word: Column, pos: Column) -> Column:
            def build_vote(posting: Column) -> Column:
                start = (pos - posting.offset).alias("start")
                return struct(
                    start,
                    posting.notice.alias("notice"),
                    posting.needed.alias("needed"),
                )

            return when(word.isin(list(postings)), transform(index[word], build_vote))

        def filter_by_vote_count(votes: Column) -> Column:
            return F.filter(
                votes, lambda vote, pos: get(votes, pos + vote.needed - 1) == vote
            )

        return let(
            sort_array(flatten(array_compact(transform(words, get_votes)))),
            filter_by_vote_count,
        )

    def _verified(self, words: Column, candidate: Column) -> Column:
        """Return the scored match for a candidate, or null if a key phrase is missing."""
        notice = expr(_array_sql(map(self._as_sql, self.notices)))[candidate.notice]

        def matches_at_offset(term: Column) -> Column:
            return get(words, candidate.start + term.offset).eqNullSafe(term.word)

        matched_weight = aggregate(
            F.filter(notice.terms, matches_at_offset),
            lit(0.0),
            lambda acc, term: acc + term.share,
        )
        match = struct(
            candidate.notice.alias("notice"),
            notice.label.alias("label"),
            candidate.start.alias("start"),
            F.round(notice.strength * matched_weight, 6).alias("score"),
        )
        return when(
            forall(notice.terms, lambda term: ~term.is_key | matches_at_offset(term)),
            match,
        )

    def _as_sql(self, notice: LicenseNotice) -> str:
        total_idf = sum(self.idf[word] for word, _ in notice.terms())
        terms_sql = _array_sql(
            f"struct({literal(word)} AS word, {offset} AS offset, {is_key} AS is_key, {self.idf[word] / total_idf}D AS share)"
            for offset, (word, is_key) in enumerate(notice.terms())
        )
        return f"struct({literal(notice.label)} AS label, {notice.strength}D AS strength, {terms_sql} AS terms)"


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
