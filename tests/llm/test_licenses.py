import re
from dataclasses import replace
from random import Random

import pytest

from riskframe.llm.licenses import (
    LICENSE_NOTICES,
    WORD_REGEX,
    LicenseIndex,
    LicenseNotice,
)
from tests.comparing import physical_plan
from tests.llm.conftest import EDGE_CASE_TEXTS


def extract_words(text):
    return re.findall(WORD_REGEX, (text or "").encode().lower().decode())


def brute_force_matches(text):
    """Return (notice index, start) matches by checking every notice at every word offset."""
    words = dict(enumerate(extract_words(text)))
    return {
        (notice_index, start)
        for notice_index, notice in enumerate(LICENSE_NOTICES)
        for key_terms in [
            [
                (offset, word)
                for offset, (word, is_key) in enumerate(notice.terms())
                if is_key
            ]
        ]
        for start in range(-20, len(words))
        if all(words.get(start + offset) == word for offset, word in key_terms)
    }


def scan_licenses(docs):
    return LicenseIndex.fit(docs).scan(docs).collect()


@pytest.mark.parametrize("anchors", [1, 2, 4])
def test_index_scan_matches_brute_force(documents, anchors):
    rng = Random(0)
    notice_words = [
        re.sub("[{}]", "", notice.wording).split() for notice in LICENSE_NOTICES
    ]
    texts = [
        " ".join(
            word
            for words in rng.choices(notice_words, k=4)
            for word in words
            if rng.random() < 0.93
        )
        for _ in range(60)
    ]
    docs = documents(texts)
    rows = replace(LicenseIndex.fit(docs), anchors=anchors).scan(docs).collect()
    actual = [
        sorted((match.notice, match.start) for match in row.matches) for row in rows
    ]
    assert (
        actual == [sorted(brute_force_matches(text)) for text in texts]
        and sum(map(len, actual)) > 100
    )


def test_key_phrases_are_required_and_optional_words_increase_score(documents):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO EACH USER OBTAINING A COPY",
        "Permission is hereby granted, free of charge, to any person buying a copy of this software",
        "permit license, MIT licenses, mit\N{NO-BREAK SPACE}license",
    ]
    exact, reworded, missing_key_phrase, unrelated = (
        row.matches for row in scan_licenses(documents(texts))
    )
    assert [(match.label, match.score) for match in exact] == [("mit", 1)]
    assert 0.5 < reworded[0].score < 0.8 and missing_key_phrase == unrelated == []


def test_rare_words_have_higher_idf(documents):
    idf = LicenseIndex.fit(
        documents(["the license", "the the license", "the mozilla"])
    ).idf
    assert idf["the"] < idf["license"] < idf["mozilla"] < idf["apache"]


def test_repeated_notices_do_not_cause_quadratic_runtime(documents):
    (row,) = scan_licenses(documents(["MIT license " * 30_000]))
    assert [match.start for match in row.matches] == list(range(0, 60_000, 2))


def test_scans_edge_case_rows_without_python_udfs_or_shuffle(odd_documents):
    scanned_df = LicenseIndex.fit(odd_documents).scan(odd_documents)
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned_df))
    rows = scanned_df.collect()
    assert [(row.n_words, row.matches) for row in rows] == [
        (len(extract_words(row.text)), []) for row in rows
    ]
    assert (
        len(rows) == len(EDGE_CASE_TEXTS) + 2
        and scan_licenses(odd_documents.limit(0)) == []
    )


def test_rejects_notice_without_key_phrase(documents):
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex.fit(documents([]), [LicenseNotice("vague", "some words")])
