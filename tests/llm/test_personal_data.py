"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.crf import _compute_marginals, decode, viterbi
from riskframe.llm.personal_data import PiiDetector, find_validated_spans
from riskframe.llm.starter_labels import generate_pii_examples
from tests.llm.made_up import random_text


def passes_luhn(digits):
    return (
        sum(
            int(part)
            for i, d in enumerate(reversed(digits))
            for part in str(int(d) * (1 + i % 2))
        )
        % 10
        == 0
    )


def reference_spans(text):
    """Find structured PII spans using naive regex matching and validation."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, _: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda _, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def path_scores(emissions, transitions):
    paths = np.array(list(product(range(len(transitions)), repeat=len(emissions))))
    padded = np.pad(paths, ((0, 0), (1, 1)))
    transition_scores = transitions[padded[:, :-1], padded[:, 1:]].sum(axis=1)
    return paths, transition_scores + emissions[np.arange(len(emissions)), paths].sum(
        axis=1
    )


@pytest.fixture(scope="module")
def finder(spark):
    return PiiDetector.fit(generate_pii_examples(spark))


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.-+ ()é٣0", "1.", "256", "0255", "4111", "1111 ", "+1", "a@b.c"]
        ),
        max_size=14,
    )
)
def test_validated_spans_match_reference(fragments):
    assert find_validated_spans("".join(fragments)) == reference_spans(
        "".join(fragments)
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(20, 5, 3))
    transitions = rng.normal(size=(3, 3))
    (marginals, transition_counts), expected_counts = _compute_marginals(
        emissions, transitions
    ), np.zeros((3, 3))
    for seq_emissions, best_path, seq_marginals in zip(
        emissions, viterbi(emissions, transitions), marginals
    ):
        paths, scores = path_scores(seq_emissions, transitions)
        path_probs = np.exp(scores) / np.exp(scores).sum()
        padded = np.pad(paths, ((0, 0), (1, 1)))
        assert list(best_path) == list(paths[scores.argmax()])
        assert seq_marginals == pytest.approx(
            np.einsum("p,psl->sl", path_probs, np.eye(3)[paths])
        )
        np.add.at(expected_counts, (padded[:, :-1], padded[:, 1:]), path_probs[:, None])
    assert transition_counts == pytest.approx(expected_counts)


def test_decode_with_outside_token_pruning_matches_full_viterbi():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(600, 5)) * 3 + [6, 0, 0, 0, 0]
    transitions = rng.normal(size=(5, 5))
    expected = viterbi(emissions.reshape(30, 20, 5), transitions).ravel()
    assert (
        list(decode(emissions, transitions, np.arange(0, 601, 20))) == list(expected)
        and expected.any()
    )


def test_span_precision_and_recall_on_held_out_sentences(spark, finder):
    rows = finder.find(
        generate_pii_examples(spark, rows=400, seed=1).withColumnRenamed(
            "spans", "truth"
        )
    ).collect()
    actual, expected = (
        {(row.text, *span[:3]) for row in rows for span in row[name]}
        for name in ("spans", "truth")
    )
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


def test_redacts_pii_and_preserves_other_text(documents, finder):
    clean_text = (
        random_text(Random(0), 5000).replace("ba ", "ba. The ").replace("zo ", "zo$$$ ")
    )
    cases = {
        "😀 Mail jo.4@mail.example.com or ask Dr. Okafor.": "😀 Mail [EMAIL] or ask Dr. [NAME].",
        "Maria Lindqvist lives at 48 Alder Road and has 10.0.0.7": "[NAME] lives at [ADDRESS] and has [IP]",
        "pay 4111 1111 1111 1111 or call +1 (202) 555-0143 now": "pay [CARD] or call [PHONE] now",
        "with password=9f2c41d07ab35e88c1 and (202) 555-0188": "with password=[SECRET] and [PHONE]",
        "Version 2.0 of the Apache License came out in 2004.": "Version 2.0 of the Apache License came out in 2004.",
        clean_text: clean_text,
    }
    assert [row.text for row in finder.redact(documents(cases)).collect()] == list(
        cases.values()
    )


def test_tagged_numbers_that_fail_validation_are_not_redacted(documents, finder):
    texts = [
        "the parcel 4111 1111 1111 1112 is late",
        "it runs on 310.412.7.19 since then",
    ]
    assert [
        [span.kind for span in spans] for spans in finder.tagger.tag(pa.array(texts))
    ] == [["card"], ["ip"]]
    assert [row.text for row in finder.redact(documents(texts)).collect()] == texts


def test_spans_use_code_point_offsets_and_validated_spans_can_overlap(
    documents, finder
):
    (row,) = finder.find(documents(["😀é 1.2.3.4@a.b"])).collect()
    assert [tuple(span) for span in row.spans] == [
        ("email", 3, 14, True),
        ("ip", 3, 10, True),
    ]


def test_preserves_edge_case_rows_and_avoids_quadratic_runtime(
    documents, odd_documents, finder
):
    redacted_df = finder.redact(odd_documents)
    assert redacted_df.columns == odd_documents.columns and redacted_df.head(
        7
    ) == odd_documents.head(7)
    assert [row.spans for row in finder.find(odd_documents).collect()][:7] == [[]] * 7
    assert find_validated_spans("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []
    assert finder.find(documents([])).collect() == []


def test_untrained_detector_finds_only_structured_pii(spark, documents):
    untrained = PiiDetector.fit(generate_pii_examples(spark, rows=0))
    assert (
        untrained.redact(documents(["Dr. Okafor at 10.0.0.7"])).first().text
        == "Dr. Okafor at [IP]"
    )
