"""Tests for toxicity scoring. All insults are synthetic, and some are deliberately misspelt."""

import math
from random import Random

import pytest

from riskframe.llm.toxicity import Lexicon, fold
from riskframe.session import create_small_table
from tests.comparing import to_pandas, rows_of
from tests.llm.made_up import words


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER",
        "l0s3r",
        "1oser",
        "lo$er",
        "lоsеr",
        "ｌｏｓｅｒ",
        "lo\u200bser",
        "loser!!",
    ],
)
def test_fold_normalizes_obfuscated_spellings(disguise):
    assert fold(disguise) == fold("loser")


def test_fold_preserves_numbers_and_accents():
    assert fold("455, año") == " 455 año"


def test_matches_words_prefixes_and_phrases_outside_exceptions(documents):
    lexicon = Lexicon(
        {"trash": 2, "idiot*": 3, "go away": 5},
        exceptions=["trash can*", "take out the trash"],
        bias=-1,
    )
    expected_weights = {
        "Trash trash, tr@sh": 6,
        "trashy, ashtrash, go awayward": 0,
        "you idiots: GO\n away": 8,
        "the trash cans are trash": 2,
        "take out the trash can you": 0,
    }
    scores = [row.score for row in lexicon.score(documents(expected_weights)).collect()]
    logits = [
        weight / math.sqrt(len(text.split()) + 50) - 1
        for text, weight in expected_weights.items()
    ]
    assert scores == pytest.approx([1 / (1 + math.exp(-logit)) for logit in logits])


def test_default_lexicon_drops_abuse_and_keeps_incidental_mentions(documents):
    texts = [
        "you stup1d w0rthless idi0t",
        "put it in the trash can",
        "a long report " * 300 + "on one stupid mistake",
    ]
    assert [row.doc_id for row in Lexicon().drop_toxic(documents(texts)).collect()] == [
        1,
        2,
    ]


def test_fit_learns_new_insults_but_not_co_occurring_benign_words(spark, documents):
    rng = Random(0)
    insults = ["grolkar", "grolken", "grolkus", "snarv", "wumpet"]

    def make_text(doc_id):
        tokens = words(rng, rng.randint(30, 300))
        injected = (
            rng.choices(insults, k=2 + len(tokens) // 60)
            + ["bystander"] * (doc_id < 12)
            if doc_id % 4 == 0
            else []
        )
        return " ".join(rng.sample(tokens + injected, len(tokens + injected)))

    docs = documents([*map(make_text, range(601)), "a bystander"])
    labels = create_small_table(
        spark, [(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int"
    )
    held_out = to_pandas(Lexicon().fit(docs, labels).score(docs.where("doc_id >= 300")))
    assert ((held_out.score >= 0.3) == (held_out.doc_id % 4 == 0)).all()


def test_preserves_edge_case_rows_and_ignores_unusable_labels(spark, odd_documents):
    labels = create_small_table(
        spark,
        [(0, 0), (3, 0), (3, 0), (4, None), (None, 1)],
        "doc_id bigint, toxic int",
    )
    assert (
        Lexicon().fit(odd_documents, labels)
        == Lexicon().fit(odd_documents.limit(0), labels)
        == Lexicon()
    )
    assert rows_of(Lexicon().drop_toxic(odd_documents)) == rows_of(odd_documents)
    assert {
        (row.score, row.n_matches)
        for row in Lexicon({}, (), 0).score(odd_documents).collect()
    } == {(0.5, 0)}
