from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.quality import QualityClassifier, SubwordHasher
from riskframe.session import create_small_table
from tests.comparing import to_pandas
from tests.llm.made_up import words

# Formatters for synthetic text. All but the first two deliberately produce low-quality text.
STYLES = [
    " ".join,
    " ".join,
    " | ".join,
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " ".join([tokens[0] + tokens[1]] * len(tokens)),
]


@pytest.fixture(scope="module")
def docs(documents):
    rng = Random(0)
    return documents(
        [STYLES[doc_id % 5](words(rng, rng.randint(20, 120))) for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (0, 1), (1, None), (9999, 0)]
    return create_small_table(
        spark,
        [(i, int(i % 5 < 2)) for i in range(200)] + edge_cases,
        "doc_id bigint, quality int",
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return QualityClassifier().fit(docs, labels)


def test_classifies_held_out_documents(docs, model):
    held_out = to_pandas(model.score(docs.where("doc_id >= 200")))
    assert ((held_out.score > 0.5) == (held_out.doc_id % 5 < 2)).all()


def test_mean_pooling_is_consistent_between_training_and_scoring():
    hasher = SubwordHasher(slots=64)
    texts = pa.array(["ab ab ab cde", "", "", "é合 x"])
    embeddings = np.random.default_rng(0).normal(size=(64, 3))
    feature_vectors = hasher.mixtures(texts).to_pylist()
    assert [sum(vector["shares"]) for vector in feature_vectors] == pytest.approx(
        [1] * 4
    )
    expected = np.array(
        [vector["shares"] @ embeddings[vector["slots"]] for vector in feature_vectors]
    )
    assert hasher.means(embeddings, texts) == pytest.approx(expected, abs=1e-6)


def test_model_is_independent_of_partitioning(docs, labels, model):
    assert (
        QualityClassifier().fit(docs.repartition(3), labels.repartition(2)).embeddings
        == model.embeddings
    ).all()


def test_scores_edge_case_rows(odd_documents, model):
    scores = [row.score for row in model.score(odd_documents).collect()]
    assert len(scores) == odd_documents.count() and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[4] == scores[5]


@pytest.mark.parametrize("bound", [{"max_rows": 0}, {"max_bytes": 10}])
def test_scores_default_to_one_half_when_limits_exclude_all_training_data(
    docs, labels, bound
):
    assert {
        row.score
        for row in QualityClassifier(**bound).fit(docs, labels).score(docs).collect()
    } == {0.5}
