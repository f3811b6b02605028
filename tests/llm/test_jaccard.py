import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from riskframe.llm.components import connected_components
from riskframe.llm.jaccard import JaccardJoin
from riskframe.session import create_small_table
from tests.comparing import rows_of
from tests.llm.conftest import EDGE_CASE_TEXTS
from tests.llm.made_up import replace_words, random_text


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_similar_pairs(texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(
        (
            (doc_id, shingle_set)
            for doc_id, shingle_set in enumerate(shingle_sets)
            if shingle_set
        ),
        2,
    )
    similarity = {
        (i, j): Fraction(len(left & right), len(left | right))
        for (i, left), (j, right) in pairs
    }
    return {
        pair: float(value)
        for pair, value in similarity.items()
        if value >= Fraction(str(threshold))
    }


def component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def expected_components(texts, width, threshold):
    labels = component_labels(
        len(texts), brute_force_similar_pairs(texts, width, threshold)
    )
    return [
        (doc_id, len(shingles(text, width)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def corpus():
    """Generate duplicates, variants above and below the threshold, an edit chain, a shared passage and short texts."""
    rng = Random(0)
    bases = [random_text(rng, size) for size in (30, 60, 120, 250)]
    passage = random_text(rng, 60)
    chain = [random_text(rng, 80)]
    while len(chain) < 25:
        chain.append(replace_words(rng, chain[-1], 1))
    texts = [
        replace_words(rng, base, rng.randint(1, 1 + len(base) // 300))
        for base in bases
        for _ in range(25)
    ]
    texts += [bases[2], bases[2].upper(), bases[2].replace(" ", "\t\n"), *chain]
    texts += [f"{random_text(rng, rng.randrange(14))} {passage}" for _ in range(60)]
    texts += [random_text(rng, rng.randint(1, 2)) for _ in range(40)] + [
        random_text(rng, 90) for _ in range(20)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(4, 0.85), JaccardJoin(5, 0.8, lane_rows=7), JaccardJoin(1, 0.3)],
    ids=str,
)
def test_components_match_brute_force(documents, join):
    assert rows_of(join.components(documents(corpus()))) == expected_components(
        corpus(), join.width, join.threshold
    )


def test_representative_pairs_cover_all_similar_pairs(documents):
    members, pairs = map(
        rows_of, JaccardJoin(4, 0.85, lane_rows=7).pairs(documents(corpus()))
    )
    edges = brute_force_similar_pairs(corpus(), 4, 0.85)
    representatives = component_labels(
        len(corpus()), [pair for pair, similarity in edges.items() if similarity == 1]
    )
    assert members == list(enumerate(representatives))
    assert pairs == [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if set(pair) <= set(representatives)
    ]


def test_link_counts_include_exact_duplicates(documents):
    degrees = Counter(
        doc_id
        for pair in brute_force_similar_pairs(corpus(), 5, 0.8)
        for doc_id in pair
    )
    assert rows_of(JaccardJoin().link_counts(documents(corpus()))) == [
        (n, degrees[n]) for n in range(len(corpus()))
    ]


def test_similarity_threshold_is_inclusive(documents):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (20, 17, 100, 84))
    ]
    assert [
        row[2] for row in rows_of(JaccardJoin(1, 0.85).components(documents(texts)))
    ] == [0, 0, 2, 3]


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    documents, monkeypatch
):
    rng = Random(1)
    original_verify = JaccardJoin._verify
    candidate_counts = []
    base = random_text(rng, 150)

    def verify_spy(join, candidates_df, shingle_sets_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(join, candidates_df, shingle_sets_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    components_df = JaccardJoin().components(
        documents([replace_words(rng, base, 1) for _ in range(1500)])
    )
    assert {row.component_id for row in components_df.collect()} == {0} and sum(
        candidate_counts
    ) < 5 * 1500


def test_clusters_and_deduplicates_edge_case_rows(odd_documents):
    assert rows_of(JaccardJoin().components(odd_documents)) == expected_components(
        EDGE_CASE_TEXTS, 5, 0.8
    )
    deduplicated_df = JaccardJoin().deduplicate(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert rows_of(deduplicated_df) == rows_of(
        odd_documents.filter("NOT doc_id <=> 5").distinct()
    )


def test_deduplicate_handles_empty_input(documents):
    assert JaccardJoin().deduplicate(documents([])).collect() == []


def test_connected_components_handles_long_chains_self_loops_and_duplicate_edges(spark):
    nodes = Random(2).sample(range(120), 120)
    edges = [(src, dst) for src, dst in zip(nodes, nodes[1:]) if src % 40] * 2 + [
        (5, 5)
    ]
    actual = rows_of(
        connected_components(create_small_table(spark, edges, "a bigint, b bigint"))
    )
    assert actual == [
        (node, label)
        for node, label in enumerate(component_labels(120, edges))
        if node != label
    ]
