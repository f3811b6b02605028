"""Integration tests for the LLM jobs and corpus pipeline on the sample tables."""

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskframe.llm import queries, queries_sql
from riskframe.llm.tables import read_table
from tests.comparing import to_pandas, assert_same_table, pairwise_auc, rows_of, run_sql
from tests.llm.test_jaccard import brute_force_similar_pairs, expected_components
from tests.llm.test_personal_data import reference_spans
from tests.made_up import write_parquet


@pytest.fixture(scope="module")
def texts(sample_tables):
    return (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_url_rules_match_sql(spark, sample_tables):
    verdicts_df = queries.judge_urls(spark, sample_tables)
    actual_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_table(actual_df, run_sql(sample_tables, queries_sql.URL_RULES_SQL))


def test_license_names_match_sql(spark, sample_tables):
    scanned_df = queries.scan_licenses(spark, sample_tables).drop("labels", "score")
    assert_same_table(scanned_df, run_sql(sample_tables, queries_sql.LICENSE_NAMES_SQL))


def test_chat_formatting_round_trips(spark, sample_tables):
    expected = run_sql(sample_tables, queries_sql.CONVERSATION_DIGESTS_SQL)
    audit_df = queries.audit_chat_format(
        read_table(spark, sample_tables, "conversations")
    )
    assert_same_table(audit_df.select(expected.column_names), expected)


def test_neighbour_recall_against_brute_force(spark, sample_tables):
    vectors = np.array(
        pq.read_table(f"{sample_tables}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    scores = vectors @ vectors.T - np.diag([np.inf] * len(vectors))
    expected = {
        (query, vec_id)
        for query in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query])[:20]
    }
    actual = rows_of(
        queries.nearest_neighbours(spark, sample_tables).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_near_duplicates_match_brute_force(spark, sample_tables, texts):
    assert rows_of(
        queries.link_near_duplicates(spark, sample_tables)
    ) == expected_components(texts, 4, 0.85)


def test_validated_pii_spans_match_reference(spark, sample_tables, texts):
    for row in queries.find_personal_data(spark, sample_tables).collect():
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()) and sum(
            row[1:5]
        ) == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))


def test_token_digests_match_tokenizers_library(spark, sample_tables, texts, library):
    token_ids = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert rows_of(queries.audit_token_round_trip(spark, sample_tables)) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(library.decode(ids, False).encode()),
        )
        for doc_id, ids in enumerate(token_ids)
    ]


def test_contamination_flags_match_substring_search(spark, sample_tables, texts):
    benchmark_items = pq.read_table(f"{sample_tables}/benchmark.parquet")[
        "text"
    ].to_pylist()
    flags = [
        row[1] for row in rows_of(queries.flag_benchmark_leaks(spark, sample_tables))
    ]
    assert flags == [
        any(item in text for item in benchmark_items) for text in texts
    ] and any(flags)


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(queries.score_quality, "quality", 5, 0), (queries.score_toxicity, "toxic", 4, 2)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_tables, tmp_path, job, label, folds, fold
):
    data_dir = Path(sample_tables).with_name("sf0.01")
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    scores = to_pandas(job(spark, str(data_dir)))
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels)
    assert (
        pairwise_auc(held_out.score, held_out[label]) > 0.85
        and (held_out.predicted == held_out[label]).mean() > 0.93
    )

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    flipped_tables = {
        "labels": pa.table(labels),
        "documents": pq.read_table(data_dir / "documents.parquet"),
    }
    assert to_pandas(job(spark, write_parquet(flipped_tables, tmp_path))).equals(scores)


def test_pipeline_cleans_deduplicates_and_tokenizes_documents(
    spark, sample_tables, texts, library
):
    benchmark_items = pq.read_table(f"{sample_tables}/benchmark.parquet")[
        "text"
    ].to_pylist()
    toxic_ids = set(
        pq.read_table(f"{sample_tables}/labels.parquet")
        .to_pandas()
        .query("toxic == 1")
        .doc_id
    )
    output_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, sample_tables).collect()
    }
    assert len(output_by_id) > 0.7 * len(texts) and not toxic_ids & set(output_by_id)
    assert not brute_force_similar_pairs(
        [texts[doc_id] for doc_id in output_by_id], 5, 0.8
    )
    for doc_id, row in output_by_id.items():
        assert not any(item in texts[doc_id] for item in benchmark_items)
        is_unchanged = (
            row.token_ids == library.encode(texts[doc_id], add_special_tokens=False).ids
        )
        assert not (is_unchanged and reference_spans(texts[doc_id]))
        assert is_unchanged or any(map(str.isdigit, texts[doc_id]))


def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, sample_tables, odd_documents
):
    docs, empty_df = odd_documents.selectExpr(
        "*", "bigint(NULL) AS n_chars"
    ), odd_documents.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        input_columns, docs = docs.columns, stage(spark, docs, sample_tables)
        assert docs.columns == input_columns or name == "tokens"
        assert stage(spark, empty_df, sample_tables).collect() == []
    assert [row[0] for row in rows_of(docs.select("doc_id"))] == [
        None,
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
    ]
