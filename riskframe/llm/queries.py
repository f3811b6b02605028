"""Batch jobs for the corpus operators. Each reads full tables from an input directory and returns per-row results."""

from __future__ import annotations

import hashlib
import os
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    struct,
    transform,
)

from riskframe.llm.bpe import BytePairCodec
from riskframe.llm.chat import CONV_ID_COL, ChatTemplate
from riskframe.llm.decontamination import Decontaminator
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.licenses import LICENSE_NAMES, LicenseIndex
from riskframe.llm.neighbours import VEC_ID_COL, NeighbourSearch
from riskframe.llm.personal_data import VALIDATED_PII_TYPES, PiiDetector
from riskframe.llm.quality import QualityClassifier
from riskframe.llm.starter_labels import generate_pii_examples, generate_url_examples
from riskframe.llm.tables import DOC_ID_COL, TEXT_COL, read_table, with_struct_fields
from riskframe.llm.texts import map_text_batches, to_struct_array
from riskframe.llm.toxicity import REJECT_THRESHOLD, Lexicon
from riskframe.llm.urls import ALLOW, BLOCK, Rule, UrlFilter

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def judge_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model trained on the starter examples."""
    classified_df = UrlFilter.fit(generate_url_examples(spark)).judge(
        read_table(spark, input_dir, "pages"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, input_dir, "embeddings")
    return (
        NeighbourSearch(k=20)
        .index(embeddings_df)
        .search(embeddings_df.filter(f"{VEC_ID_COL} % 20 = 0"))
    )


def scan_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licence labels. The ``base`` columns and word positions cover only ``LICENSE_NAMES``."""
    docs_df = read_table(spark, input_dir, "documents")
    base_matches = F.filter("matches", lambda match: match.notice < len(LICENSE_NAMES))
    return (
        LicenseIndex.fit(docs_df)
        .scan(docs_df)
        .select(DOC_ID_COL, "n_words", "matches", base_matches.alias("base"))
        .selectExpr(
            DOC_ID_COL,
            "n_words",
            "bigint(size(base)) AS n_base",
            "bigint(array_min(base.start)) AS first_word",
            "bigint(array_max(base.start)) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
            "coalesce(array_max(matches.score), 0D) AS score",
        )
    )


def flag_benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every document, whether it holds benchmark items, also with other numbers, names or units."""
    return Decontaminator().flag(
        *(read_table(spark, input_dir, name) for name in ("documents", "benchmark"))
    )


def score_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for quality, holding out one fifth of the labels from training."""
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(0, folds=5)
    return _to_predictions(
        QualityClassifier().fit(docs_df, labels_df.filter(~is_held_out)).score(docs_df),
        is_held_out,
        QUALITY_THRESHOLD,
    )


def find_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a digest of the validated spans."""
    spans_df = PiiDetector.fit(generate_pii_examples(spark)).find(
        read_table(spark, input_dir, "documents")
    )
    validated_spans = F.filter("spans", lambda span: span.checked)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(validated_spans), 256).alias("base_sha256")
    return spans_df.select(
        DOC_ID_COL,
        *map(count_validated, VALIDATED_PII_TYPES),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def audit_chat_format(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and the text included in the loss, as parsed back from the output."""
    loss_text = array_join(
        F.filter("segments", lambda segment: segment.loss)["text"], ""
    )
    parsed = struct(
        template.read_turns("text").alias("turns"),
        template.unescaped(loss_text).alias("learned"),
    )
    return with_struct_fields(template.format(turns_df), parsed).selectExpr(
        CONV_ID_COL,
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "valid",
        "complete",
        "first_violation",
    )


def link_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_table(spark, input_dir, "documents")
    )


def score_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one quarter of the labels from training."""
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(2, folds=4)
    return _to_predictions(
        Lexicon().fit(docs_df, labels_df.filter(~is_held_out)).score(docs_df),
        is_held_out,
        REJECT_THRESHOLD,
    )


def audit_token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    schema = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    digests = map_text_batches(
        partial(_compute_round_trip_digests, load_codec(tokenizer_path)),
        TEXT_COL,
        schema,
    )
    return with_struct_fields(
        read_table(spark, input_dir, "documents").select(DOC_ID_COL, TEXT_COL), digests
    ).drop(TEXT_COL)


def load_codec(tokenizer_path: str | None = None) -> BytePairCodec:
    """Load a codec from a tokenizer file, defaulting to ``TOKENIZER_FILE`` in the ``$TOKENIZER_DIR`` directory."""
    return BytePairCodec(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _compute_round_trip_digests(
    codec: BytePairCodec, texts: pa.Array
) -> pa.StructArray:
    ids = codec.encode_batch(texts)
    return to_struct_array(
        n_tokens=pc.list_value_length(ids).cast(pa.int64()),
        ids_sha256=pa.array(
            [
                hashlib.sha256(token_ids.values.to_numpy().astype("<u4")).hexdigest()
                for token_ids in ids
            ]
        ),
        decoded_sha256=pa.array(
            [
                hashlib.sha256(text.as_buffer()).hexdigest()
                for text in codec.decode_batch(ids)
            ]
        ),
    )


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col(DOC_ID_COL).cast("string")) % folds == fold


def _to_predictions(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        DOC_ID_COL, is_held_out.alias("held_out"), "score", predicted
    )
