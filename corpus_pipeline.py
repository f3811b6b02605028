"""Convert raw documents to training tokens: filter toxicity, deduplicate, decontaminate, redact PII, and tokenize.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the ``labels`` and
``benchmark`` tables. Null and empty texts pass through every stage and produce no tokens. Extra columns are preserved.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskframe.llm.decontamination import Decontaminator
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.personal_data import PiiDetector
from riskframe.llm.queries import load_codec
from riskframe.llm.starter_labels import generate_pii_examples
from riskframe.llm.tables import TEXT_COL, read_table
from riskframe.llm.toxicity import Lexicon
from riskframe.session import build_session
from riskframe.storage import ScratchFolder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a lexicon fitted on the labelled documents, or the built-in lexicon if there are none."""
    return Lexicon().fit(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. No rows are dropped if the benchmark table is empty."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are preserved."""
    redacted_df = PiiDetector.fit(generate_pii_examples(spark)).redact(docs)
    return redacted_df.withColumn("n_chars", length(TEXT_COL).cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing the text column with ``token_ids`` and ``n_tokens``."""
    return load_codec().encode(docs).drop(TEXT_COL)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = ScratchFolder(spark)
        with scratch_scope():
            docs = stage_dir.hold(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
