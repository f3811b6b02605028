"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of the host and path."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from riskframe.llm.linear import CooMatrix, fit_logistic
from riskframe.llm.tables import ascii_lower, with_struct_fields
from riskframe.llm.texts import map_text_batches, hash_char_ngrams

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the lowercased host and the path after the first ``://``, excluding the query string and fragment.

    Both are empty strings if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return ascii_lower(host), path


@dataclass(frozen=True)
class UrlFilter:
    """URL classifier. The first half of ``weights`` applies to host n-grams and the second half to path n-grams."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        max_rows: int = 20_000,
        num_buckets: int = 2**17,
        l2: float = 0.05,
    ) -> UrlFilter:
        """Train on up to ``max_rows`` distinct rows of ``url`` and ``blocked``, sampled by URL hash.

        Rows with a null in either column are dropped. With no training examples, every URL scores 0.5.
        """
        valid_df = examples_df.select("url", col("blocked").cast("boolean")).dropna()
        addresses_df = valid_df.select(
            concat(*parse_host_and_path("url")).alias("address"), "blocked"
        ).distinct()
        sample = (
            addresses_df.orderBy(xxhash64("address"), "blocked")
            .limit(max_rows)
            .toArrow()
        )
        if not sample.num_rows:
            return cls(np.zeros(2 * num_buckets), 0.0)
        features = _build_features(sample["address"].to_pylist(), num_buckets)
        return cls(
            *fit_logistic(features, sample["blocked"].to_numpy(), l2=l2, steps=300)
        )

    def judge(
        self,
        pages_df: DataFrame,
        rules: Sequence[Rule] = (),
        block_threshold: float = 0.5,
    ) -> DataFrame:
        """Classify pages by ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns.

        The longest matching rule sets the verdict, with ties broken by rule order. If no rule matches, ``rule`` is null
        and the score sets the verdict. Existing columns with those five names are replaced; rows are otherwise unchanged.
        """
        host, path = parse_host_and_path("url")
        score = map_text_batches(self._scores, concat(host, path), "double")
        scored_df = with_struct_fields(
            pages_df,
            struct(host.alias("host"), path.alias("path"), score.alias("block_score")),
        )
        verdict = when(col("block_score") > block_threshold, BLOCK).otherwise(ALLOW)
        model_result = _verdict_struct(lit(None).cast("string"), verdict)
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        return with_struct_fields(
            scored_df, coalesce(*map(_apply_rule, sorted_rules), model_result)
        )

    def _scores(self, addresses: pa.Array) -> pa.Array:
        features = _build_features(addresses.to_pylist(), len(self.weights) // 2)
        return pa.array(features.probabilities(self.weights, self.bias))


def _verdict_struct(rule: Column, verdict: Column) -> Column:
    return struct(rule.alias("rule"), verdict.alias("verdict"))


def _apply_rule(rule: Rule) -> Column:
    host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
    rule_result = _verdict_struct(lit(rule.host + rule.path), lit(rule.verdict))
    return when(host_matches & col("path").startswith(rule.path), rule_result)


def _build_features(addresses: list[str], num_buckets: int) -> CooMatrix:
    """Build hashed n-gram features, scaling host and path separately so that a long path cannot outweigh the host."""
    host_path_pairs = [address.lower().partition("/")[::2] for address in addresses]
    entries = []
    for component_index, strings in enumerate(zip(*host_path_pairs)):
        rows, columns = hash_char_ngrams(
            [f".{string}." for string in strings], _NGRAM_SIZES, num_buckets
        )
        entries.append(
            (
                rows,
                columns + component_index * num_buckets,
                1 / np.sqrt(np.bincount(rows)[rows]),
            )
        )
    return CooMatrix(
        *map(np.concatenate, zip(*entries)), (len(addresses), 2 * num_buckets)
    )
