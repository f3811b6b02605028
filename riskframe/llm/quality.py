"""A fastText-style text classifier using supervised subword embeddings (Joulin et al., 2017).

A word vector is the mean of the learned embeddings of the word and its character n-grams, looked up by feature
hashing. A document vector is the mean of its word vectors, and a softmax layer maps it to class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, octet_length, struct, xxhash64

from riskframe.llm.tables import (
    DOC_ID_COL,
    TEXT_COL,
    sample_labelled_texts,
    with_struct_fields,
)
from riskframe.llm.texts import (
    map_text_batches,
    to_list_array,
    to_struct_array,
    between_spaces,
    sizes_to_offsets,
    hash_strings,
    hash_char_ngrams,
    offsets_to_group_ids,
    concat_ranges,
    tokenize,
)
from riskframe.session import create_small_table
from riskframe.storage import materialize, scratch_scope

# Special tokens that cannot occur as input words. _END terminates every text, so its weight in the mean encodes the
# text length. _REPEAT replaces a consecutive duplicate word, which a mean of word vectors could not otherwise capture.
_END, _REPEAT = " end", " repeat"


class _SubwordBags(NamedTuple):
    """Texts as word id sequences, plus a sparse word-to-bucket weight matrix as (``words``, ``slots``, ``shares``)."""

    codes: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    slots: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes words and their character n-grams of the given ``widths`` into ``slots`` buckets."""

    slots: int = 2**18
    widths: tuple[int, ...] = (2, 3, 4)

    def bags(self, texts: pa.Array) -> _SubwordBags:
        vocabulary, token_ids, offsets = tokenize(texts, between_spaces)
        end_id = len(vocabulary)
        repeat_id = len(vocabulary) + 1
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        token_ids[1:][
            (token_ids[1:] == token_ids[:-1]) & (token_ids[1:] != end_id)
        ] = repeat_id
        word_ids, buckets = hash_char_ngrams(
            [f"<{word}>" for word in vocabulary], self.widths, self.slots
        )
        word_buckets = (
            hash_strings([*vocabulary, _END, _REPEAT]).view(np.int64) % self.slots
        )
        word_ids = np.append(word_ids, np.arange(len(word_buckets)))
        buckets = np.append(buckets, word_buckets)
        return _SubwordBags(
            token_ids,
            offsets + np.arange(len(offsets)),
            word_ids,
            buckets,
            1 / np.bincount(word_ids)[word_ids],
        )

    def means(self, embeddings: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Mean-pool ``embeddings``, which has one row per hash bucket, into one vector per text."""
        bags = self.bags(texts)
        word_components = (
            np.bincount(bags.words, column[bags.slots] * bags.shares)
            for column in embeddings.T
        )
        sums = [
            np.add.reduceat(values[bags.codes], bags.bounds[:-1])
            for values in word_components
        ]
        return np.column_stack(sums) / np.diff(bags.bounds)[:, None]

    def mixtures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's sparse features: its distinct hash buckets (``slots``) and pooling weights (``shares``)."""
        bags = self.bags(texts)
        sizes = np.bincount(bags.words)
        sort_order = np.argsort(bags.words, kind="stable")
        text_word_keys, counts = np.unique(
            offsets_to_group_ids(bags.bounds) * len(sizes) + bags.codes,
            return_counts=True,
        )
        text_ids, word_ids = np.divmod(text_word_keys, len(sizes))
        entries = sort_order[
            concat_ranges(sizes_to_offsets(sizes)[word_ids], sizes[word_ids])
        ]
        text_bucket_keys = (
            np.repeat(text_ids, sizes[word_ids]) * self.slots + bags.slots[entries]
        )
        unique_keys, inverse = np.unique(text_bucket_keys, return_inverse=True)
        word_weights = np.repeat(
            counts / np.diff(bags.bounds)[text_ids], sizes[word_ids]
        )
        weights = np.bincount(inverse, word_weights * bags.shares[entries])
        offsets = unique_keys.searchsorted(np.arange(len(texts) + 1) * self.slots)
        buckets = (unique_keys % self.slots).astype(np.int32)
        return to_struct_array(
            slots=to_list_array(offsets, buckets),
            shares=to_list_array(offsets, weights.astype(np.float32)),
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one ``embeddings`` row per hash bucket and one ``output`` column per class."""

    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of class 1, replacing any existing column of that name.

        Each row is scored independently on its full text. Null and empty texts are scored as texts with no words.
        """
        return with_struct_fields(
            docs_df, struct(self.probability(TEXT_COL).alias("score"))
        )

    def probability(self, text_col: Column | str, of_class: int = 1) -> Column:
        """Return the probability of ``of_class``. The output layer is linear, so it is applied once, not per document."""
        predict = partial(
            _predict, self.subwords, self.embeddings @ self.output, of_class
        )
        return map_text_batches(predict, text_col, "double")


@dataclass(frozen=True)
class QualityClassifier:
    """Trains a ``QualityModel`` by SGD, with one step per document and a linearly decaying learning ``rate``.

    Training uses at most ``max_rows`` labelled documents and ``max_bytes`` of text in total, sampled by id hash.
    Small datasets are trained for more than ``epochs`` passes, to reach about ``min_steps`` steps.
    """

    subwords: SubwordHasher = SubwordHasher()
    dimensions: int = 8
    rate: float = 1.0
    epochs: int = 5
    min_steps: int = 15_000
    max_rows: int = 5_000
    max_bytes: int = 12_000_000
    seed: int = 0

    def fit(
        self, docs_df: DataFrame, labels_df: DataFrame, label_col: str = "quality"
    ) -> QualityModel:
        """Train on zero-based class labels. With no labelled documents, the model predicts two equally likely classes."""
        examples = self._examples(docs_df, labels_df, label_col)
        targets = examples["label"].to_numpy()
        buckets, weights = (
            [row.values.to_numpy() for row in examples[name]]
            for name in ("slots", "shares")
        )
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((self.subwords.slots, self.dimensions), np.float32)
        output = rng.normal(size=(self.dimensions, targets.max(initial=1) + 1)).astype(
            np.float32
        )
        num_epochs = (
            max(self.epochs, self.min_steps // len(targets)) if len(targets) else 0
        )
        order = [
            idx for _ in range(num_epochs) for idx in rng.permutation(len(targets))
        ]
        for step, idx in enumerate(order):
            vectors = embeddings.take(buckets[idx], axis=0)
            hidden = weights[idx] @ vectors
            error = _softmax(hidden @ output)
            error[targets[idx]] -= 1
            error *= self.rate * (1 - step / len(order))
            embeddings[buckets[idx]] = vectors - np.outer(weights[idx], output @ error)
            output -= np.outer(hidden, error)
        return QualityModel(self.subwords, embeddings, output)

    @scratch_scope()
    def _examples(
        self, docs_df: DataFrame, labels_df: DataFrame, label_col: str
    ) -> pa.Table:
        labelled_df = materialize(
            sample_labelled_texts(docs_df, labels_df, label_col, self.max_rows).filter(
                "label >= 0"
            )
        )
        remaining_bytes, selected_ids = self.max_bytes, []
        for _, doc_id, size in sorted(
            labelled_df.select(
                xxhash64(DOC_ID_COL), DOC_ID_COL, octet_length(TEXT_COL)
            ).collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected_ids.append((doc_id,))
        sample_df = labelled_df.join(
            broadcast(
                create_small_table(
                    docs_df.sparkSession,
                    selected_ids,
                    labelled_df.select(DOC_ID_COL).schema,
                )
            ),
            DOC_ID_COL,
        )
        features = map_text_batches(
            self.subwords.mixtures,
            TEXT_COL,
            "struct<slots: array<int>, shares: array<float>>",
        )
        return (
            with_struct_fields(sample_df, features)
            .drop(TEXT_COL)
            .toArrow()
            .sort_by(DOC_ID_COL)
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict(
    subwords: SubwordHasher, logits: np.ndarray, of_class: int, texts: pa.Array
) -> pa.Array:
    return pa.array(_softmax(subwords.means(logits, texts))[:, of_class])
