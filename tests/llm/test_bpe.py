import json
import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskframe.llm.bpe import BytePairCodec
from riskframe.llm.merges import MergeTable
from tests.llm.made_up import random_text

# Merge rules over base symbols 0 and 1. The last is unreachable because a higher-priority rule always applies first.
MERGES = [(0, 0, 2), (0, 1, 3), (2, 2, 4), (1, 2, 5), (3, 3, 6), (2, 0, 7), (0, 3, 8)]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


def reference_merge(tokens):
    for left, right, merged in MERGES:
        while (left, right) in (pairs := list(zip(tokens, tokens[1:]))):
            index = pairs.index((left, right))
            tokens = [*tokens[:index], merged, *tokens[index + 2 :]]
    return list(tokens)


def encode_to_lists(merge_table, words):
    tokens, offsets = merge_table.encode(
        np.concatenate(words), np.cumsum([0, *map(len, words)])
    )
    return [tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_encode_matches_reference_merge_for_short_and_long_words():
    words = [word for size in range(1, 11) for word in product((0, 1), repeat=size)]
    words += [Random(size).choices((0, 0, 1), k=size) for size in (63, 64, 65, 500)]
    assert encode_to_lists(MergeTable(np.array(MERGES), 9), words) == [
        reference_merge(word) for word in words
    ]


def test_falls_back_to_merging_only_when_candidate_tokenization_is_invalid(monkeypatch):
    merge_table = MergeTable(np.array(MERGES), 9)
    merged_sizes = []
    monkeypatch.setattr(
        merge_table,
        "_merge_together",
        lambda symbols, starts, sizes, out: merged_sizes.extend(sizes),
    )
    encode_to_lists(merge_table, [(0, 1, 0, 1, 1), (0, 0, 0, 1), (1,)])
    assert merged_sizes == [4]


def test_encode_and_decode_match_tokenizers_library(tokenizer_file):
    rng = Random(0)
    reference = Tokenizer.from_file(tokenizer_file)
    codec = BytePairCodec(tokenizer_file)
    edge_cases = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "special ",
        *"Σς合😀\u0301 \u180e\uffff",
    ]
    fragments = [*map(chr, range(0x260)), *"  \n's" * 30, *edge_cases * 4]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)
    ] + [random_text(rng, 5000)]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode_batch(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode_batch(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip_through_spark(tokenizer_file, odd_documents):
    reference = Tokenizer.from_file(tokenizer_file)
    codec = BytePairCodec(tokenizer_file)
    rows = (
        codec.encode(odd_documents.coalesce(2))
        .withColumn("back", codec.decode("token_ids"))
        .collect()
    )
    assert (
        len(rows) == odd_documents.count()
        and codec.encode(odd_documents.limit(0)).collect() == []
    )
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.back) == (
            ids,
            len(ids),
            reference.decode(ids, False),
        )


def test_rejects_tokenizer_with_unsupported_normalizer(tokenizer_file, tmp_path):
    config = json.loads(Path(tokenizer_file).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalising"):
        BytePairCodec(tmp_path / "other.json")
