"""Byte-pair encoding (BPE) tokenization and decoding."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    size,
    struct,
)
from tokenizers import Regex, normalizers, pre_tokenizers

from riskframe.llm.merges import MergeTable
from riskframe.llm.tables import TEXT_COL, with_struct_fields
from riskframe.llm.texts import (
    SLICE_BYTES,
    CodePoints,
    map_text_batches,
    to_list_array,
    sizes_to_offsets,
    batch_ranges,
)

# Default pre-tokenization pattern for byte-level tokenizers that do not define one.
_PRE_TOKENIZER_REGEX = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Supported normalizers, in the order they must appear.
_NFC_NORMALIZER = {"type": "NFC"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
# Text without these characters is already in NFC and behaves the same in every Unicode version.
_NON_LATIN_REGEX = r"[^\x00-\x{24F}]"
_PIECE_SEPARATOR = "\uffff"
# Words never contain a space after a visible character, so they cannot collide with a prefixed special token.
_SPECIAL_PREFIX = "special "
_SPACE, _VISIBLE = 1, 2


class BytePairCodec:
    """Byte-level BPE codec that loads a ``tokenizers`` file and produces the same ids and text as that library.

    Special tokens are recognised in the input but never added, and there is no truncation or padding. Null or empty
    text encodes to an empty array, which decodes to an empty string. The library itself is only used to normalise and
    pre-tokenize non-Latin text, where the result depends on its Unicode tables, and text around special tokens.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._steps = _steps(config["normalizer"], "normalizers")
        pre_tokenizer = _steps(config["pre_tokenizer"], "pretokenizers")[0]
        self._word_pattern = (
            pre_tokenizer["pattern"]["Regex"]
            if "pattern" in pre_tokenizer
            else _PRE_TOKENIZER_REGEX
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            [vocabulary[left], vocabulary[right], vocabulary[left + right]]
            for left, right in pairs
        ]
        vocab_size = max((vocabulary | self._special).values()) + 1
        alphabet = _build_byte_alphabet()
        self.merges = MergeTable(np.array(merges, int).reshape(-1, 3), vocab_size)
        self._inner_bytes = np.array([vocabulary[char] for char in alphabet])
        self._last_bytes = np.array(
            [vocabulary[char + word_suffix] for char in alphabet]
        )

        has_byte_decoder = config["decoder"] is not None
        char_to_byte = {ord(c): byte for byte, c in enumerate(alphabet)}
        token_bytes = [b""] * vocab_size
        for token, token_id in (vocabulary | self._special).items():
            is_byte_encoded = has_byte_decoder and token not in self._special
            token_bytes[token_id] = (
                token.translate(char_to_byte).encode("latin-1")
                if is_byte_encoded
                else token.encode()
            )
        self._texts = pa.array(token_bytes)
        self._separator = b"" if has_byte_decoder else b" "

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``token_ids`` and ``n_tokens`` columns, leaving the rows otherwise unchanged."""
        token_ids = map_text_batches(self.encode_batch, TEXT_COL, "array<int>")
        return with_struct_fields(
            docs,
            struct(
                token_ids.alias("token_ids"),
                size(token_ids).cast("long").alias("n_tokens"),
            ),
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text. Nulls are skipped, and an out-of-vocabulary id fails the job."""

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start, end in batch_ranges(
                    pc.list_value_length(batch).to_numpy(), SLICE_BYTES
                ):
                    yield self.decode_batch(batch[start:end])

        return arrow_udf(decode_ids, "string")(
            array_compact(coalesce(token_ids, array().cast("array<int>")))
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into pieces and encode each distinct piece once.

        Texts are split wherever a space follows a visible character, since no word spans that boundary.
        """
        code_points = CodePoints(texts)
        char_classes = code_points.kinds(_classify_boundary_char)
        is_boundary = np.zeros(len(char_classes) + 1, bool)
        is_boundary[1:-1] = (char_classes[1:] == _SPACE) & (
            char_classes[:-1] == _VISIBLE
        )
        is_boundary[code_points.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces, piece_indices, offsets = code_points.tokens(
            boundaries[:-1], boundaries[1:]
        )
        words = pa.array(self._words_of(pieces), pa.list_(pa.string()))
        distinct_words = words.values.dictionary_encode()
        piece_tokens = _gather_and_concat(
            self._encode_words(distinct_words.dictionary),
            distinct_words.indices,
            words.offsets.to_numpy(),
        )
        return _gather_and_concat(piece_tokens, piece_indices, offsets)

    def decode_batch(self, token_ids: pa.ListArray) -> pa.StringArray:
        offsets = sizes_to_offsets(pc.list_value_length(token_ids).to_numpy())
        joined = pc.binary_join(
            to_list_array(offsets, self._texts.take(token_ids.flatten())),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words_of(self, pieces: list[str]) -> list[list[str]]:
        """Normalise each piece and split it into words. Special tokens are prefixed with ``_SPECIAL_PREFIX``."""
        joined = _PIECE_SEPARATOR.join(
            [piece.replace(_PIECE_SEPARATOR, "") for piece in pieces]
        )
        joined = (
            regex.sub(r"\s{2,}|[^\S ]", " ", joined)
            if _WHITESPACE_NORMALIZER in self._steps
            else joined
        )
        joined = joined.lower() if _LOWERCASE_NORMALIZER in self._steps else joined
        words = list(
            map(
                regex.compile(self._word_pattern).findall,
                joined.split(_PIECE_SEPARATOR)[: len(pieces)],
            )
        )

        special_patterns = [
            regex.escape(token)
            for token in sorted(self._special, key=len, reverse=True)
        ]
        needs_fallback = pc.match_substring_regex(
            pa.array(pieces, pa.string()),
            "|".join([_NON_LATIN_REGEX, *special_patterns]),
        )
        special_token_regex = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        normalizers_by_type = {
            "NFC": normalizers.NFC(),
            "Replace": normalizers.Replace(Regex(r"\s+"), " "),
        }
        normalizer = normalizers.Sequence(
            [
                normalizers_by_type.get(step["type"], normalizers.Lowercase())
                for step in self._steps
            ]
        )
        splitter = pre_tokenizers.Split(
            Regex(self._word_pattern), "removed", invert=True
        )
        for index in pc.indices_nonzero(needs_fallback).to_pylist():
            words[index] = []
            for part in special_token_regex.split(pieces[index]):
                if part in self._special:
                    words[index].append(_SPECIAL_PREFIX + part)
                else:
                    words[index] += [
                        word
                        for word, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    ]
        return words

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        symbols = self._inner_bytes[word_bytes]
        symbols[offsets[1:] - 1] = self._last_bytes[word_bytes[offsets[1:] - 1]]
        tokens, token_offsets = self.merges.encode(symbols, offsets)
        encoded = to_list_array(token_offsets, tokens.astype(np.int32))
        special_indices = pc.index_in(
            words,
            pa.array([_SPECIAL_PREFIX + token for token in self._special], pa.string()),
        )
        special_token_ids = pa.array(
            [[token_id] for token_id in self._special.values()], encoded.type
        )
        indices = pc.coalesce(
            pc.add(special_indices, len(words)), pa.array(np.arange(len(words)))
        )
        return pa.concat_arrays([encoded, special_token_ids]).take(indices)


def _gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return to_list_array(gathered.offsets.to_numpy()[offsets], gathered.values)


def _classify_boundary_char(character: str) -> int:
    return _SPACE if character == " " else _VISIBLE if character.isprintable() else 0


def _build_byte_alphabet() -> list[str]:
    """Map bytes to characters: visible Latin-1 bytes to themselves, the rest to consecutive code points from 256."""
    substitutes = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if _classify_boundary_char(chr(byte)) == _VISIBLE
            else next(substitutes)
        )
        for byte in range(256)
    ]


def _steps(config: dict | None, sequence_key: str) -> list[dict]:
    return config.get(sequence_key, [config]) if config else []


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    normalizer_steps = _steps(config["normalizer"], "normalizers")
    pre_tokenizer_steps = [
        (
            step["type"],
            step.get("behavior"),
            step.get("invert"),
            step.get("use_regex"),
            step.get("add_prefix_space"),
        )
        for step in _steps(config["pre_tokenizer"], "pretokenizers")
    ]
    custom_regex_steps = [
        ("Split", "Removed", True, None, None),
        ("ByteLevel", None, None, False, False),
    ]
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if normalizer_steps else []),
    )
    requirements = {
        "a BPE model": model["type"] == "BPE",
        "plain merging": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "byte-level words cut by one pattern": pre_tokenizer_steps
        in (custom_regex_steps, [("ByteLevel", None, None, True, False)]),
        "no normalising but NFC, collapsing spaces and lower case": normalizer_steps
        == [
            step
            for step in (_NFC_NORMALIZER, _WHITESPACE_NORMALIZER, _LOWERCASE_NORMALIZER)
            if step in normalizer_steps
        ],
        "a byte-level decoder or none": (config["decoder"] or {"type": "ByteLevel"})[
            "type"
        ]
        == "ByteLevel",
        "special tokens that are matched literally and hold no space": not any(
            " " in token["content"] or any(map(token.get, unsupported_flags))
            for token in config["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {'; '.join(unmet)}")
