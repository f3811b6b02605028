"""Detection and redaction of personally identifiable information (PII).

Email addresses, IP addresses, card numbers and international phone numbers are matched by regex and validated. A
conditional random field (CRF) uses token shape and context to tag other PII, such as names, street addresses and secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from riskframe.llm.crf import Span, CrfTagger
from riskframe.llm.tables import TEXT_COL, with_struct_fields
from riskframe.llm.texts import map_text_batches

VALIDATED_PII_TYPES = ("email", "ip", "card", "phone")

# A match that fails at the start of a character run also fails at every later position in it. The lookbehinds skip
# those attempts, which would take quadratic time on a long run.
_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL_RE = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_RE.pattern}")
_IP_RE = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_LENGTHS = range(13, 20)
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "checked": pa.bool_()}
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, checked: boolean>>"


def find_validated_spans(text: str) -> list[Span]:
    """Return the leftmost regex matches of each PII type that pass validation. Spans of different types may overlap."""
    matches_by_kind = (
        _find_emails(text),
        (match for match in _IP_RE.finditer(text) if _is_valid_ip(match[0])),
        (match for match in _CARD_RE.finditer(text) if is_card(match[0])),
        (
            match
            for match in _PHONE_RE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(VALIDATED_PII_TYPES, matches_by_kind)
        for match in matches
    ]


def is_card(number: str) -> bool:
    """Return whether ``number`` has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(number)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return len(digits) in _CARD_LENGTHS and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII in the full ``text`` of each row independently. Null and empty texts produce no spans."""

    tagger: CrfTagger

    @classmethod
    def fit(cls, examples_df: DataFrame, max_rows: int = 5_000) -> PiiDetector:
        """Train on a hash-based sample of at most ``max_rows`` distinct sentences with ``text`` and ``spans`` columns.

        A span is a struct of ``kind``, ``start`` and ``end``. Null texts and incomplete spans are dropped.
        """
        distinct_df = (
            examples_df.select(TEXT_COL, "spans")
            .filter(col(TEXT_COL).isNotNull())
            .distinct()
        )
        rows = distinct_df.orderBy(xxhash64(TEXT_COL, "spans")).head(max_rows)
        spans = [
            [
                Span(*span)
                for span in row.spans or ()
                if span and None not in tuple(span)
            ]
            for row in rows
        ]
        return cls(CrfTagger.fit([row[TEXT_COL] for row in rows], spans))

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``spans`` column of detected PII, replacing any existing column of that name.

        Each span has a ``kind``, ``start`` and ``end`` code point offsets, and a ``checked`` flag for validated matches.
        Spans are sorted by kind, with ``VALIDATED_PII_TYPES`` first, and then by start offset.
        """
        return with_struct_fields(
            docs_df,
            struct(
                map_text_batches(self._found, TEXT_COL, _SPANS_SCHEMA).alias("spans")
            ),
        )

    def redact(self, docs_df: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with its type, such as ``[EMAIL]``. Overlapping spans are merged."""
        return docs_df.withColumn(
            TEXT_COL,
            when(
                col(TEXT_COL).isNotNull(),
                map_text_batches(self._redacted, TEXT_COL, "string"),
            ),
        )

    def _spans(self, texts: pa.Array) -> Iterator[list[tuple[str, int, int, bool]]]:
        """Yield each text's validated spans, plus CRF spans that they don't fully cover and that don't fail validation."""
        prefilter_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        for text, may_match, crf_spans in zip(
            texts, prefilter_mask, self.tagger.tag(texts)
        ):
            validated_spans = []
            if may_match:
                text_str = text.as_py()
                validated_spans = find_validated_spans(text_str)
                crf_spans = [
                    span
                    for span in crf_spans
                    if not _fails_validation(span.kind, text_str[span.start : span.end])
                ]
            covered = bytearray(
                max((span.end for span in (*validated_spans, *crf_spans)), default=0)
            )
            for span in validated_spans:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
            extra_spans = [
                (*span, False)
                for span in crf_spans
                if not all(covered[span.start : span.end])
            ]
            yield [(*span, True) for span in validated_spans] + extra_spans

    def _found(self, texts: pa.Array) -> pa.Array:
        kinds = [*VALIDATED_PII_TYPES, *self.tagger.kinds]
        sorted_spans = [
            sorted(spans, key=lambda span: (kinds.index(span[0]), span))
            for spans in self._spans(texts)
        ]
        return pa.array(sorted_spans, pa.list_(_SPAN_ARROW_TYPE))

    def _redacted(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), self._spans(texts)), pa.string()
        )


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[re.Match]:
    pos, last_at_pos = 0, text.rfind("@")
    while pos < last_at_pos and (
        match := _EMAIL_RE.match(text, pos) or _NEXT_EMAIL_RE.search(text, pos)
    ):
        yield match
        pos = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_ip(address: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in address.split(".")
    )


def _fails_validation(kind: str, value: str) -> bool:
    """Return whether a value shaped like a card or IP address fails validation, as an order or version number might."""
    if (
        kind == "card"
        and _CARD_RE.fullmatch(value)
        and len(_extract_digits(value)) in _CARD_LENGTHS
    ):
        return not is_card(value)
    return kind == "ip" and bool(_IP_RE.fullmatch(value)) and not _is_valid_ip(value)
