import pytest

from riskframe.session import create_small_table

# Synthetic edge cases: null, empty, whitespace-only, duplicate, very long and special-character texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "the same words twice over",
    "the same words twice over",
    "nul\0 é合😀 İ ΣΑΣ K",
    "x" * 200_000,
    "7" * 50_000,
    " ".join(f"w{index % 9973}" for index in range(60_000)),
]
# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "size",
    "score",
    "label",
    "hash",
    "spans",
    "words",
    "matches",
    "token_ids",
    "key",
    "a.b",
]


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: create_small_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    )


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return the edge-case texts, a duplicate row and a row with a null ID, all with extra conflicting columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "a text without an id"),
    ]
    schema = ", ".join(
        [
            "doc_id bigint, text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return create_small_table(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    )
