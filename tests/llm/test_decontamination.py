import pytest

from riskframe.llm import decontamination
from riskframe.llm.decontamination import Decontaminator
from riskframe.session import create_small_table
from tests.comparing import rows_of

# All questions and names are synthetic test data.
QUESTION = "{} walks {} {} to school and {} walks {} {} to work. How much farther than {} does {} walk every morning?"
ITEMS = [
    QUESTION.format("Tom", 3, "miles", "Sara", 5, "miles", "Tom", "Sara"),
    "which river flows past both towns",
    "too short",
    "",
    None,
]
LEAKS = {
    "verbatim": ITEMS[0],
    "lower case": ITEMS[0].lower(),
    "upper case and other punctuation": ITEMS[0].upper().replace(" ", "!! "),
    "other numbers": QUESTION.format(
        "Tom", "1,250.5", "miles", "Sara", "twenty-one", "miles", "Tom", "Sara"
    ),
    "other names and units": QUESTION.format(
        "Ravi", 1, "kilometre", "Mei", "8", "km", "Ravi", "Mei"
    ),
    "a word put in": ITEMS[0].replace("work.", "work. So:"),
    "a quotation with one slip": QUESTION.format(
        "Tom", 3, "miles", "Sara", 5, "miles", "Tom", "Sarah"
    ),
    "a short item": "Tell me: Which river flows past both towns?",
}
CLEAN = {
    "a name filled in two ways": QUESTION.format(
        "Ravi", 3, "miles", "Mei", 5, "miles", "Olga", "Mei"
    ),
    "two names filled alike": QUESTION.format(
        "Ravi", 3, "miles", "Ravi", 5, "miles", "Ravi", "Ravi"
    ),
    "a unit filled in two ways": QUESTION.format(
        "Ravi", 3, "miles", "Mei", 5, "hours", "Ravi", "Mei"
    ),
    "one window only": "Ravi walks 3 miles to school and Mei runs home",
    "the words in another order": " ".join(reversed(ITEMS[0].split())),
    "an item too short to tell": "this is too short",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_table(
        spark, [*enumerate(ITEMS), (0, ITEMS[0])], "item_id bigint, text string"
    )


@pytest.fixture(scope="module")
def docs(documents):
    return documents(
        [
            f"some words before. {text} and some after"
            for text in (LEAKS | CLEAN).values()
        ]
    )


@pytest.mark.parametrize(
    "filter_bits", [2**28, 64], ids=["sharp filter", "saturated filter"]
)
def test_flags_item_variants_but_not_inconsistent_substitutions(
    docs, benchmark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rows = rows_of(Decontaminator().flag(docs, benchmark))
    flags = {name: row[1:3] for name, row in zip(LEAKS | CLEAN, rows, strict=True)}
    assert flags == dict.fromkeys(LEAKS, (True, 1)) | dict.fromkeys(CLEAN, (False, 0))


def test_leaks_report_item_id_and_whether_slots_changed(docs, benchmark):
    leaks = dict(
        zip(
            LEAKS, (row[1:] for row in rows_of(Decontaminator().leaks(docs, benchmark)))
        )
    )
    assert leaks["verbatim"] == (0, 1, False) and leaks["other names and units"] == (
        0,
        1,
        True,
    )
    assert leaks["a short item"] == (1, 1, False)
    assert leaks["a quotation with one slip"] == (0, pytest.approx(19 / 23), False)


def test_matches_item_at_end_of_long_document_but_not_across_documents(
    documents, benchmark
):
    docs = documents(
        ["filler " * 400_000 + ITEMS[1], "which river flows", "past both towns"]
    ).coalesce(1)
    assert [
        row.doc_id
        for row in Decontaminator().drop_contaminated(docs, benchmark).collect()
    ] == [1, 2]


def test_preserves_edge_case_rows(odd_documents, benchmark):
    for benchmark_df in (benchmark, benchmark.limit(0)):
        assert rows_of(
            Decontaminator().drop_contaminated(odd_documents, benchmark_df)
        ) == rows_of(odd_documents)
    assert Decontaminator().flag(odd_documents.limit(0), benchmark).collect() == []


def test_drops_contaminated_document_when_ids_are_null(spark):
    docs = create_small_table(
        spark, [(None, ITEMS[0]), (1, "clean")], "doc_id bigint, text string"
    )
    benchmark_df = create_small_table(
        spark, [(None, ITEMS[0])], "item_id bigint, text string"
    )
    assert rows_of(Decontaminator().drop_contaminated(docs, benchmark_df)) == [
        (1, "clean")
    ]
