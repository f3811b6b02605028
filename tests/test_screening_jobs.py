import pandas as pd
import pytest

from riskframe.plans import assembly_sql, screening
from riskframe.plans.features import CATEGORIES, TAX_AMOUNTS
from riskframe.session import map_concurrently
from riskframe.sources.dataset import Dataset
from tests.comparing import to_pandas, read_csv_lines, physical_plan, rows_of, run_sql
from tests.made_up import SIGNAL_COLUMN, lender_tables

SINGLE_SCREENINGS = [
    name
    for name in screening.SCREENINGS
    if not name.startswith(("tax", "static_segments"))
]


@pytest.fixture(scope="module")
def merged(spark, odd_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("screening")
    return (
        to_pandas(screening.screen_all_sources(spark, odd_tables, output_dir)),
        output_dir,
    )


def build_expected_populations() -> dict[str, pd.DataFrame]:
    """Build each ranking's candidate features per labelled case in pandas. Totals are never null, so 0 is a placeholder."""
    tables = {
        name: table.to_pandas().set_index("case_id")
        for name, table in lender_tables().items()
    }
    labelled_ids = tables["case_base"].dropna().index

    def select_labelled_cases(name, condition="num_group1 == 0"):
        df = tables[name].query(condition)
        return df[df.index.isin(labelled_ids) & ~df.index.duplicated()]

    def encode_categories(df, *columns):
        return df.assign(
            **{
                column: df[column].map(dict.fromkeys(CATEGORIES[column], 0.0))
                for column in columns
            }
        )

    def build_placeholder_totals(df, *columns):
        return pd.DataFrame(0.0, df.index, list(columns))

    static = tables["static_0"].select_dtypes(float).reindex(labelled_ids)
    static["current_debt"] = static.currdebt_22A.fillna(
        static.currdebtcredtyperange_828A
    )
    person = encode_categories(
        select_labelled_cases("person_1"), "familystate_447L", "incometype_1044T"
    ).astype({"safeguarantyflag_411L": float})
    payments = select_labelled_cases("credit_bureau_b_2", "num_group1 >= 0")
    cards = select_labelled_cases("debitcard_1")
    return {
        "static_joined": static,
        "static_segments_base": static[static.eir_270L.notna()],
        "static_segments_special": static[static.eir_270L.isna()],
        "static_cb": select_labelled_cases(
            "static_cb_0", "index == index"
        ).select_dtypes("number"),
        "person": person.select_dtypes(float),
        "applprev": encode_categories(
            select_labelled_cases("applprev_1"), "status_219L"
        ).select_dtypes(float),
        "bureau_a": select_labelled_cases("credit_bureau_a_1").select_dtypes(float),
        "bureau_b": select_labelled_cases("credit_bureau_b_1").select_dtypes(float),
        "other": select_labelled_cases("other_1").select_dtypes(float),
        "bureau_payments": build_placeholder_totals(
            payments, *("all_" + payments.select_dtypes(float).columns)
        ),
        "debitcard": build_placeholder_totals(
            cards, *("all_" + cards.filter(regex="A$").columns)
        ),
        "deposit": build_placeholder_totals(
            select_labelled_cases("deposit_1"), "deposit"
        ),
        **{
            f"tax_registries_{registry}": select_labelled_cases(
                "tax_registry_1", f"num_group1 == 0 and registry == '{registry}'"
            )[[amount_column]]
            for registry, amount_column in TAX_AMOUNTS.items()
        },
    }


def drop_sparse_columns_and_null_rows(population: pd.DataFrame) -> pd.DataFrame:
    return population.loc[:, 3 * population.isna().sum() <= len(population)].dropna()


@pytest.mark.parametrize("name", screening.SCREENINGS)
def test_ranking_uses_dense_columns_and_complete_cases(merged, name):
    (rankings, output_dir), expected = merged, drop_sparse_columns_and_null_rows(
        build_expected_populations()[name]
    )
    ranking = rankings[rankings.ranking == name]
    assert set(ranking.feature) == set(expected) and set(ranking.fit_rows) == {
        len(expected)
    }
    header, *data_lines = read_csv_lines(output_dir / "screening" / name / "table")
    assert header.split(",") == ["case_id", "WEEK_NUM", "target", *expected]
    assert sorted(int(line.partition(",")[0]) for line in data_lines) == sorted(
        expected.index
    )
    ranks = [
        int(line.split(",")[3])
        for line in read_csv_lines(output_dir / "screening" / name / "ranking")[1:]
    ]
    assert ranks == list(range(1, len(ranking) + 2))


def test_merged_rankings_are_sorted_by_ratio_with_signal_first(merged):
    rankings, output_dir = merged
    sorted_df = rankings.sort_values(
        ["ratio", "ranking", "feature"], ascending=[False, True, True]
    )
    assert (
        list(sorted_df.overall_rank) == list(range(1, len(rankings) + 1))
        and sorted_df.feature.iloc[0] == SIGNAL_COLUMN
    )
    assert (rankings.beats_baseline == (rankings.ratio > 1)).all()
    assert [
        line.split(",")[1] for line in read_csv_lines(output_dir / "rankings")[1:]
    ] == list(sorted_df.feature)


@pytest.fixture(scope="module")
def singles(spark, odd_tables):
    jobs = [getattr(screening, f"screen_{name}") for name in SINGLE_SCREENINGS]
    return dict(
        zip(
            SINGLE_SCREENINGS,
            map_concurrently(spark, lambda job: job(spark, odd_tables).collect(), jobs),
        )
    )


@pytest.mark.parametrize("name", SINGLE_SCREENINGS)
def test_single_screening_matches_merged_rankings(singles, merged, name):
    ratios = {row.feature: row.ratio for row in singles[name]}
    assert (
        ratios
        == {"WEEK_NUM": 1}
        | merged[0].query("ranking == @name").set_index("feature").ratio.to_dict()
    )


def test_segment_screening_selects_columns_per_segment_and_skips_empty_segments(
    spark, odd_tables, empty_tables
):
    rankings = screening.screen_static_segments(spark, odd_tables)
    assert rows_of(rankings.where("feature = 'eir_270L'").select("segment")) == [
        ("base",)
    ]
    assert rows_of(rankings.where("feature_rank = 1")["segment", "feature"]) == [
        ("base", SIGNAL_COLUMN),
        ("special", SIGNAL_COLUMN),
    ]
    assert screening.screen_static_segments(spark, empty_tables).isEmpty()


def test_model_table_is_screened_across_sources(spark, odd_tables):
    expected = drop_sparse_columns_and_null_rows(
        to_pandas(run_sql(odd_tables, assembly_sql.MODEL_TABLE))
    )
    ranking = to_pandas(screening.screen_model_table(spark, odd_tables))
    assert (
        set(ranking.feature) == set(expected) - {"case_id", "target"}
        and ranking.feature[0] == SIGNAL_COLUMN
    )
    assert (ranking.fit_rows[0], ranking.fit_positives[0]) == (
        len(expected),
        expected.target.sum(),
    )


@pytest.mark.parametrize("name", ["bureau_a", "other", "static_joined"])
def test_case_tables_are_not_broadcast(spark, odd_tables, name):
    dataset = Dataset(spark, odd_tables)
    population = screening.SCREENINGS[name].population(
        dataset, dataset.labelled("WEEK_NUM")
    )
    assert "Broadcast" not in physical_plan(population)
