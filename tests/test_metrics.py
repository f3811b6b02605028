import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.operators.metrics import (
    area_under_roc,
    estimate_area_under_roc,
    compute_roc_curve,
)
from riskframe.plans.separation import approx_feature_auc
from riskframe.session import create_small_table
from tests.comparing import to_pandas, pairwise_auc, rows_of, run_sql


def make_scores_df(spark, rows):
    return create_small_table(spark, rows, "score double, target bigint")


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], (2, 2, 0.875)),
        ([(0.0, 0), (-0.0, 1), (None, 1), (float("nan"), 1), (5.0, None)], (1, 1, 0.5)),
        ([(0.1, 0), (0.2, 0)], (0, 2, None)),
        ([], (0, 0, None)),
    ],
)
def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark, rows, expected):
    assert rows_of(area_under_roc(make_scores_df(spark, rows))) == [expected]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.floats(allow_nan=False) | st.sampled_from([0.0, 1.0]),
            st.integers(0, 1),
        ),
        min_size=20,
        max_size=120,
    )
)
def test_grouped_auc_matches_pairwise_auc(spark, rows):
    df = create_small_table(spark, rows, "week int, score double, target bigint")
    for week, _, _, auc in area_under_roc(df, ["week"]).collect():
        _, scores, labels = zip(*(row for row in rows if row[0] == week))
        assert auc == pytest.approx(pairwise_auc(scores, labels), abs=1e-12)


def test_roc_curve_includes_every_threshold_and_integrates_to_auc(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=500)
    scores = np.round(rng.normal(labels), 1)
    curve = to_pandas(
        compute_roc_curve(make_scores_df(spark, zip(scores, labels)))
    ).sort_values("threshold", ascending=False)
    assert list(curve.threshold) == sorted(set(scores), reverse=True)
    assert list(curve.true_positives) == [
        labels[scores >= threshold].sum() for threshold in curve.threshold
    ]
    area = np.trapezoid([0, *curve.true_positive_rate], [0, *curve.false_positive_rate])
    assert area == pytest.approx(pairwise_auc(scores, labels))


def test_approx_auc_is_accurate_for_tied_skewed_and_imbalanced_data(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(60_000) < 0.1).astype(np.int64)
    scores = rng.normal(labels)
    datasets = {
        "smooth": (scores, labels),
        "skewed": (np.exp(40 * scores), labels),
        "mostly zero": (np.maximum(scores - 2, 0), labels),
        "constant": (np.ones(len(labels)), labels),
        "three positives": (scores, (np.arange(len(labels)) < 3).astype(np.int64)),
        "one class": (scores[:9], np.zeros(9, np.int64)),
    }
    tables = [
        pa.table({"shape": [name] * len(y), "score": x, "target": y})
        for name, (x, y) in datasets.items()
    ]
    df = spark.createDataFrame(pa.concat_tables(tables)).repartition(8)
    for estimate, exact in zip(
        *(rows_of(f(df, ["shape"])) for f in (estimate_area_under_roc, area_under_roc))
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], abs=0.004)


def test_approx_feature_auc_covers_every_numeric_application_column(spark, odd_tables):
    cases = to_pandas(
        run_sql(
            odd_tables,
            "FROM static_0 JOIN case_base USING (case_id) WHERE target IS NOT NULL",
        )
    )
    estimates = approx_feature_auc(spark, odd_tables).collect()
    assert {row.feature for row in estimates} == set(cases.select_dtypes(float))
    for row in estimates:
        non_null_cases = cases.dropna(subset=row.feature)
        assert (row.positives, row.positives + row.negatives) == (
            non_null_cases.target.sum(),
            len(non_null_cases),
        )
        assert row.auc == pytest.approx(
            pairwise_auc(non_null_cases[row.feature], non_null_cases.target), abs=0.004
        )
