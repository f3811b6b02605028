"""Declarative feature definitions. ``assemble_features`` compiles a list of features into a single Spark plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from riskframe.columns import INDEX_COL, KEY_COL, REGISTRY_COL, WEEK_COL
from riskframe.functions.aggregates import count_where, total
from riskframe.functions.derived import (
    cumulative_to_buckets,
    encode_category,
    encode_flag,
    wrap_period,
    coalesce_with_fallback,
)
from riskframe.functions.text import literal, quoted
from riskframe.operators.joins import star_join
from riskframe.operators.reduce import (
    select_primary_records,
    select_primary_with_totals,
)
from riskframe.operators.tables import aggregate, derive_columns, project
from riskframe.sources.dataset import BASE, TAX_TABLE, Dataset, depth
from riskframe.sources.schema import cast_by_suffix

RAW_TYPE = "as delivered"

# Values of each categorical column. A category is encoded as its zero-based index.
CATEGORIES = {
    "familystate_447L": (
        "SINGLE",
        "MARRIED",
        "DIVORCED",
        "LIVING_WITH_PARTNER",
        "WIDOWED",
    ),
    "incometype_1044T": (
        "SALARIED_GOVT",
        "EMPLOYED",
        "PRIVATE_SECTOR_EMPLOYEE",
        "RETIRED_PENSIONER",
        "SELFEMPLOYED",
        "OTHER",
        "HANDICAPPED_2",
        "HANDICAPPED_3",
    ),
    "status_219L": ("D", "T", "A", "K"),
}
IS_APPROVED = "status_219L = 'A'"

# Credit bureau enquiry count columns, keyed by lookback window in days.
ENQUIRY_COUNTS = {
    30: "days30_165L",
    90: "days90_310L",
    120: "days120_123L",
    180: "days180_256L",
    360: "days360_512L",
}
# Tax paid column for each tax registry.
TAX_AMOUNTS = {"a": "amount_4527230A", "b": "amount_4917619A", "c": "pmtamount_36A"}
PAYMENT_VALUES = ("pmts_dpdvalue_108P", "pmts_pmtsoverdue_635A")
CARD_AMOUNTS = (
    "last180dayaveragebalance_704A",
    "last180dayturnover_1134A",
    "last30dayturnover_651A",
)


@dataclass(frozen=True)
class Feature:
    """Definition of one column in a feature table.

    ``sql`` is an expression over the ``inputs`` columns of ``source``. It is evaluated on the case's only or primary
    record, or aggregates all the case's records if ``is_total`` is set. Inputs are cast by column name suffix, with
    loosely typed columns treated as numeric, unless ``input_type`` overrides the type.
    """

    name: str
    source: str
    inputs: tuple[str, ...]
    sql: str
    is_total: bool = False
    input_type: str | None = None


def passthrough_features(
    source: str, *columns: str, input_type: str | None = None
) -> list[Feature]:
    return [
        Feature(column, source, (column,), quoted(column), input_type=input_type)
        for column in columns
    ]


def sum_feature(source: str, column: str, name: str | None = None) -> Feature:
    return Feature(
        name or f"all_{column}", source, (column,), total(quoted(column)), is_total=True
    )


def categorical_feature(source: str, column: str) -> Feature:
    return Feature(
        column,
        source,
        (column,),
        encode_category(quoted(column), CATEGORIES[column]),
        input_type="string",
    )


def boolean_feature(source: str, column: str) -> Feature:
    return Feature(
        column, source, (column,), encode_flag(quoted(column)), input_type="boolean"
    )


def _approval_count_feature(fill_zero: bool) -> Feature:
    count_expr = count_where(IS_APPROVED, fill_zero)
    return Feature(
        "approved_applications",
        "applprev_1",
        ("status_219L",),
        count_expr,
        is_total=True,
        input_type="string",
    )


def _enquiry_bucket_features() -> list[Feature]:
    columns = tuple(ENQUIRY_COUNTS.values())
    return [
        Feature(f"days{start}_{end}", "static_cb_0", input_cols, sql)
        for (start, end), input_cols, sql in zip(
            pairwise(ENQUIRY_COUNTS), pairwise(columns), cumulative_to_buckets(columns)
        )
    ]


def _tax_amount_features() -> list[Feature]:
    """Define a tax amount feature from each registry's primary record, read in one pass over the unioned table."""
    return [
        Feature(
            column,
            TAX_TABLE,
            (REGISTRY_COL, column),
            f"IF({REGISTRY_COL} = {literal(registry)}, {column}, NULL)",
        )
        for registry, column in TAX_AMOUNTS.items()
    ]


_DEBT_COLUMNS = ("currdebt_22A", "currdebtcredtyperange_828A")
CURRENT_DEBT = Feature(
    "current_debt", "static_0", _DEBT_COLUMNS, coalesce_with_fallback(*_DEBT_COLUMNS)
)
APPROVED_APPLICATIONS = _approval_count_feature(fill_zero=True)
DEPOSIT = sum_feature("deposit_1", "amount_416A", "deposit")
PAYMENT_TOTALS = tuple(
    sum_feature("credit_bureau_b_2", column) for column in PAYMENT_VALUES
)
CARD_TOTALS = tuple(sum_feature("debitcard_1", column) for column in CARD_AMOUNTS)
APPLICANT_FEATURES = (
    categorical_feature("person_1", "familystate_447L"),
    categorical_feature("person_1", "incometype_1044T"),
    *passthrough_features("person_1", "mainoccupationinc_384A"),
    boolean_feature("person_1", "safeguarantyflag_411L"),
)
_ACCOUNT_FEATURES = passthrough_features(
    "other_1",
    "amtdepositbalance_4809441A",
    "amtdebitincoming_4809443A",
    "amtdebitoutgoing_4809440A",
)

# Training table columns that follow the key, week and label.
TRAIN_FEATURES = (
    *passthrough_features(
        "static_0",
        "actualdpdtolerance_344P",
        "amtinstpaidbefduel24m_4187115A",
        "annuity_780A",
        "credamount_770A",
        "disbursedcredamount_1113A",
        "eir_270L",
        *_DEBT_COLUMNS,
    ),
    CURRENT_DEBT,
    *passthrough_features("static_0", "totalsettled_863A", "pmtnum_254L"),
    *passthrough_features("static_cb_0", ENQUIRY_COUNTS[30]),
    *_enquiry_bucket_features(),
    *APPLICANT_FEATURES,
    *passthrough_features("applprev_1", "mainoccupationinc_437A"),
    APPROVED_APPLICATIONS,
    DEPOSIT,
    *_ACCOUNT_FEATURES,
    *passthrough_features("credit_bureau_a_1", "debtoutstand_525A", "debtoverdue_47A"),
)

# The test table omits the two raw debt columns and uses null instead of 0 for a history without approvals.
TEST_FEATURES = tuple(
    (
        _approval_count_feature(fill_zero=False)
        if feature == APPROVED_APPLICATIONS
        else feature
    )
    for feature in TRAIN_FEATURES
    if feature.name not in _DEBT_COLUMNS
)

# Model features that follow the week column. Their order determines the bit positions in a pattern.
MODEL_FEATURES = (
    *passthrough_features(
        "static_0",
        "price_1097A",
        "numrejects9m_859L",
        "pctinstlsallpaidlate1d_3546856L",
        "totalsettled_863A",
        "maxannuity_159A",
        "disbursedcredamount_1113A",
        "maxdpdlast24m_143P",
        "maxdpdlast12m_727P",
        "avgdpdtolclosure24_3658938P",
        "numinstlswithdpd10_728L",
        "annuity_780A",
        "maxdpdtolerance_374P",
        "credamount_770A",
        "maxdebt4_972A",
    ),
    *passthrough_features("person_1", "mainoccupationinc_384A"),
    *_ACCOUNT_FEATURES,
    DEPOSIT,
    *passthrough_features(
        "credit_bureau_a_1",
        "debtoutstand_525A",
        "totaloutstanddebtvalue_39A",
        "overdueamountmax2_14A",
        "overdueamountmax_155A",
        "monthlyinstlamount_332A",
        "dpdmax_139P",
        "numberofoverdueinstlmax_1039L",
    ),
    *passthrough_features("credit_bureau_b_1", "totalamount_881A", "dpdmax_851P"),
    *PAYMENT_TOTALS,
    *_tax_amount_features(),
    *CARD_TOTALS[:2],
    *passthrough_features("applprev_1", "annuity_853A", "mainoccupationinc_437A"),
)
APPLICATION_FEATURES = tuple(
    feature for feature in MODEL_FEATURES if feature.source == "static_0"
)


def feature_names(features: Sequence[Feature]) -> list[str]:
    """Return the model input column names: the week of the year, followed by the features."""
    return [WEEK_COL, *(feature.name for feature in features)]


def read_typed_inputs(
    dataset: Dataset, source: str, features: Sequence[Feature], *extra_cols: str
) -> DataFrame:
    """Read and cast a source's key, index, extra and feature input columns. Fails if any are missing."""
    index_cols = [INDEX_COL] if depth(source) == 1 else []
    input_types = {
        column: feature.input_type for feature in features for column in feature.inputs
    }
    return cast_by_suffix(
        dataset.delivered(source, [KEY_COL, *index_cols, *extra_cols, *input_types]),
        exempt=[column for column, dtype in input_types.items() if dtype == RAW_TYPE],
        declared={column: dtype for column, dtype in input_types.items() if dtype},
        loose_text="double",
    )


def aggregate_source(
    dataset: Dataset, source: str, features: Sequence[Feature]
) -> DataFrame:
    """Compute a source's features with one row per case.

    For depth-1 sources, only cases with a primary record are returned. Deeper sources support only aggregate
    features and return every case they contain.
    """
    source_df = read_typed_inputs(dataset, source, features)
    value_exprs = {
        feature.name: feature.sql for feature in features if not feature.is_total
    }
    agg_exprs = {feature.name: feature.sql for feature in features if feature.is_total}
    if depth(source) == 0:
        return project(source_df, value_exprs, keep=[KEY_COL])
    if depth(source) > 1:
        return aggregate(source_df, [KEY_COL], agg_exprs)
    return (
        select_primary_with_totals(source_df, value_exprs, agg_exprs)
        if agg_exprs
        else select_primary_records(
            project(source_df, value_exprs, [KEY_COL, INDEX_COL])
        )
    )


def with_week_of_year(cases: DataFrame) -> DataFrame:
    """Convert the running week number to the week of the year, if the column is present."""
    return (
        derive_columns(cases, {WEEK_COL: wrap_period(WEEK_COL)})
        if WEEK_COL in cases.columns
        else cases
    )


def assemble_features(
    dataset: Dataset, cases: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Join features to the cases and convert the week to week of year. Cases missing from a source get nulls.

    Each source is scanned once for the required columns, aggregated before the join, and shuffled at most once.
    """
    sources = list(dict.fromkeys(feature.source for feature in features))
    dataset.open([BASE, *sources])
    feature_dfs = [
        aggregate_source(dataset, source, [f for f in features if f.source == source])
        for source in sources
    ]
    joined = star_join(with_week_of_year(cases), feature_dfs)
    return project(
        joined, {}, keep=[*cases.columns, *(feature.name for feature in features)]
    )
