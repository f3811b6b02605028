"""Synthetic lender dataset for the tests. The malformed numbers, dates and strings are intentional.

It includes both NaN and null values, negative weeks, orphan case IDs, cases without a primary record, duplicate rows,
and one skewed case that accounts for a third of every history table. Defaults are mostly driven by the late payment rate.
"""

from __future__ import annotations

import csv
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NUM_CASES = 2000
SKEWED_CASE_ID = 7
SIGNAL_COLUMN = "pctinstlsallpaidlate1d_3546856L"

EDGE_CASE_STRINGS = [
    "a,b",
    '"a"',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "é合😀",
    "#",
    "NaN",
    "x" * 20_000,
]
_DATES = ["2021-03-04"] * 12 + [
    "0001-01-01",
    "9999-12-31",
    "2021-02-30",
    "31.01.2021",
    "2021-03-04 ",
    "0000-01-01",
    "",
]
_AMOUNTS = ["12.5", "7", "300.25"] * 4 + [
    " +1.5e2 ",
    "-3",
    "1e999",
    "12,50",
    "NaN",
    "n/a",
    ".5",
    "5.",
    "１２",
    "4\n",
    "",
]
_VALUE_CHOICES = {
    "producttype_17L": ["GOODS", "CASH", "REVOLVING", "cash", ""],
    "iscardholder_29L": ["true", "FALSE", "True"],
    "answer_27L": ["1", "2", "FULL"],
    "childnum_45L": ["0", "1.0", " 2 "],
    "familystate_447L": [
        "SINGLE",
        "MARRIED",
        "DIVORCED",
        "LIVING_WITH_PARTNER",
        "WIDOWED",
    ]
    * 3
    + ["married", "OTHER"],
    "incometype_1044T": ["SALARIED_GOVT", "EMPLOYED", "OTHER", "HANDICAPPED_3"] * 4
    + ["EMPLOYED ", "SINGLE"],
    "status_219L": ["A", "D", "K", "T"] * 5 + ["a", "A ", "Ａ", ""],
    "isresident_18L": [True, False],
    "safeguarantyflag_411L": [True, False],
    **dict.fromkeys(
        ["regioncode_63T", "worstdpd_85P", "numlenders_96L"], list(range(12))
    ),
    **dict.fromkeys(["pensionamount_74A", "last180dayaveragebalance_704A"], _AMOUNTS),
    **dict.fromkeys(["last180dayturnover_1134A", "last30dayturnover_651A"], _AMOUNTS),
}
_NULL_RATES = {
    "eir_270L": 0.2,
    "currdebt_22A": 0.2,
    "amount_416A": 0.4,
    "lastrejectamount_61A": 1.0,
    "maxdpd_78P": 0.6,
    "residualamount_62A": 0.6,
    "pmts_dpdvalue_108P": 0.3,
}
_COLUMNS = {
    "static_0": f"""shard actualdpdtolerance_344P amtinstpaidbefduel24m_4187115A annuity_780A
        avgdpdtolclosure24_3658938P credamount_770A currdebt_22A currdebtcredtyperange_828A disbursedcredamount_1113A
        eir_270L maxannuity_159A maxdebt4_972A maxdpdlast12m_727P maxdpdlast24m_143P maxdpdtolerance_374P
        numinstlswithdpd10_728L numrejects9m_859L {SIGNAL_COLUMN} pmtnum_254L price_1097A totalsettled_863A
        lastrejectamount_61A lastapplydate_12D producttype_17L iscardholder_29L""",
    "static_cb_0": """days30_165L days90_310L days120_123L days180_256L days360_512L birthdate_41D education_52M
        regioncode_63T pensionamount_74A worstdpd_85P numlenders_96L isresident_18L answer_27L""",
    "person_1": """familystate_447L incometype_1044T mainoccupationinc_384A safeguarantyflag_411L birth_33D childnum_45L
        employer_57M""",
    "applprev_1": """shard status_219L mainoccupationinc_437A annuity_853A credamount_66A maxdpd_78P creationdate_81D
        shop_93M""",
    "other_1": "amtdepositbalance_4809441A amtdebitincoming_4809443A amtdebitoutgoing_4809440A",
    "deposit_1": "amount_416A contractenddate_991D openingdate_313D",
    "debitcard_1": "last180dayaveragebalance_704A last180dayturnover_1134A last30dayturnover_651A openingdate_24D",
    "credit_bureau_a_1": """shard debtoutstand_525A debtoverdue_47A totaloutstanddebtvalue_39A overdueamountmax2_14A
        overdueamountmax_155A monthlyinstlamount_332A dpdmax_139P numberofoverdueinstlmax_1039L lender_36M
        contractstart_48D""",
    "credit_bureau_b_1": "totalamount_881A dpdmax_851P instlamount_59A residualamount_62A contractdate_71D",
    "credit_bureau_b_2": "pmts_dpdvalue_108P pmts_pmtsoverdue_635A pmts_date_83D",
    "tax_registry_1": "amount_4527230A amount_4917619A pmtamount_36A recorddate_95D",
}


@cache
def lender_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(5)
    case_ids = [*range(-3, NUM_CASES - 4), 2**60 + 1]
    late_rates = {
        case_id: round(rng.random(), 1) or rng.choice([0.0, -0.0])
        for case_id in case_ids
    }
    customer_case_ids = [
        case_id
        for case_id in case_ids
        if case_id == SKEWED_CASE_ID or rng.random() < 0.35
    ]
    tables = {
        "case_base": pa.Table.from_pylist(
            [_generate_case(rng, case_id, late_rates[case_id]) for case_id in case_ids]
        )
    }
    for name, columns in _COLUMNS.items():
        is_sparse = name in (
            "other_1",
            "deposit_1",
            "debitcard_1",
            "credit_bureau_b_1",
            "credit_bureau_b_2",
        )
        table_case_ids = [
            *(customer_case_ids if is_sparse else case_ids[2:]),
            9_001,
            9_002,
        ]
        rows = [
            key | {column: _generate_value(rng, column) for column in columns.split()}
            for case_id in table_case_ids
            for key in _generate_record_keys(rng, name, case_id)
        ]
        if name == "static_0":
            rows = [
                row | {SIGNAL_COLUMN: late_rates.get(row["case_id"], 0.5)}
                for row in rows
            ]
            rows[0] |= {SIGNAL_COLUMN: float("nan")}
            rows[1] |= {"maxdebt4_972A": 1e300, "price_1097A": 16777217.0}
        elif name != "static_cb_0":
            skewed_row = next(row for row in rows if row["case_id"] == SKEWED_CASE_ID)
            rows += rows[::40] + [skewed_row] * (len(rows) // 2)
        tables[name] = pa.Table.from_pylist(
            [rows[index] for index in rng.permutation(len(rows))]
        )
    return tables


def _generate_case(rng: np.random.Generator, case_id: int, late_rate: float) -> dict:
    week = int(rng.integers(-2, 110))
    defaulted = rng.random() < (0.7 if late_rate >= 0.9 else 0.015)
    return {
        "case_id": case_id,
        "date_decision": "2021-01-04",
        "MONTH": 202101 + max(week, 0) // 25,
        "WEEK_NUM": week,
        "target": None if week > 95 else int(defaulted),
        "holdout": bool(rng.random() < 0.25),
    }


def _generate_record_keys(
    rng: np.random.Generator, table: str, case_id: int
) -> list[dict]:
    if table.endswith("0"):
        return [{"case_id": case_id}]
    indexes = [2, 5] if case_id in (11, 12, 9_002) else [0, 1, 3][: rng.integers(1, 4)]
    keys = [{"case_id": case_id, "num_group1": index} for index in indexes]
    if table == "tax_registry_1":
        return [
            key | {"registry": registry}
            for key in keys
            for registry in ("ab" if case_id > NUM_CASES / 2 else "ac")
        ]
    return (
        [key | {"num_group2": payment} for key in keys for payment in (1, 2)]
        if table.endswith("2")
        else keys
    )


def _generate_value(rng: np.random.Generator, column: str):
    if column == "shard":
        return int(rng.choice([0, 1, 3]))
    choices = _VALUE_CHOICES.get(column) or {
        "D": _DATES,
        "M": ["plain"] * 200 + EDGE_CASE_STRINGS,
    }.get(column[-1])
    if choices:
        return None if rng.random() < 0.05 else choices[rng.integers(len(choices))]
    if rng.random() < _NULL_RATES.get(column, 0.6 / NUM_CASES):
        return None if rng.random() < 0.5 else float("nan")
    return float(rng.integers(-4, 400)) * (62.5 if column.endswith("A") else 0.25)


def write_parquet(tables: dict[str, pa.Table], output_dir: Path) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_csv(table: pa.Table, path: Path, line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, table.column_names, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(table.to_pylist())
    return str(path)


def make_training_table(
    training_sets: dict[int, tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Build a learner input table from (feature matrix, labels) pairs keyed by model ID."""
    return pa.concat_tables(
        pa.table(
            {
                "model": np.full(len(labels), model_id),
                "case_id": np.arange(len(labels)),
                "target": labels.astype(np.int64),
                "features": list(matrix.astype(np.float32)),
            }
        )
        for model_id, (matrix, labels) in training_sets.items()
    )
