"""DuckDB reference queries for type casting, recoding and the related reports."""

from riskframe.plans.common_sql import (
    union_queries,
    date_of,
    number,
    number_of,
    cast_numbers,
)

TYPED_BUREAU_SUMMARY = f"""
SELECT case_id, {cast_numbers("days30_165L", "days90_310L", "days120_123L", "days180_256L", "days360_512L")},
       {date_of("birthdate_41D")} AS birthdate_41D, education_52M, regioncode_63T::VARCHAR AS regioncode_63T,
       {number_of("pensionamount_74A")} AS pensionamount_74A, worstdpd_85P::DOUBLE AS worstdpd_85P,
       numlenders_96L::DOUBLE AS numlenders_96L, isresident_18L, answer_27L
FROM static_cb_0
"""

_LOOSE_TEXT_COLUMNS = {
    "static_0": ["producttype_17L", "iscardholder_29L"],
    "static_cb_0": ["answer_27L"],
    "person_1": ["familystate_447L", "childnum_45L"],
    "applprev_1": ["status_219L"],
}
INFERRED_LOOSE_TYPES = union_queries(f"""
    SELECT '{table}' AS source, '{column}' AS column_name, count({column}) AS filled_rows,
           count(*) FILTER (lower({column}) IN ('true', 'false')) AS boolean_rows,
           count({number_of(column)}) AS number_rows,
           CASE filled_rows WHEN 0 THEN 'unchanged' WHEN boolean_rows THEN 'boolean' WHEN number_rows THEN 'double'
                ELSE 'string' END AS resolved_type,
           first({column} ORDER BY case_id{", num_group1" if table.endswith("1") else ""})
               FILTER ({column} IS NOT NULL) AS first_value
    FROM {table}
    """ for table, columns in _LOOSE_TEXT_COLUMNS.items() for column in columns)

PARSED_TEXT_COLUMNS = {
    "static_0": ["lastapplydate_12D"],
    "static_cb_0": ["birthdate_41D", "pensionamount_74A"],
    "person_1": ["birth_33D"],
    "applprev_1": ["creationdate_81D"],
    "deposit_1": ["contractenddate_991D", "openingdate_313D"],
    "debitcard_1": [
        "last180dayaveragebalance_704A",
        "last180dayturnover_1134A",
        "last30dayturnover_651A",
        "openingdate_24D",
    ],
    "credit_bureau_a_1": ["contractstart_48D"],
    "credit_bureau_b_1": ["contractdate_71D"],
    "credit_bureau_b_2": ["pmts_date_83D"],
    "tax_registry_1": ["recorddate_95D"],
}
MALFORMED_VALUES = union_queries(f"""
    SELECT '{table}' AS source, '{column}' AS column_name, {column} AS raw_value,
           '{"date" if column.endswith("D") else "double"}' AS expected_type,
           count(*) AS row_count, min(case_id) AS first_case_id
    FROM {table}
    WHERE {column} IS NOT NULL AND {(date_of if column.endswith("D") else number_of)(column)} IS NULL
    GROUP BY {column}
    """ for table, columns in PARSED_TEXT_COLUMNS.items() for column in columns)

_CODE_LISTS = {
    (
        "person_1",
        "familystate_447L",
    ): "SINGLE MARRIED DIVORCED LIVING_WITH_PARTNER WIDOWED",
    (
        "person_1",
        "incometype_1044T",
    ): """SALARIED_GOVT EMPLOYED PRIVATE_SECTOR_EMPLOYEE RETIRED_PENSIONER SELFEMPLOYED
        OTHER HANDICAPPED_2 HANDICAPPED_3""",
    ("applprev_1", "status_219L"): "D T A K",
}
CATEGORY_CODES = union_queries(f"""
    SELECT '{column}' AS column_name, {column} AS raw_value,
           (list_position({categories.split()}, {column}) - 1)::DOUBLE AS code, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    """ for (table, column), categories in _CODE_LISTS.items())

RECODED_APPLICATIONS = f"""
SELECT case_id, (list_position(['GOODS', 'CASH', 'REVOLVING'], producttype_17L) - 1)::DOUBLE AS product_code,
       (list_position(['false', 'true'], lower(iscardholder_29L)) - 1)::DOUBLE AS cardholder_flag,
       {number("pmtnum_254L")} / 12 AS loan_years
FROM static_0
"""
