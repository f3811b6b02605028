"""DuckDB reference query for the application screening table."""

from riskframe.plans.assembly_sql import CURRENT_DEBT
from riskframe.plans.common_sql import WEEK_OF_YEAR

COMPLETE_APPLICATION_VALUES = f"""
WITH labelled AS (
    SELECT case_id, target, ({WEEK_OF_YEAR})::DOUBLE AS WEEK_NUM FROM case_base WHERE target IS NOT NULL
), candidates AS (
    FROM labelled LEFT JOIN (
        SELECT * EXCLUDE (shard, lastapplydate_12D, producttype_17L, iscardholder_29L), {CURRENT_DEBT} FROM static_0
    ) USING (case_id)
), dense AS (
    SELECT case_id, feature, feature_value, target
    FROM candidates UNPIVOT (feature_value FOR feature IN (COLUMNS(* EXCLUDE (case_id, target))))
    WHERE NOT isnan(feature_value)
    QUALIFY 3 * count(*) OVER (PARTITION BY feature) >= 2 * (SELECT count(*) FROM labelled)
)
SELECT * FROM dense QUALIFY count(*) OVER (PARTITION BY case_id) = (SELECT count(DISTINCT feature) FROM dense)
"""
