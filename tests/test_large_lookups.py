"""Pattern mapping tables compress so well that millions of rows can appear small enough to broadcast."""

import pytest

from riskframe.operators.joins import BROADCAST_ROWS, join_lookup
from riskframe.storage import materialize
from tests.comparing import physical_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_over_row_limit_is_not_broadcast_even_if_small_on_disk(spark, how):
    lookup_df = materialize(
        spark.range(BROADCAST_ROWS + 100).selectExpr(
            "id DIV 100 AS kind", "id % 100 AS link"
        )
    )
    cases_df = materialize(
        spark.range(50).selectExpr("id AS case_id", "id - 1 AS kind")
    )
    joined_df = join_lookup(cases_df, lookup_df, ["kind"], how)
    assert len(joined_df.collect()) == 4900 + (how == "left")
    assert "Broadcast" not in physical_plan(joined_df)
