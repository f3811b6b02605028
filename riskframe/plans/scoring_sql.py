"""DuckDB reference query for the expected contents of a completed model store."""

from riskframe.plans.patterns_sql import TRAINING_PLAN

STORED_HOLDOUT_MODELS = f"""
SELECT pattern, trainable AS trained, bit_count(pattern)::INTEGER AS feature_count,
       trainable::INTEGER * pool_positives + sample_negatives AS sample_rows,
       trainable::INTEGER * pool_positives AS sample_positives, trainable::INTEGER AS models_stored
FROM ({TRAINING_PLAN})
"""
