"""Source-agnostic table transformations that take DataFrames and column names."""
