"""Row-level and grouped transformations over DataFrames."""
