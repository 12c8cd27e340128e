"""The analyses, as functions from raw-table DataFrames to a result DataFrame."""
