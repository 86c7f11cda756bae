"""Transformations from DataFrames to DataFrames or fitted models, independent of file paths."""
