"""The algorithms, as functions from DataFrames to DataFrames."""
