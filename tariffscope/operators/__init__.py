"""Queries as functions from DataFrames to DataFrames."""
