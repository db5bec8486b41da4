"""Reusable distributed steps that take column names and return DataFrames."""
