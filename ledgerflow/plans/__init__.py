"""Named analytics as pure transforms of decoded feeds.

Each function takes typed DataFrames (from :mod:`ledgerflow.sources.decode`)
and returns a DataFrame, so the same code runs on batch tables and, where
the operation is streaming-safe, on Structured Streaming input.
"""
