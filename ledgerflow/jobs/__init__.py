"""Batch jobs over a folder of archived feed tables.

Each job takes ``(spark, tables_dir)`` plus optional parameters, reads the
Parquet tables it needs (``trade_feed``, ``account_feed``,
``customer_feed``), decodes only the fields it uses and returns the
result DataFrame.  Nothing is collected except, for as-of jobs without an
explicit ``now``, one scalar: the replay clock.
"""
