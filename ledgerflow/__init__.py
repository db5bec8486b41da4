"""ledgerflow: brokerage change-feed analytics on Apache Spark.

Raw change events (customers, accounts and trades) arrive as JSON text, one
broker record per row.  ``sources`` decodes them into typed DataFrames,
``functions`` holds column expressions, ``operators`` holds reusable
distributed steps, ``plans`` holds the named analytics as pure DataFrame
transforms, ``jobs`` runs them over archived feed tables and ``streaming``
binds them to Structured Streaming sources and sinks.
"""

__version__ = "0.1.0"
