"""Sources: archived tables, JSON-lines files, Kafka, and feed decoding."""
