"""Kafka change-feed topics as streaming sources, and result topics as sinks.

Options follow the Structured Streaming Kafka integration: one topic per
collection, a start offset, ``failOnDataLoss`` off so that expired
offsets are skipped, and SASL/TLS settings passed in by the caller.  The
connector jar (``spark-sql-kafka-0-10``) must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Topic naming: change feeds are mongodb.oltp.<collection>; results go to
# spark.<operation>.
FEED_TOPIC_PREFIX = "mongodb.oltp."
RESULT_TOPIC_PREFIX = "spark."


def feed_topic(collection: str) -> str:
    return FEED_TOPIC_PREFIX + collection


def result_topic(operation: str) -> str:
    return RESULT_TOPIC_PREFIX + operation


def sasl_plain_options(username: str, password: str) -> dict[str, str]:
    """Consumer/producer options for SASL PLAIN over TLS."""
    jaas = (
        "org.apache.kafka.common.security.plain.PlainLoginModule required "
        f"username='{username}' password='{password}';"
    )
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas,
        "kafka.ssl.endpoint.identification.algorithm": "https",
    }


def source_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                   extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka stream subscribed to one topic."""
    if starting_offsets not in ("earliest", "latest") and not starting_offsets.startswith("{"):
        raise ValueError("starting_offsets must be 'earliest', 'latest' or a JSON offset spec")
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
        **(extra or {}),
    }


def subscribe_feed_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Raw change events of one topic as a stream: ``value`` text plus the
    broker columns of the archived tables."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def sink_options(bootstrap_servers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka sink writing ``key``/``value`` messages to a topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **(extra or {})}
