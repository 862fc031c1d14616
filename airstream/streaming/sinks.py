"""Outputs to the message bus.

Writing to Kafka needs the Spark Kafka connector on the classpath; the
same record shape (key, value, topic) can be appended to a Parquet table
when no bus is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def envelopes_to_kafka(records: DataFrame, servers: str) -> None:
    """Write keyless (key, value, topic) records to the bus in one batch."""
    (records.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value", "topic")
     .write.format("kafka").option("kafka.bootstrap.servers", servers).save())


def envelopes_to_kafka_stream(records: DataFrame, servers: str, checkpoint: str, trigger: str = "1 second"):
    """Publish a stream of (key, value, topic) records continuously."""
    return (records.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value", "topic")
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start())
