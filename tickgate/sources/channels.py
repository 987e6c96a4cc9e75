"""Message streams between the job that sends bars and the gate: a folder, or a Kafka topic.

Messages have a key and a value, both text. A folder is written exactly once
per micro-batch. A topic may hold a message twice after a failure; it needs
the Kafka connector on Spark's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

MESSAGE_COLUMNS = "key string, value string"


@dataclass(frozen=True)
class MessageFolder:
    path: str

    def write(self, messages: DataFrame) -> DataStreamWriter:
        return messages.select("key", "value").writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages, those sent before the stream starts included."""
        spark.createDataFrame([], MESSAGE_COLUMNS).write.mode("ignore").parquet(self.path)
        return spark.readStream.schema(MESSAGE_COLUMNS).option("maxFileAge", "3650d").parquet(self.path)


@dataclass(frozen=True)
class Topic:
    servers: str
    name: str

    def write(self, messages: DataFrame) -> DataStreamWriter:
        writer = messages.select("key", "value").writeStream.format("kafka")
        return writer.option("kafka.bootstrap.servers", self.servers).option("topic", self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages from the topic's earliest one on, with their position, as the gated stream takes them."""
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.servers)
        return (
            reader.option("subscribe", self.name)
            .option("startingOffsets", "earliest")
            .load()
            .selectExpr(
                "CAST(key AS STRING) AS key",
                "CAST(value AS STRING) AS value",
                "partition AS topic_part",
                "offset AS msg_offset",
                "timestamp AS arrived_at",
            )
        )
