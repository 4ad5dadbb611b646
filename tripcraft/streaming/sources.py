"""Where topic messages come from and where published messages go.

Messages carry (msg_offset, topic_partition, payload, broker_ts).  A topic
is read either from a Kafka cluster or from a folder of landed message files
(Parquet with that schema); both give the same streaming DataFrame, so every
job is independent of the transport.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.schemas import MESSAGE


@dataclass(frozen=True)
class Topic:
    """A topic: a Kafka topic (``bootstrap`` set) or a folder of landed message files."""

    name: str
    folder: str | None = None
    bootstrap: str | None = None
    starting_offsets: str = "earliest"
    files_per_batch: int | None = None
    options: dict = field(default_factory=dict)


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """A streaming DataFrame of the topic's messages, from the earliest offset by default."""
    if topic.bootstrap:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap)
            .option("subscribe", topic.name)
            .option("startingOffsets", topic.starting_offsets)
            .options(**topic.options)
            .load()
        )
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("topic_partition"),
            F.col("value").cast("string").alias("payload"),
            F.col("timestamp").alias("broker_ts"),
        )
    reader = spark.readStream.schema(MESSAGE).option("recursiveFileLookup", "true")
    if topic.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", topic.files_per_batch)
    return reader.options(**topic.options).parquet(topic.folder)


def publish(messages: DataFrame, topic: Topic) -> None:
    """Publish a ``value`` column as unkeyed messages; the write returns once all are flushed."""
    if topic.bootstrap:
        (
            messages.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
    else:
        messages.select("value").write.mode("append").text(topic.folder)
