"""Streaming sources: landed text files and topics of byte messages.

Both are Structured Streaming file sources, so the query's checkpoint records every file already
read and a restarted query resumes exactly where it stopped. A topic is a folder (or glob) of
message files holding ``message_id``, ``publish_time`` and ``data``; any other streaming format
whose rows carry those columns, such as Kafka mapped by ``kafka_messages``, can stand in for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, data BINARY"


def stream_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every file landing under ``folder`` (recursively): file_path, value.

    Lines are kept exactly, empty ones included. ``max_files_per_trigger`` bounds the work of one
    micro-batch, which keeps a backlog of landed files from becoming one huge batch.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_path"), "value")


@dataclass(frozen=True)
class Topic:
    """Where messages are read from: a folder or glob of message files in ``fmt``."""

    path: str
    fmt: str = "parquet"
    max_files_per_trigger: int | None = None


def subscription_position(checkpoint_root: str, topic: Topic, subscription: str | None) -> str:
    """The checkpoint that holds the reading position.

    A named subscription is a durable position shared by every run that names it, so it decides
    where reading resumes even when a topic is named too. Without one, the position belongs to
    this topic's own reader under the checkpoint root.
    """
    if subscription:
        return f"{checkpoint_root}/subscriptions/{subscription}"
    name = topic.path.rstrip("/*").rstrip("/").replace("/", "_").replace(":", "_")
    return f"{checkpoint_root}/topics/{name}"


def stream_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All deliveries of ``topic`` as a stream: message_id, publish_time, data (bytes untouched).

    A redelivered message repeats its id, publish time and bytes; ``sinks.copy_once`` drops repeats.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(topic.fmt)
    if topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(topic.max_files_per_trigger))
    return reader.load(topic.path).select("message_id", "publish_time", "data")


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Map a Kafka stream to message columns: a message is identified by partition and offset."""
    return raw.select((F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("message_id"),
                      F.col("timestamp").alias("publish_time"), F.col("value").alias("data"))
