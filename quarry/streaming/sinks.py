"""Streaming sinks: text files, topics and tables, each exactly once through a checkpoint.

File sinks commit every micro-batch in a log next to the output, so a batch retried after a lost
executor or a restart never shows twice. Table sinks append through the same mechanism. All sinks
run in append mode: the streaming operators here emit immutable pane rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.messages import encode_utf8
from quarry.sources.catalog import create_table, project_to_schema


def _start(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def sink_stream_text(df: DataFrame, path: str, checkpoint: str, column: str | None = None,
                     available_now: bool = True, processing_time: str | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Append one text line per row of a string column to files under ``path``."""
    col = column or df.columns[0]
    writer = (df.select(F.col(col).cast("string").alias("value")).writeStream
              .format("text").outputMode("append").option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _start(writer, available_now, processing_time).start(path)


def sink_stream_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                      available_now: bool = True, processing_time: str | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Append the rows to ``fmt`` files under ``path``."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _start(writer, available_now, processing_time).start(path)


def copy_once(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
    """Append each message to the Parquet folder ``path`` unless it is there already.

    A repeat is known by its id and publish time, however late it comes, and a first delivery is never
    dropped. The same comparison makes a retried micro-batch write only what is still missing. Only copies
    published since the oldest message of the micro-batch are compared.
    """
    spark, schema = messages.sparkSession, messages.schema
    key = ["message_id", "publish_time"]
    spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def copy(batch: DataFrame, _: int) -> None:
        oldest = batch.agg(F.min("publish_time")).first()[0]
        if oldest is not None:
            known = batch.sparkSession.read.schema(schema).parquet(path).where(F.col("publish_time") >= F.lit(oldest)).select(*key)
            batch.dropDuplicates(key).join(known, key, "left_anti").select(*schema.names).write.mode("append").parquet(path)

    writer = messages.writeStream.foreachBatch(copy).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time).start()


def sink_stream_topic(df: DataFrame, topic_path: str, checkpoint: str, text: str,
                      keep: tuple[str, ...] = (), fmt: str = "parquet", available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Publish each row as one message whose bytes are the UTF-8 of ``text``.

    The topic is a folder of message files in ``fmt``; ``keep`` columns travel with the message
    (as a broker's attributes would). With ``fmt="kafka"`` the options of the writer name the
    broker, and the bytes go out as Kafka's ``value``.
    """
    out = df.select(*keep, encode_utf8(F.col(text)).alias("data"))
    if fmt == "kafka":
        out = out.select(F.col("data").alias("value"))
    writer = out.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time).start(topic_path)


def sink_stream_table(df: DataFrame, table: str, columns: str, location: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append rows to ``table``, created with the declared ``columns`` when absent.

    Rows are cast to the declared types by name, so a stream whose columns are wider or ordered
    differently still lands under the table's schema; a missing column is an error.
    """
    spark: SparkSession = df.sparkSession
    create_table(spark, table, columns, location)
    out = project_to_schema(df, spark.table(table).schema)
    writer = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = _start(writer, available_now, processing_time)
    return writer.toTable(table)
