"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quarry.sources.schemas import MESSAGE_SCHEMA


def kafka_messages(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic as (partition_id, msg_offset, ts, key, value), from its first
    message on unless ``options`` say otherwise.  Needs the Kafka connector on
    the classpath."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .options(**{"startingOffsets": "earliest", **options})
        .load()
    )
    return raw.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
        "key",
        "value",
    )


def _limited(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Without a limit a batch takes all files that have arrived."""
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def message_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet message files, laid out like a message log, read as
    a stream; each new file is picked up once."""
    return _limited(spark.readStream.schema(MESSAGE_SCHEMA), max_files_per_trigger).parquet(folder)


def log_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of (gzip) access-log files read as a stream of lines, with the
    name of the file each line came from: (file_name, line)."""
    lines = _limited(spark.readStream.schema("value string"), max_files_per_trigger).text(folder)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
